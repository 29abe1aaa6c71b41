"""Archives that another program wrote; their records are made up here."""

import gzip

from dutyworks.llm import warc


def test_archives_of_others_are_normalised(spark, tmp_path):
    records = [f"WARC/1.0\r\nWARC-Type:warcinfo\r\nWARC-Record-ID: <urn:made-up:{i}>\r\nContent-Length:{i}\r\n\r\n{'x' * i}\r\n\r\n".encode() for i in range(3)]
    source = tmp_path / "crawl"
    source.mkdir()
    (source / "a.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (source / "b.warc.gz").write_bytes(gzip.compress(records[0]))
    warc.normalise_archives(spark, str(source), f"{tmp_path}/out")
    places = warc.read_index(spark, f"{tmp_path}/out").collect()
    assert sorted(p.record_id for p in places) == ["urn:made-up:0", "urn:made-up:0", "urn:made-up:1", "urn:made-up:2"]
    contents = {r.archive: bytes(r.content) for r in warc._load(spark, f"{tmp_path}/out", "warc").collect()}
    for p in places:
        assert gzip.decompress(contents[p.archive][p.offset:p.offset + p.length]) == records[int(p.record_id[-1])]
