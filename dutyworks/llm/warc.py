"""Writing, normalising and reading WARC archives.

A crawler may leave archives that are one gzip stream each, in which no record
can be reached without inflating all before it.  The normaliser inflates such
a file once, front to back, writes every record as a gzip member of its own,
and leaves an index of the members' places beside it.

Spark writes and reads the files, so they can lie in any store it knows and
only complete ones appear when an executor is lost.  Its text writer puts a
separator behind each row; a gzip member under 16 MiB of content ends with a
zero byte (its length's highest), so that byte is the separator.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyworks.llm.cluster import Workspace, ship_package, small_batches

ARCHIVE_BYTES = 8 << 20
_FILE = ["kind", "archive", "content"]
FILE_SCHEMA = "kind string, archive string, content binary"
RECORD_SCHEMA = "record_id string, record_type string, refers_to string, url string, payload_bytes long, payload_digest string, payload binary"
INDEX_SCHEMA = "archive string, record_id string, offset long, length long"


def _deflated(parts: list[bytes], level: int = 1) -> bytes:
    press = zlib.compressobj(level, zlib.DEFLATED, 31)
    return b"".join([*map(press.compress, parts), press.flush()])


def _line(content: bytes) -> bytes:
    """``content`` without the zero byte at its end, which the writer adds."""
    return (content if content[-1] == 0 else content + _deflated([]))[:-1]


def _save(files: DataFrame, path: str) -> None:
    """Write rows of FILE_SCHEMA, each to a file of its own."""
    (files.select("kind", "archive", F.col("content").cast("string")).write.partitionBy("kind", "archive")
     .option("lineSep", "\0").text(path))


def _load(spark: SparkSession, path: str, kind: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(path)
    if "kind" not in files.columns:  # nothing was written
        return spark.createDataFrame([], "archive string, content binary")
    return files.where(F.col("kind") == kind).select(F.col("archive").cast("string").alias("archive"), "content")


def record_bytes(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One record: a response, or a revisit that holds the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    uri = (url or "").replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(["WARC/1.1", *head, "", ""]).encode() + block + b"\r\n\r\n"


def _write_batches(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[pa.RecordBatch]:
    """Rows (record_id, url, payload, digest, refers_to) as whole-file streams."""
    shard, made = TaskContext.get().partitionId(), 0
    records, size = [], 0

    def archive():
        nonlocal made
        made += 1
        return pa.record_batch([["raw"], [f"crawl-{shard:06d}-{made:04d}"], pa.array([_line(_deflated(records))], pa.binary())], _FILE)

    for batch in small_batches(batches):
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            records.append(record_bytes(*row, date))
            size += len(records[-1])
            if size >= ARCHIVE_BYTES:
                yield archive()
                records, size = [], 0
    if records:
        yield archive()


def split_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """(header fields, block, whole record) of an inflated stream."""
    held = bytearray()
    for chunk in chunks:
        held += chunk
        at = 0
        while (end := held.find(b"\r\n\r\n", at)) >= 0:
            lines = (line.partition(":") for line in held[at:end].decode().split("\r\n")[1:])
            fields = {name: value.removeprefix(" ") for name, _, value in lines}
            start = end + 4
            stop = start + int(fields["Content-Length"])
            if len(held) < stop + 4:
                break
            yield fields, bytes(held[start:stop]), bytes(held[at:stop + 4])
            at = stop + 4
        del held[:at]
    if held:
        raise ValueError("the archive ends within a record")


def _inflated(content: bytes, step: int = 1 << 20) -> Iterator[bytes]:
    """The content of all gzip members, a piece at a time."""
    at = 0
    while at < len(content):
        member = zlib.decompressobj(31)
        while not member.eof and at < len(content):
            piece = content[at:at + step]
            yield member.decompress(piece)
            at += len(piece) - len(member.unused_data)
        if not member.eof:
            raise ValueError("the archive ends within a gzip member")


def _normalise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def archive(name, made, members, index):
        lines = "\n".join(map(json.dumps, index)).encode()
        contents = [_line(b"".join(members)), _line(_deflated([lines]))]
        return pa.record_batch([["warc", "index"], [f"{name}-{made:04d}"] * 2, pa.array(contents, pa.binary())], _FILE)

    for batch in batches:
        for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            members, index, size, made = [], [], 0, 0
            for fields, _, record in split_records(_inflated(content.as_py())):
                members.append(_deflated([record]))
                index.append((fields["WARC-Record-ID"][1:-1], size, len(members[-1])))
                size += len(members[-1])
                if size >= ARCHIVE_BYTES:
                    yield archive(name, made, members, index)
                    members, index, size, made = [], [], 0, made + 1
            if members:
                yield archive(name, made, members, index)


def _read_batches(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    """Records of each archive; the digest of every response is checked."""
    for batch in batches:
        for content in batch.column(0):
            rows = []
            for fields, block, _ in split_records(_inflated(content.as_py())):
                head, _, payload = block.partition(b"\r\n\r\n")
                size = int(dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])[b"Content-Length"])
                digest, refers_to = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields.get("WARC-Refers-To")
                if refers_to is None and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
                    raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
                uri = fields["WARC-Target-URI"].replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%")
                rows.append((fields["WARC-Record-ID"][1:-1], fields["WARC-Type"], refers_to and refers_to[1:-1], uri, size, digest,
                             payload if payloads and refers_to is None else None))
            if rows:
                types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      ["record_id", "record_type", "refers_to", "url", "payload_bytes", "payload_digest", "payload"])


def write_crawl(pages: DataFrame, path: str, date: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                least_bytes: int = 1000) -> None:
    """Write a record for each page to archives of one gzip stream each.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    largest id is a response and the others revisit it.  A null payload is
    empty, a null URL an empty one; a page repeated under one id counts as the
    same page, so its copies are all responses; no pages make no archives.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload")})
    last = (rows.where(F.col("size") >= least_bytes).groupBy("digest", "size").agg(F.max("id").alias("last"), F.min("id").alias("first"))
            .where("first < last").select("digest", "size", "last"))
    name = lambda column: F.concat(F.lit("urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")))
    revisit = F.when(F.col("last").isNotNull() & ~F.col("last").eqNullSafe(F.col("id")), name("last"))
    records = rows.join(last, ["digest", "size"], "left").select(name("id").alias("record_id"), "url", "payload", "digest", revisit.alias("refers_to"))
    _save(records.mapInArrow(partial(_write_batches, date=date), FILE_SCHEMA), path)


def normalise_archives(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite the archives of one stream under ``source`` with a gzip member
    for each record, and with an index (record id, offset, length) beside them.

    ``source`` is a folder of :func:`write_crawl` or any folder of gzipped WARC
    files, which keep their names, followed by a hash of their path."""
    ship_package(spark)
    files = spark.read.format("binaryFile").load(source)
    if "kind" in files.columns:
        files = _load(spark, source, "raw")
    else:
        name = F.concat_ws("-", F.substring_index("path", "/", -1), F.hex(F.xxhash64("path")))
        files = files.select(name.alias("archive"), "content")
    _save(files.mapInArrow(_normalise_batches, FILE_SCHEMA), target)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of normalised archives, as RECORD_SCHEMA."""
    ship_package(spark)
    return _load(spark, path, "warc").select("content").mapInArrow(partial(_read_batches, payloads=payloads), RECORD_SCHEMA)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The place of every record, as INDEX_SCHEMA."""
    def entries(batches):
        for batch in batches:
            for archive, content in zip(*(column.to_pylist() for column in batch.columns)):
                lines = b"".join(_inflated(content)).splitlines()
                yield pa.record_batch([pa.array([archive] * len(lines)), *map(pa.array, zip(*map(json.loads, lines)))], ["archive", "record_id", "offset", "length"])

    ship_package(spark)
    return _load(spark, path, "index").mapInArrow(entries, INDEX_SCHEMA)


def fetch_records(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """The records named in ``wanted`` (record_id), inflating no others."""
    places = read_index(spark, path).join(wanted.select("record_id").distinct(), "record_id", "left_semi")
    members = _load(spark, path, "warc").join(places, "archive").select(F.expr("substring(content, int(offset) + 1, int(length))").alias("content"))
    return members.mapInArrow(partial(_read_batches, payloads=True), RECORD_SCHEMA)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives and list what they hold."""
    space = Workspace(spark, "warc")
    crawl, archives = space.path("crawl"), space.path("archives")
    write_crawl(spark.read.parquet(f"{sf_dir}/pages.parquet"), crawl, "2025-01-01T00:00:00Z")
    normalise_archives(spark, crawl, archives)
    number = lambda column: F.substring_index(column, ":", -1).cast("long")
    return read_archives(spark, archives, payloads=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))
