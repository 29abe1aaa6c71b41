"""SimHash groups, repeated passages and similar vectors against brute force."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from dutyworks.llm import repeats, simhash
from dutyworks.llm.cluster import Workspace
from dutyworks.llm.components import connected_components
from dutyworks.llm.embeddings import near_duplicate_vectors
from dutyworks.llm.suffixes import suffix_ranks
from tests.llm.rows import PASSAGE, SCHEMA, documents, prose


def groups(nodes, linked):
    """Smallest node reachable from each."""
    top = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(top[a], top[b])
            changed |= top[a] != low or top[b] != low
            top[a] = top[b] = low
    return top


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    codes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(c >> bit & 1 for c in codes) > len(codes))


def test_simhash_groups(spark):
    rows = documents()
    near = prose(9, 2000).split(" ")
    rows += [(100 + i, " ".join(near[:i * 7] + ["edited"] + near[i * 7 + 1:]), None, None, None) for i in range(25)]
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    want = groups(prints, linked)
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({"fingerprint": F.lit("clash"), "component_id": F.lit(0)})
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    assert len(linked) > 100
    kept = {r.doc_id for r in simhash.keep_first(docs).collect()}
    assert kept == set(want.values())


def test_one_row_of_each_group_stays_when_ids_repeat(spark):
    a, b, c = prose(1, 200), prose(2, 200), prose(3, 200)
    rows = [(1, a), (1, a), (1, b), (2, a), (2, c), (3, b), (4, c), (None, a), (None, prose(4, 200)), (None, prose(4, 200))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(((r.doc_id or 0, r.text) for r in simhash.keep_first(docs).collect()))
    assert kept == sorted([(1, a), (1, b), (2, c), (0, prose(4, 200))])


@pytest.mark.parametrize("large_cell", [3, 10**6])
def test_fingerprint_links_connect_all_near_codes(spark, large_cell):
    rnd = random.Random(5)
    codes = {rnd.getrandbits(64) for _ in range(60)}
    for code in list(codes)[:40]:
        for _ in range(4):
            codes.add(code ^ sum({1 << rnd.randrange(64) for _ in range(rnd.randint(1, 5))}))
    signed = sorted(c - (1 << 64) if c >> 63 else c for c in codes)
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 4]
    links = simhash.fingerprint_links(spark.createDataFrame([(c,) for c in signed], "code long"), 4, large_cell)
    found = [(r.a, r.b) for r in links.collect()]
    assert groups(signed, found) == groups(signed, near)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), Workspace(spark, "test")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
    assert len(found) == 41 + 60


def test_suffix_ranks():
    rnd = random.Random(3)
    for most in (1, 2, 300, 1 << 21, 1 << 30):
        for n in range(40):
            text = np.array([rnd.randint(1, most) for _ in range(n)], np.int64)
            want = sorted(range(n), key=lambda i: text[i:].tolist())
            assert suffix_ranks(text)[want].tolist() == list(range(n))


def plain_removal(rows, least=50):
    seen, out = set(), {}
    for i, text in sorted(rows):
        raw = (text or "").encode()
        windows = [raw[a:a + least] for a in range(len(raw) - least + 1)]
        gone = np.zeros(len(raw), bool)
        for a, window in enumerate(windows):
            if window in seen:
                gone[a:a + least] = True
        seen.update(windows)
        out[i] = bytes(x for x, g in zip(raw, gone) if not g)
    return out


@pytest.mark.parametrize("common", [2, 20, repeats.COMMON])
def test_repeated_passages(spark, common):
    rows = documents() + [(50 + i, prose(60 + i, 30) + PASSAGE[i:] + prose(80 + i, 30) + PASSAGE[: 50 + i], None, None, None) for i in range(40)]
    odd = [(None, PASSAGE, None, None, None), (-5, PASSAGE, None, None, None), (-5, PASSAGE + "!", None, None, None)]
    docs = spark.createDataFrame(rows + odd, SCHEMA).withColumn("kept", F.lit("clash"))
    found = repeats.remove_repeats(docs, common=common).collect()
    want = plain_removal([(-5, PASSAGE + "!"), *(r[:2] for r in rows)])
    del want[-5]
    assert {r.row.doc_id: bytes(r.kept) for r in found if r.row.doc_id is not None and r.row.doc_id >= 0} == want
    # Rows without an id stay whole, and rows with one id lose nothing to each other.
    assert sorted(bytes(r.kept).decode() for r in found if r.row.doc_id in (None, -5)) == sorted(r[1] for r in odd)
    for r in found:
        assert sum(s.length for s in r.spans) == len((r.row.text or "").encode()) - len(r.kept)
    texts = {r.doc_id: r.text for r in repeats.keep_first(docs).where("doc_id >= 0").collect()}
    assert texts == {i: None if i == 6 else t.decode("utf-8", "ignore") for i, t in want.items()}


def test_rows_with_one_id_lose_what_an_earlier_document_has(spark):
    rows = [(1, PASSAGE), (2, "a " + PASSAGE), (2, PASSAGE + " b"), (2, PASSAGE + " b"), (3, "c " + PASSAGE + " b")]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.row.doc_id, bytes(r.kept).decode()) for r in found) == [(1, PASSAGE), (2, " b"), (2, " b"), (2, "a "), (3, "c")]


def test_stretches_of_a_common_phrase_meet_in_many_shares(spark):
    import pyarrow as pa
    texts = [prose(i, 9)[-40:] + PASSAGE[:45] + prose(1000 + i, 9)[:40] for i in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").selectExpr("id", "cast(text as binary) text")
    anchors = repeats.common_anchors(rows, 50, 100)
    assert len(anchors)
    batch = pa.record_batch([pa.array([[i, 0] for i in range(300)]), pa.array([t.encode() for t in texts])], ["key", "text"])
    sizes = {}
    for found in repeats._find_stretches([batch], 50, 50, anchors):
        for share, ids in zip(found["share"].to_pylist(), found["id"].to_pylist()):
            sizes[share] = sizes.get(share, 0) + len(ids) // 8
    assert max(sizes.values()) < 0.1 * sum(sizes.values())


def test_long_texts_are_hashed_in_sections():
    import pyarrow as pa
    texts = [prose(1, 400), "", prose(2, 30), prose(1, 300)]
    batch = pa.record_batch([pa.array(range(4)), pa.array([t.encode() for t in texts])], ["id", "text"])
    seen = []
    for text, starts, ids, places in repeats._sections([batch], 50, 200):
        section, first, count, _, _ = repeats.stretches(text, starts, 50)
        seen += [(ids[s], f - starts[s] + places[s] + k) for s, f, c in zip(section, first, count) for k in range(c)]
    assert sorted(seen) == [(i, a) for i, t in enumerate(texts) for a in range(len(t.encode()) - 49)]


def test_similar_vectors(spark):
    rnd = np.random.default_rng(4)
    base = rnd.normal(size=(60, 8))
    made = [(i, (base[i % 60] + rnd.normal(size=8) * 0.12 * (i >= 60)).tolist(), i % 2) for i in range(400)]
    made += [(400 + i, made[3][1], made[3][2]) for i in range(5)]
    odd = [(500, None, 1), (501, [], 1), (502, [0.0] * 8, 1), (503, [1.0, None] * 4, 1), (504, [float("nan")] * 8, 1), (505, made[0][1], None), (506, [1.0, 2.0], 1), (507, [2.0, 4.0], 1)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in made}
    labels = {i: label for i, _, label in made}
    linked = [(a, b) for a in unit for b in unit if a < b and labels[a] == labels[b] and unit[a] @ unit[b] >= 0.98] + [(506, 507)]
    top = groups([r[0] for r in made + odd], linked)
    many = {i: sum(i in pair for pair in linked) for i in top}
    vectors = spark.createDataFrame(made + odd, "vec_id long, embedding array<double>, label int").withColumn("cell", F.lit(1))
    found = near_duplicate_vectors(vectors, cells=9, sample=100, block=32).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {i: (many[i], top[i], top[i] == i) for i in top}
    assert len(linked) > 300


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(docs).count() == 0
    assert repeats.remove_repeats(docs).count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_a_footer_of_every_document_is_spread():
    """Equal stretches that are settled at once travel by document, not together."""
    n, shares = 2000, 50
    same, ids = np.full(n, 7, np.int64), np.arange(n)
    alone = np.full(n, int(repeats._ALONE), np.uint64)
    found = repeats._settle_alone(shares, same, ids, same * 0, same, same, alone, np.full(n, 5, np.uint64))
    sent = np.unique(found[0], return_counts=True)
    assert (sent[0] >= 0).sum() == 1 and sent[1].max() <= 1.1 * n / shares
