"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; documents link when at most ``max_bits`` differ.
Fingerprints are cut into ``max_bits + 1`` blocks, so linked ones agree on at
least one whole block: each block's value names a cell, and only members of a
cell are compared.  Within cells a hierarchical index finds the links: members
are sorted by Gray rank, which puts patterns with few differing bits side by
side; runs of neighbours become nodes that hold the bits all members share;
bits shared by whole runs of nodes move up to their parent.  A search adds up
the differing bits from the root down and drops a group as soon as the sum
exceeds the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyworks.llm.cluster import Workspace, ship_package
from dutyworks.llm.components import connected_components, merge_labels, settle_labels

FANOUT = 16
#: Fingerprints held by a task at once, and (query, node) pairs of one search step.
CHUNK, FRONTIER = 400_000, 2_000_000
#: Members of a cell beyond which it is cut into cells of a second block.
LARGE_CELL = 200_000
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_COLUMN = (np.arange(8, dtype=np.int64) * 256)[None, :]


def fingerprint(text: bytes, size: int) -> int:
    """SimHash of UTF-8 ``text`` over shingles of ``size`` words, A-Z folded.

    A text of fewer words is one shingle; without words the result is 0.
    """
    words = text.lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) >= size else [b" ".join(words)]
    n = max(1, len(words) - size + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, 42) for s in shingles), np.uint64, n)
    counts = np.zeros(2048, np.int64)
    for i in range(0, n, 1 << 18):
        at = hashes[i:i + (1 << 18)].view(np.uint8).reshape(-1, 8) + _COLUMN
        counts += np.bincount(at.ravel(), minlength=2048)
    ones = (counts.reshape(8, 256) @ _BITS_OF_BYTE).ravel()
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [fingerprint(text.as_py() or b"", size) for text in batch.column(1).cast(pa.binary())]
        yield pa.record_batch([batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))], ["id", "fingerprint"])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """Rows (id, fingerprint: long with the same 64 bits), one per document."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(partial(_fingerprint_batches, size=size), "id long, fingerprint long")


def _gray_rank(codes: np.ndarray) -> np.ndarray:
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """The hierarchical index over ``codes``, with one root per cell.

    ``cells`` and ``codes`` are sorted by cell, then by Gray rank.
    """

    def __init__(self, cells: np.ndarray, codes: np.ndarray):
        self.codes = codes
        starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
        self.root_of = group = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(cells)]))
        full = ~np.uint64(0)
        shared, pattern = np.full(len(codes), full), codes
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []  # residual mask, pattern, first and end child
        while True:
            within = np.arange(len(group)) - starts[group]
            first = np.flatnonzero(within % FANOUT == 0)
            ands = np.bitwise_and.reduceat(pattern & shared, first)
            ors = np.bitwise_or.reduceat(pattern | ~shared, first)
            up_shared = ~(ands ^ ors)
            parent = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(group)]))
            self.levels.append((shared & ~up_shared[parent], pattern, first, np.r_[first[1:], len(group)]))
            shared, pattern, group = up_shared, ands, group[first]
            starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            if len(starts) == len(group):
                break
        self.root_mask, self.root_pattern = shared, pattern

    def links(self, queries: np.ndarray, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Index pairs (query, later member of its cell) within ``limit`` bits."""
        node = self.root_of[queries]
        code = self.codes[queries]
        apart = np.bitwise_count((code ^ self.root_pattern[node]) & self.root_mask[node]).astype(np.int64)
        yield from self._descend(queries, node, apart, len(self.levels) - 1, limit)

    def _descend(self, queries, nodes, apart, level, limit):
        residual, pattern, first, end = self.levels[level]
        fan = end[nodes] - first[nodes]
        if fan.sum() > FRONTIER and len(queries) > 1:
            half = len(queries) // 2
            yield from self._descend(queries[:half], nodes[:half], apart[:half], level, limit)
            yield from self._descend(queries[half:], nodes[half:], apart[half:], level, limit)
            return
        queries, apart = np.repeat(queries, fan), np.repeat(apart, fan)
        nodes = np.repeat(first[nodes] - np.r_[0, np.cumsum(fan)[:-1]], fan) + np.arange(len(queries))
        apart = apart + np.bitwise_count((self.codes[queries] ^ pattern[nodes]) & residual[nodes])
        near = apart <= limit
        queries, nodes, apart = queries[near], nodes[near], apart[near]
        if not len(queries):
            return
        if level:
            yield from self._descend(queries, nodes, apart, level - 1, limit)
        else:
            later = nodes > queries
            yield queries[later], nodes[later]


def _link_cells(cells: np.ndarray, codes: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """For each code with a link in its cell: the code and its set's first."""
    order = np.lexsort((_gray_rank(codes), cells))
    cells, codes = cells[order], codes[order]
    index, labels = GrayIndex(cells, codes), np.arange(len(codes))
    for at in range(0, len(codes), 1 << 16):
        for left, right in index.links(np.arange(at, min(at + (1 << 16), len(codes))), limit):
            merge_labels(labels, left, right)
    labels = settle_labels(labels)
    moved = labels != np.arange(len(labels))
    return codes[moved], codes[labels[moved]]


def _link_batches(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Batches come sorted by cell; whole cells are searched together."""
    def found(cells, codes):
        a, b = _link_cells(cells, codes.view(np.uint64), limit)
        return pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    cells, codes = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        cells = np.r_[cells, batch.column(0).to_numpy(zero_copy_only=False)]
        codes = np.r_[codes, batch.column(1).to_numpy(zero_copy_only=False)]
        if len(cells) > CHUNK and cells[0] != cells[-1]:
            cut = np.searchsorted(cells, cells[-1])
            yield found(cells[:cut], codes[:cut])
            cells, codes = cells[cut:], codes[cut:]
    if len(cells):
        yield found(cells, codes)


def _blocks(count: int, width: int = 64) -> list[tuple[int, int]]:
    """(first bit, mask) of ``count`` blocks of nearly equal width."""
    edges = [round(i * width / count) for i in range(count + 1)]
    return [(a, (1 << (b - a)) - 1) for a, b in zip(edges, edges[1:])]


def _cell(place: int, at: int, mask: int) -> F.Column:
    """A number for one block of ``code``: its place and its value."""
    return F.shiftrightunsigned("code", at).bitwiseAND(F.lit(mask)) + F.lit(place << 32)


def _finer_cells(place: int, at: int, mask: int, max_bits: int) -> F.Column:
    """Cells of members that share the block at ``at``, from the bits outside it."""
    width = mask.bit_length()
    end = at + width
    others = F.col("code") if end == 64 else F.shiftrightunsigned("code", end).bitwiseOR(F.shiftleft("code", 64 - end))
    return F.array(*(F.xxhash64("cell", F.lit(i), F.shiftrightunsigned(others, first).bitwiseAND(F.lit(part)))
                     for i, (first, part) in enumerate(_blocks(max_bits + 1, 64 - width))))


def fingerprint_links(codes: DataFrame, max_bits: int, large_cell: int = LARGE_CELL) -> DataFrame:
    """Links (a, b) that connect all distinct ``code`` within ``max_bits`` (1 to 15).

    Not every pair comes out, but every linked pair is connected by the rows.
    A cell of more than ``large_cell`` members is divided by the bits outside
    its block: cut into ``max_bits + 1`` parts, one of these agrees as well.
    """
    ship_package(codes.sparkSession)
    blocks = _blocks(max_bits + 1)
    cells = codes.select("code", F.explode(F.array(*(_cell(i, *b) for i, b in enumerate(blocks)))).alias("cell"))
    large = cells.groupBy("cell").count().where(F.col("count") > large_cell).select("cell", F.lit(True).alias("large"))
    divided = F.array("cell")
    for i, block in enumerate(blocks):
        here = F.col("large") & (F.shiftright("cell", 32) == i)
        divided = F.when(here, _finer_cells(i, *block, max_bits)).otherwise(divided)
    cells = cells.join(large, "cell", "left").select(F.explode(divided).alias("cell"), "code")
    return (cells.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(partial(_link_batches, limit=max_bits), "a long, b long"))


def _classes(prints: DataFrame, max_bits: int, space: Workspace) -> DataFrame:
    """Rows (code, first, component): each fingerprint, its smallest id and its group."""
    classes = prints.groupBy(F.col("fingerprint").alias("code")).agg(F.min("id").alias("first"))
    links = fingerprint_links(classes.select("code"), max_bits)
    linked = connected_components(links, space).withColumnRenamed("node", "code")
    return classes.join(linked, "code", "left").withColumn("component", F.coalesce("component", "code"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """Rows (id_col, fingerprint, component_id), one for each row of ``docs``.

    ``component_id`` is the smallest id reachable over links, itself included.
    Null, empty and blank texts have fingerprint 0 and link like others.  Rows
    without an id are returned with the component of their fingerprint, null if
    no member has an id.  Other columns of ``docs`` are not read.
    """
    space = Workspace(docs.sparkSession, "simhash")
    prints = space.keep(fingerprints(docs, id_col, text_col, size), "fingerprints")
    classes = _classes(prints, max_bits, space)
    firsts = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    members = classes.join(firsts, "component").select(F.col("code").alias("fingerprint"), "component_id")
    return prints.join(members, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, size: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of each near-duplicate group of ``docs`` (with doc_id and text).

    It is the one with the smallest id, then the smallest fingerprint, then the
    smallest values in column order.  Rows without an id come last.
    """
    space = Workspace(docs.sparkSession, "simhash-first")
    prints = space.keep(fingerprints(docs, "doc_id", "text", size), "fingerprints")
    best = F.min(F.struct(F.col("first").isNull().alias("unnamed"), "first", "code")).alias("best")
    firsts = space.keep(_classes(prints, max_bits, space).groupBy("component").agg(best).select("best.first", "best.code"), "firsts")
    # An id tells which row to keep, unless several rows have it.
    several = space.keep(prints.groupBy("id").count().where("count > 1 or id is null").select("id"), "repeated-ids")
    is_first = F.col("id").eqNullSafe(F.col("first")) & (F.col("fingerprint") == F.col("code"))
    extra = prints.join(firsts, is_first, "left_anti").select("id").unionAll(several).distinct()
    doc_id = docs["doc_id"].cast("long")
    single = docs.where(doc_id.isNotNull()).join(extra, doc_id == extra["id"], "left_anti")

    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    copies = docs.join(several, doc_id.eqNullSafe(several["id"]), "left_semi").select(row, "text")
    kind = copies.schema["row"].dataType.simpleString()
    copies = copies.mapInArrow(partial(_fingerprint_batches, size=size), f"row {kind}, fingerprint long")
    copies = copies.groupBy(F.col("row.doc_id").cast("long").alias("id"), "fingerprint").agg(F.min("row").alias("row"))
    return single.unionByName(copies.join(firsts, is_first, "left_semi").select("row.*"))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, 4 bits apart."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
