"""Removing passages that an earlier document also has, by suffix sorting.

A suffix order over the whole corpus would move every byte many times, so the
text is first cut down to what can repeat.  In each window of ``least`` bytes
the smallest hashed substring is its anchor; equal windows have equal anchors
at the same place.  Neighbouring windows with one anchor form a stretch.

1. Stretches are gathered by anchor.  Of equal ones, those behind the first
   document repeat.  An anchor with one kind of stretch is settled by this.
2. For the others, one stretch of each kind is suffix-sorted with the
   difference-cover algorithm, again gathered by anchor, and neighbours in that
   order with equal prefixes of ``least`` bytes are the same window.
3. Bytes under repeating windows are removed from their documents.

An anchor may stand in very many documents, so nothing of a common one is
gathered by anchor.  Its stretches are gathered by their own bytes, and where
step 2 would sort them, their windows are compared one by one, again gathered
by their own bytes.  Before that, each task settles what repeats in its part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyworks.llm.cluster import Workspace, return_memory, ship_package, small_batches
from dutyworks.llm.suffixes import suffix_ranks

ANCHOR = 20
#: Bytes of text that are hashed at once, whose stretches are sent on together,
#: and whose stretches meet in one group.
STEP, SENT, SHARE = 2 << 20, 8 << 20, 4 << 20
_ODD, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
#: Stretches of one anchor beyond which it is common.
COMMON = 20_000
#: Marks the anchors of stretches that are gathered by their own bytes.
_ALONE = np.uint64(1 << 40)
#: A run of windows: its first start in the document, and how many.
RUN = np.dtype([("start", "<u4"), ("count", "<u4")])


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number."""
    return np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * _MIX
    return (x ^ x >> np.uint64(32)) * _MIX


def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    out, size = x, 1
    while size * 2 <= width:
        out, size = np.minimum(out[:-size], out[size:]), size * 2
    n = len(x) - width + 1
    return np.minimum(out[:n], out[width - size:width - size + n])


def _anchor_hashes(words: np.ndarray, at: np.ndarray | slice) -> np.ndarray:
    """Hashes of the ANCHOR bytes from the given positions on."""
    if isinstance(at, slice):
        second, third = slice(at.start + 8, at.stop + 8), slice(at.start + ANCHOR - 8, at.stop + ANCHOR - 8)
    else:
        second, third = at + 8, at + ANCHOR - 8
    return _mixed(_mixed(words[at] * _ODD ^ words[second]) ^ words[third])


def _covered(words: np.ndarray, first: np.ndarray, stop: np.ndarray, seed: np.ndarray, least: int) -> np.ndarray:
    """Hashes of the bytes from ``first`` to ``stop``, less than twice ``least``."""
    whole = seed
    for i in range(least // 8):  # from both ends, these words cover the stretch
        whole = _mixed(whole ^ words[first + 8 * i]) + words[stop - 8 * (i + 1)]
    return _mixed(whole ^ words[first + least - 8])


def stretches(text: np.ndarray, starts: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Stretches of all documents that begin at ``starts`` in ``text``.

    The last of ``starts`` is the end.  Returns document, first window start in
    ``text``, number of windows, anchor and a hash of the bytes covered.
    """
    empty = np.empty(0, np.int64)
    ends = starts[1:] - least
    if not len(ends) or not (ends >= starts[:-1]).any():
        return empty, empty, empty, empty.view(np.uint64), empty.view(np.uint64)
    text = np.r_[text, np.zeros(8, np.uint8)]
    words = _words(text)
    n = starts[-1] - ANCHOR + 1
    hashes = _anchor_hashes(words, slice(0, n))
    low = np.uint64(0xFFFFFFFF)
    at = _smallest(hashes & ~low | np.arange(n, dtype=np.uint64), least - ANCHOR + 1) & low  # leftmost of equals
    # A window across two documents counts as a stretch that is left out.
    doc = np.searchsorted(starts, np.arange(len(at)), side="right") - 1
    inside = np.arange(len(at)) <= ends[doc]
    first = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (inside[1:] != inside[:-1]) | (doc[1:] != doc[:-1])])
    count = np.diff(np.r_[first, len(at)])
    kept = inside[first]
    first, count = first[kept], count[kept]
    whole = _covered(words, first, first + count + least - 1, count.astype(np.uint64), least)
    return doc[first], first, count, hashes[at[first]], whole


def _binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """``data`` cut at ``bounds`` (in items) as binary values."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * data.dtype.itemsize).astype("<i4")), pa.py_buffer(data.tobytes())])


def _planes(values: np.ndarray) -> bytes:
    """Numbers with their bytes sorted by place: equal ones compress well."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _unplaned(parts: list[bytes]) -> np.ndarray:
    return np.concatenate([np.ascontiguousarray(np.frombuffer(p, np.uint8).reshape(8, -1).T).view("<u8").ravel() for p in parts])


def _sections(batches: Iterator[pa.RecordBatch], least: int, step: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Texts laid end to end, about ``step`` bytes at a time.

    Returns text, where each section begins in it (and the end), key and place in
    the document.  A long text has several sections, with no window in two.
    """
    parts, ids, places, size = [], [], [], 0

    def section():
        starts = np.cumsum([0, *map(len, parts)], dtype=np.int64)
        return np.frombuffer(b"".join(parts), np.uint8), starts, np.array(ids, np.int64), np.array(places, np.int64)

    for batch in batches:
        for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py() or b""
            for at in range(0, len(text) - least + 1, step):
                parts.append(text[at:at + step + least - 1])
                ids.append(i)
                places.append(at)
                size += len(parts[-1])
                if size >= step:
                    yield section()
                    parts, ids, places, size = [], [], [], 0
    if parts:
        yield section()


def _groups(*keys: np.ndarray) -> np.ndarray:
    """Where groups of neighbours with equal keys begin, and the end."""
    if not len(keys[0]):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.r_[True, np.logical_or.reduce([k[1:] != k[:-1] for k in keys]), True])


def _is_common(anchor: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Whether each anchor is in ``common``, which is sorted."""
    if not len(common):
        return np.zeros(len(anchor), bool)
    return common[np.minimum(np.searchsorted(common, anchor), len(common) - 1)] == anchor


def _settle_alone(shares: int, share, ids, version, start, count, anchor, whole) -> list[np.ndarray]:
    """The same columns, with stretches gathered by their own bytes settled here
    as far as possible: those behind a smaller id get a share below 0.  It follows
    from their document, so that a passage of very many documents is spread."""
    columns = [share, ids, version, start, count, anchor, whole]
    alone = anchor >= _ALONE
    if not alone.any():
        return columns
    rest, columns = [c[~alone] for c in columns], [c[alone] for c in columns]
    order = np.lexsort([columns[i] for i in (3, 2, 1, 6, 5)])
    columns = [c[order] for c in columns]
    once = _groups(*columns)[:-1]
    share, ids, version, start, count, anchor, whole = columns = [c[once] for c in columns]
    kinds = _groups(anchor, whole)
    behind = ids != np.repeat(ids[kinds[:-1]], np.diff(kinds))
    columns[0] = np.where(behind, -1 - ids % shares, share)
    return [np.concatenate(pair) for pair in zip(rest, columns)]


def _packed(parts: Iterator[tuple[int, tuple[np.ndarray, ...]]], shares: int) -> Iterator[pa.RecordBatch]:
    """Stretches in columns, one row for each share.  They come with the bytes
    they stand for and are sent on together."""
    held, size = [], 0

    def sent():
        share, ids, *columns = _settle_alone(shares, *map(np.concatenate, zip(*held)))
        order = np.lexsort((ids, share))
        bounds = _groups(share[order])
        columns = [c[order] for c in (ids, *columns)]
        return pa.record_batch([pa.array(share[order][bounds[:-1]]), *(pa.array([_planes(c[a:b]) for a, b in zip(bounds, bounds[1:])], pa.binary()) for c in columns)],
                               ["share", "id", "version", "start", "count", "anchor", "whole"])

    for weight, columns in parts:
        held.append(columns)
        size += weight
        if size >= SENT:
            yield sent()
            held, size = [], 0
    if held:
        yield sent()


def _find_stretches(batches: Iterator[pa.RecordBatch], least: int, shares: int, common: np.ndarray, step: int = STEP) -> Iterator[pa.RecordBatch]:
    """Stretches of all texts, in shares by anchor, or by their bytes if it is common."""
    def parts():
        for text, starts, keys, places in _sections(batches, least, step):
            section, first, count, anchor, whole = stretches(text, starts, least)
            alone = _is_common(anchor, common)
            anchor = np.where(alone, _mixed(anchor ^ whole), anchor)
            share = (anchor % np.uint64(shares)).astype(np.int64)
            yield len(text), (share, *keys[section].reshape(-1, 2).T, first - starts[section] + places[section], count,
                              anchor >> np.uint64(24) | alone * _ALONE, whole >> np.uint64(16))

    yield from _packed(parts(), shares)


def _count_anchors(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for text, starts, _, _ in _sections(batches, least, STEP):
        anchor, n = np.unique(stretches(text, starts, least)[3], return_counts=True)
        yield pa.record_batch([pa.array(anchor.view(np.int64)), pa.array(n)], ["anchor", "n"])


def common_anchors(rows: DataFrame, least: int, common: int) -> np.ndarray:
    """Anchors of about ``common`` stretches or more, estimated from some of the
    rows (id, text).  They decide where stretches meet, not what repeats."""
    part = min(1.0, 400 / common)
    some = rows.sample(part, 0) if part < 1 else rows
    counts = some.select("id", "text").mapInArrow(partial(_count_anchors, least=least), "anchor long, n long")
    found = counts.groupBy("anchor").agg(F.sum("n").alias("n")).where(F.col("n") >= part * common).select("anchor").toArrow()
    return np.sort(found["anchor"].to_numpy().astype(np.int64).view(np.uint64))


def _runs_by_document(ids: np.ndarray, version: np.ndarray, start: np.ndarray, count: np.ndarray, open_: np.ndarray) -> pa.Table:
    """Rows (id, version, open, runs), the runs packed and each there once."""
    columns = ids, version, open_, start, count
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    once = _groups(*columns)[:-1]
    ids, version, open_, start, count = (c[once] for c in columns)
    runs = np.empty(len(ids), RUN)
    runs["start"], runs["count"] = start, count
    bounds = _groups(ids, version, open_)
    first = bounds[:-1]
    return pa.table({"id": ids[first], "version": version[first], "open": open_[first], "runs": _binary(runs, bounds)})


def _sparing(settle: Callable[[pa.Table], pa.Table]) -> Callable[[pa.Table], pa.Table]:
    """``settle``, returning the memory that it needed for a group."""
    def run(table: pa.Table) -> pa.Table:
        found = settle(table)
        return_memory()
        return found
    return run


def _settle_stretches(table: pa.Table) -> pa.Table:
    """Runs that repeat, and runs of which some windows may: ``open`` is 1, or 2
    if they are to be compared window by window."""
    anchor, whole, ids, version, start, count = (_unplaned(table[c].to_pylist()) for c in ("anchor", "whole", "id", "version", "start", "count"))
    ids, version = ids.view(np.int64), version.view(np.int64)
    if table["share"][0].as_py() < 0:
        return _runs_by_document(ids, version, start, count, np.zeros(len(ids), np.int64))
    order = np.lexsort((ids, whole, anchor))
    anchor, whole, ids, version, start, count = (c[order] for c in (anchor, whole, ids, version, start, count))
    new_anchor = np.r_[True, anchor[1:] != anchor[:-1]]
    kinds = np.flatnonzero(new_anchor | np.r_[True, whole[1:] != whole[:-1]])
    behind = ids != np.repeat(ids[kinds], np.diff(np.r_[kinds, len(ids)]))
    group = np.cumsum(new_anchor) - 1
    several = np.bincount(group[kinds])[group] > 1
    alone = anchor >= _ALONE
    found = behind | several | alone
    return _runs_by_document(ids[found], version[found], start[found], count[found], np.where(behind, 0, 1 + alone)[found])


def _spread(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return runs["start"].astype(np.int64), runs["count"].astype(np.int64)


def _cut_stretches(batches: Iterator[pa.RecordBatch], least: int, shares: int, most: int = 50_000) -> Iterator[pa.RecordBatch]:
    """The text of open runs (id, text, runs, version), gathered like their anchors."""
    for batch in small_batches(batches, STEP):
        texts = [text.as_py() for text in batch.column(1)]
        starts = np.cumsum([0, *map(len, texts)], dtype=np.int64)
        text = np.frombuffer(b"".join([*texts, bytes(8)]), np.uint8)
        words, runs = _words(text), [np.frombuffer(b"".join(r), RUN) for r in batch.column(2).to_pylist()]
        owners, every = np.repeat(np.arange(len(runs)), [len(r) for r in runs]), np.concatenate(runs)
        for part in range(0, len(every), most):
            doc, (start, count) = owners[part:part + most], _spread(every[part:part + most])
            first, size = starts[doc] + start, count + least - 1
            # A stretch's anchor is the smallest in its first window.
            inner = first[:, None] + np.arange(least - ANCHOR + 1)
            hashes = _anchor_hashes(words, inner)
            anchor = np.take_along_axis(hashes, (hashes >> np.uint64(32)).argmin(1)[:, None], 1)[:, 0]
            share = (anchor % np.uint64(shares)).astype(np.int64)
            order = np.argsort(share, kind="stable")
            share, first, size, doc, start = (x[order] for x in (share, first, size, doc, start))
            bounds, ends = _groups(share), np.r_[0, np.cumsum(size)]
            letters = text[np.arange(ends[-1]) + np.repeat(first - ends[:-1], size)]
            ids, version = (batch.column(i).to_numpy()[doc] for i in (0, 3))
            yield pa.record_batch([pa.array(share[bounds[:-1]]), _binary(letters, ends[bounds]), *(_binary(x, bounds) for x in (size, ids, version, start))],
                                  ["share", "text", "size", "id", "version", "start"])


def _single_windows(batches: Iterator[pa.RecordBatch], least: int, shares: int, most: int = 50_000) -> Iterator[pa.RecordBatch]:
    """Every window of open runs (id, text, runs, version) as a stretch of its own."""
    def parts():
        for batch in small_batches(batches, STEP):
            for i, version, text, runs in zip(*(batch.column(c).to_pylist() for c in (0, 3, 1, 2))):
                words, (starts, counts) = _words(np.frombuffer(text + bytes(8), np.uint8)), _spread(np.frombuffer(b"".join(runs), RUN))
                for part in range(0, len(starts), most):
                    start, count = starts[part:part + most], counts[part:part + most]
                    first = np.arange(count.sum()) + np.repeat(start - np.r_[0, np.cumsum(count)[:-1]], count)
                    one = np.ones(len(first), np.int64)
                    anchor, whole = (_covered(words, first, first + least, np.full(len(first), seed), least) for seed in (_ODD, _MIX))
                    share = (anchor % np.uint64(shares)).astype(np.int64)
                    yield 16 * len(first), (share, one * i, one * version, first, one, anchor >> np.uint64(24) | _ALONE, whole >> np.uint64(16))

    yield from _packed(parts(), shares)


def repeating_windows(text: np.ndarray, sizes: np.ndarray, ids: np.ndarray, least: int) -> np.ndarray:
    """Whether the window at each position of ``text`` also starts in a stretch
    of a smaller id.  ``text`` holds stretches of ``sizes``, one after another."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(text))
    order = np.empty(len(text), np.int64)
    order[suffix_ranks(text.astype(np.int64) + 1)] = np.arange(len(text))
    order = order[left[order] >= least]
    words = _words(np.r_[text, np.zeros(8, np.uint8)])
    a, b = order[:-1], order[1:]
    new = np.zeros(len(a), bool)
    for i in [*range(0, least - 7, 8), least - 8]:  # adjacent prefixes
        new |= words[a + i] != words[b + i]
    groups = np.flatnonzero(np.r_[True, new])
    of = ids[owner[order]]
    found = np.zeros(len(text), bool)
    found[order] = of > np.repeat(np.minimum.reduceat(of, groups), np.diff(np.r_[groups, len(order)]))
    return found


def _sort_stretches(table: pa.Table, least: int) -> pa.Table:
    join = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
    text = join("text", np.uint8)
    size, ids, version, start = (join(name, np.int64) for name in ("size", "id", "version", "start"))
    found = repeating_windows(text, size, ids, least)
    ends = np.cumsum(size)
    at = np.flatnonzero(found)
    owner = np.searchsorted(ends, at, side="right")
    start = start[owner] + at - (ends - size)[owner]
    # Neighbouring windows of a document become one run.
    first = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (start[1:] != start[:-1] + 1)]) if len(at) else np.empty(0, np.int64)
    return _runs_by_document(ids[owner[first]], version[owner[first]], start[first], np.diff(np.r_[first, len(at)]), np.zeros(len(first), np.int64))


def _remove(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        kept, spans = [], []
        for text, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            text = text or b""
            if not runs:
                kept.append(text)
                spans.append([])
                continue
            start, count = _spread(np.frombuffer(b"".join(runs), RUN))
            depth = np.bincount(start, minlength=len(text) + 1) - np.bincount(start + count + least - 1, minlength=len(text) + 1)
            gone = np.cumsum(depth)[:-1] > 0
            edges = np.flatnonzero(np.diff(np.r_[False, gone, False])).reshape(-1, 2)
            spans.append([{"start": int(a), "length": int(b - a)} for a, b in edges])
            kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
        yield pa.record_batch([batch.column(0), pa.array(kept, pa.binary()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))],
                              ["row", "kept", "spans"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 50,
                   common: int = COMMON) -> DataFrame:
    """All columns of ``docs`` in the struct ``row``, with ``kept`` and ``spans``.

    ``kept`` (binary) is the UTF-8 text without every byte that lies in a
    ``least``-byte string (40 or more) which also starts in a document of a
    smaller id; ``spans`` (start, length) are the removed runs.  Strings are
    judged on the input.  A null text is empty.  Rows with one id lose nothing to
    each other.  Rows without an id stay whole and are not compared.  Anchors of
    ``common`` stretches or more are not gathered in one task.
    """
    spark = docs.sparkSession
    ship_package(spark)
    space = Workspace(spark, "repeats")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shares = size // SHARE + 8
    # Rows that share an id are told apart by their text; others have version 0.
    shared_ids = space.keep(rows.groupBy("id").count().where("count > 1 and id is not null").select("id", F.lit(True).alias("shared")), "shared-ids")
    version = F.when(F.col("shared"), F.xxhash64("text")).otherwise(F.lit(0).cast("long"))
    named = rows.where("id is not null").join(shared_ids, "id", "left").select(F.array("id", version).alias("key"), "text")

    planes = "share long, id binary, version binary, start binary, count binary, anchor binary, whole binary"
    packed = "id long, version long, open long, runs binary"
    anchors = common_anchors(rows.where("id is not null"), least, common)
    found = named.mapInArrow(partial(_find_stretches, least=least, shares=shares, common=anchors), planes)
    runs = space.keep(found.groupBy("share").applyInArrow(_sparing(_settle_stretches), packed), "runs")

    def of_row(runs: DataFrame, id_: Column, text: Column) -> Column:
        return (id_ == runs["_of"]) & ((runs["version"] == 0) | (runs["version"] == F.xxhash64(text)))

    def gathered(runs: DataFrame) -> DataFrame:
        return runs.groupBy(F.col("id").alias("_of"), "version").agg(F.collect_list("runs").alias("_runs"))

    def texts_of(runs: DataFrame) -> DataFrame:
        runs = gathered(runs)
        return rows.join(runs, of_row(runs, rows["id"], rows["text"])).select("id", "text", "_runs", "version")

    cut = texts_of(runs.where("open = 1")).mapInArrow(
        partial(_cut_stretches, least=least, shares=shares), "share long, text binary, size binary, id binary, version binary, start binary")

    def sort(table: pa.Table) -> pa.Table:
        return _sort_stretches(table, least)

    more = cut.groupBy("share").applyInArrow(_sparing(sort), packed)
    if len(anchors):
        windows = texts_of(runs.where("open = 2")).mapInArrow(partial(_single_windows, least=least, shares=shares), planes)
        more = more.unionAll(windows.groupBy("share").applyInArrow(_sparing(_settle_stretches), packed).where("open = 0"))
    repeated = gathered(runs.where("open = 0").unionAll(more))
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    text = F.col(f"row.`{text_col}`").cast("binary")
    joined = whole.join(repeated, of_row(repeated, F.col(f"row.`{id_col}`").cast("long"), text), "left")
    kind = joined.schema["row"].dataType.simpleString()
    return joined.select("row", text.alias("text"), "_runs").mapInArrow(
        partial(_remove, least=least), f"row {kind}, kept binary, spans array<struct<start:long,length:long>>")


def keep_first(docs: DataFrame) -> DataFrame:
    """``docs`` (with doc_id, text and n_chars) without repeated passages.

    A character that loses some of its bytes goes whole.
    """
    def decode(batches):
        for batch in batches:
            texts = [kept.decode("utf-8", "ignore") for kept in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], ["row", "text"])

    removed = remove_repeats(docs).select("row", "kept")
    kind = removed.schema["row"].dataType.simpleString()
    clean = removed.mapInArrow(decode, f"row {kind}, text string")
    new = {"text": F.when(F.col("row.text").isNotNull(), F.col("text")), "n_chars": F.length("text").cast("long")}
    return clean.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is removed from every document, and a digest of what stays."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    removed = remove_repeats(docs)
    size = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long")
    return removed.select("row.doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
                          F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
