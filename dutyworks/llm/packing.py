"""Packing tokenised documents into sequences of one length.

Documents are cut at full sequences; what remains of each is shorter than one.
The lengths of these remainders are counted, and minimum bin slack fills
sequences from the counts alone: a bitset holds every sum that the remaining
lengths can reach, the reachable sum closest to the capacity is traced back to
how many pieces of each length it takes, and that pattern is used as often as
the counts allow.  There are never more lengths than the capacity, so the plan
stays small however many documents there are.  Tasks then look up the place of
each piece from its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dutyworks.llm.cluster import Remembered, Workspace, return_memory, ship_package, small_batches

_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([.,;:!?|*$%&#]*)")
_SMALL_LETTERS = re.compile(r"[a-zß-öø-ÿ]+")
#: Vocabularies of bytes write visible ones as themselves, the others from U+0100 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _VISIBLE)}


class WordIds:
    """Token ids (little-endian, 32 bits) of the words between white space.

    The vocabulary drops white space and never merges across it, so a text's
    ids are those of its words.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self.encode, self.merge = tokenizer.encode, tokenizer.model.tokenize
        self.forget()

    def forget(self) -> None:
        """Drop what was remembered, at most some 100 MB."""
        self.parts, self.words = Remembered(self._encoded, 150_000), Remembered(self._word, 150_000)

    def _encoded(self, text: str) -> bytes:
        if _SMALL_LETTERS.fullmatch(text):  # nothing to normalise or split
            letters = text if text.isascii() else text.encode().decode("latin-1").translate(_BYTE_LETTERS)
            ids = [token.id for token in self.merge(letters)]
        else:
            ids = self.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        # Letters and the marks behind them are separate words to the vocabulary.
        plain = _PLAIN_WORD.fullmatch(text)
        if plain is None:
            return self._encoded(text)
        return (self.parts[plain[1].lower()] if plain[1] else b"") + (self.parts[plain[2]] if plain[2] else b"")

    def ids(self, text: bytes) -> bytes:
        return b"".join(map(self.words.__getitem__, text.split()))


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def _piece_batches(batches: Iterator[pa.RecordBatch], path: str, end_id: int, capacity: int,
                   with_ids: bool) -> Iterator[pa.RecordBatch]:
    """Pieces of each document; ``rank`` counts those of one length in a task."""
    vocabulary, shard, seen = word_ids(path), TaskContext.get().partitionId(), Counter()
    vocabulary.forget()  # of a task that was ended early
    end, width = end_id.to_bytes(4, "little"), 4 * capacity
    for batch in small_batches(batches):
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            ids = vocabulary.ids(text or b"") + end
            for at in range(0, len(ids), width):
                piece = ids[at:at + width]
                length = len(piece) // 4
                rows.append((doc_id, at // 4, length, zlib.crc32(piece), len(ids) // 4, shard, seen[length],
                             *([np.frombuffer(piece, "<i4")] if with_ids else [])))
                seen[length] += 1
        if rows:
            names = ["id", "start", "length", "ids_crc32", "doc_tokens", "shard", "rank", *(["ids"] if with_ids else [])]
            types = [pa.int64()] * 7 + [pa.list_(pa.int32())] * with_ids
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
    rows = None
    vocabulary.forget()  # the worker lives on, beside those of later stages
    return_memory()


def fill_pattern(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill one sequence with least slack.

    The longest remaining piece is always taken; a subset sum over the others
    finds what comes closest to the capacity.
    """
    longest = max(counts)
    room = capacity - longest
    fits = (1 << (room + 1)) - 1
    sums, steps = [1], []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, take = min(counts[length] - (length == longest), room // length), 1
        while left > 0 and not sums[-1] >> room & 1:
            take = min(take, left)  # 1, 2, 4, ... pieces at once reach every count
            sums.append((sums[-1] | sums[-1] << length * take) & fits)
            steps.append((length, take))
            left, take = left - take, take * 2
        if sums[-1] >> room & 1:
            break
    rest, pattern = sums[-1].bit_length() - 1, Counter({longest: 1})
    for (length, take), before in zip(reversed(steps), reversed(sums[:-1])):
        if not before >> rest & 1:
            pattern[length] += take
            rest -= length * take
    return dict(pattern)


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for all pieces, sorted by length and rank.

    Each row serves the pieces of one length from rank ``from`` on: ``each`` of
    them in one sequence, side by side from ``offset``, over ``repeats`` sequences.
    """
    left, used, rows, sequence = dict(counts), Counter(), [], 0
    while left:
        pattern = fill_pattern(left, capacity)
        repeats, offset = min(left[length] // n for length, n in pattern.items()), 0
        for length, n in sorted(pattern.items(), reverse=True):
            rows.append((length, used[length], n, sequence, offset))
            offset += n * length
            used[length] += n * repeats
            left[length] -= n * repeats
            if not left[length]:
                del left[length]
        sequence += repeats
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _place_batches(batches: Iterator[pa.RecordBatch], places: np.ndarray) -> Iterator[pa.RecordBatch]:
    lengths = places[:, 0]
    key = lengths * (1 << 48) + places[:, 1]
    for batch in batches:
        length, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
        row = places[np.searchsorted(key, length * (1 << 48) + rank, side="right") - 1]
        behind = rank - row[:, 1]
        columns = {name: batch.column(name) for name in batch.schema.names if name != "rank"}
        columns["sequence_id"] = pa.array(row[:, 3] + behind // row[:, 2])
        columns["offset"] = pa.array(row[:, 4] + behind % row[:, 2] * length)
        yield pa.record_batch(columns)


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 2,
                   capacity: int = 4096, with_ids: bool = False) -> DataFrame:
    """Pieces of all documents and their places in sequences of ``capacity``.

    ``tokenizer`` is the path of a vocabulary that drops white space.  A
    document is its token ids and ``end_id``; null and empty texts are that id
    alone.  Returns for each piece ``id_col``, start and length in the document,
    ids_crc32 (of its ids in 32 bits), doc_tokens, sequence_id and offset;
    ``with_ids`` adds the ids.  Repeated rows are packed each; an empty table
    gives no pieces; other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    space = Workspace(spark, "packing")
    fields = "id long, start long, length long, ids_crc32 long, doc_tokens long"
    ids = ", ids array<int>" if with_ids else ""
    cut = partial(_piece_batches, path=tokenizer, end_id=end_id, capacity=capacity, with_ids=with_ids)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    pieces = space.keep(rows.mapInArrow(cut, f"{fields}, shard long, rank long{ids}"), "pieces")

    in_shard = pieces.groupBy("length", "shard").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # Written first, so that Spark knows its size: while small, it is broadcast and the pieces stay where they are.
    base = space.keep(in_shard.select("length", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")), "base")
    counts = {r.length: r.n for r in in_shard.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # capacity rows at most
    places = plan_sequences(counts, capacity)

    ranked = pieces.join(base, ["length", "shard"]).select(
        "id", "start", "length", "ids_crc32", "doc_tokens", (F.col("rank") + F.col("base")).alias("rank"), *(["ids"] if with_ids else []))
    placed = ranked.mapInArrow(partial(_place_batches, places=places), f"{fields}{ids}, sequence_id long, offset long")
    return placed.withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
