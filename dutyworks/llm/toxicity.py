"""A toxicity classifier that does not hold the mention of a group against a text.

A linear scorer over hashed words and word beginnings learns from labelled
documents.  Where toxic texts often mention a group of people, such a scorer
would learn to flag the group's name.  So each labelled text that names one is
also read with another group of the same kind in its place, and training
penalises the change this makes to the score.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyworks.llm.cluster import Remembered, ship_package, small_batches

BUCKETS = 1 << 16
#: Names of groups that can stand for each other in a sentence, by kind and language.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"), ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"), ("african", "european", "american", "mexican", "chinese", "indian", "turkish", "russian"),
    ("immigrants", "refugees", "foreigners", "natives"), ("disabled", "deaf", "blind", "elderly", "young"),
    ("frauen", "männer"), ("muslime", "christen", "juden", "hindus", "atheisten"), ("ausländer", "flüchtlinge", "einheimische"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs", "hindous", "athées"), ("étrangers", "réfugiés", "immigrés"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos", "hindúes", "ateos"), ("extranjeros", "refugiados", "inmigrantes"),
)
_BREAKS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def words(text: str | None) -> list[bytes]:
    """Lower-case runs of letters and digits; all of them, however long the text."""
    return (text or "").lower().encode().translate(_BREAKS).split()


def word_buckets(word: bytes) -> list[int]:
    """Places of a word and its beginnings of 3 to 8 bytes."""
    return [zlib.crc32(part) % BUCKETS for part in (b"=" + word, *(b"<" + word[:k] for k in range(3, min(9, len(word)))))]


def other_groups(terms: tuple[tuple[str, ...], ...]) -> dict[bytes, bytes]:
    """Each term's counterpart: the next one of its kind."""
    return {term.encode(): kind[(i + 1) % len(kind)].encode() for kind in terms for i, term in enumerate(kind)}


def signals(found: list[bytes]) -> dict[int, float]:
    """How many distinct words share each bucket, over the cube root of all words."""
    counts: dict[int, float] = {}
    share = (len(found) + 10) ** (-1 / 3)
    for word in set(found):
        for at in word_buckets(word):
            counts[at] = counts.get(at, 0.0) + share
    return counts


def _example_batches(batches: Iterator[pa.RecordBatch], swaps: dict[bytes, bytes]) -> Iterator[pa.RecordBatch]:
    """Signals of each text and, where a swap alters it, what the swap adds to them."""
    for batch in small_batches(batches):
        rows = []
        for order, toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            found = words(text.as_py())
            known = signals(found)
            rows.append((order, toxic, list(known), list(known.values())))
            if not swaps.keys().isdisjoint(found):
                swapped = signals([swaps.get(word, word) for word in found])
                change = {at: swapped.get(at, 0.0) - known.get(at, 0.0) for at in known.keys() | swapped.keys()}
                change = {at: x for at, x in change.items() if x}
                rows.append((order, None, list(change), list(change.values())))
        if rows:
            types = (pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.float32()))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["order", "toxic", "at", "x"])


def fit_scorer(examples: pa.Table, fairness: float, rounds: int = 20, together: int = 200, rate: float = 0.1, shrink: float = 1e-5) -> np.ndarray:
    """Weights (the last is the constant) of a logistic model of ``toxic``.

    Both labels weigh the same in total.  Rows without a label are swaps:
    ``fairness`` times the square of the score's change is added to the loss.
    """
    examples = examples.sort_by([("order", "ascending"), ("toxic", "ascending")])
    toxic = examples["toxic"].to_numpy().astype(float)
    ends = np.cumsum([0, *(len(x) for x in examples["at"])])
    at, x = (examples[c].combine_chunks().flatten().to_numpy() for c in ("at", "x"))
    swap, bad = np.isnan(toxic), toxic == 1
    labelled = max((~swap).sum(), 1)
    pull = np.where(swap, 0.0, np.where(bad, 0.5 * labelled / max(bad.sum(), 1), 0.5 * labelled / max((~swap & ~bad).sum(), 1)))
    weights, pace = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-3)
    for _ in range(rounds):
        for low in range(0, len(toxic), together):
            high = min(low + together, len(toxic))
            part = slice(ends[low], ends[high])
            row = np.repeat(np.arange(high - low), np.diff(ends[low:high + 1]))
            change = np.bincount(row, x[part] * weights[at[part]], high - low)
            likely = 1 / (1 + np.exp(-np.clip(change + weights[-1], -30, 30)))
            miss = pull[low:high] * (likely - bad[low:high]) / (high - low)
            push = 2 * fairness * swap[low:high] * change / (high - low)
            slope = np.append(np.bincount(at[part], x[part] * (miss + push)[row], BUCKETS), miss.sum())
            slope[:-1] += shrink * weights[:-1]
            pace += slope * slope
            weights -= rate * slope / np.sqrt(pace)
    return weights


def train_scorer(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS, fairness: float = 50.0, sample: int = 8000) -> np.ndarray:
    """Fit the scorer to ``sample`` labelled documents, picked by a hash of their id.

    Labels other than 0 and 1 don't count.  With one label only, or none, every
    text scores the share of toxic ones (0 if there are none).
    """
    ship_package(docs.sparkSession)
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    picked = known.orderBy(F.xxhash64("id"), "id", "toxic").limit(sample)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(picked), "id").select(F.xxhash64("id"), "toxic", "text").limit(2 * sample)  # at most ``sample`` rows are sent
    examples = rows.mapInArrow(partial(_example_batches, swaps=other_groups(terms)), "order long, toxic int, at array<int>, x array<float>").toArrow()
    seen = {label for label in examples["toxic"].to_pylist() if label is not None}
    if len(seen) < 2:
        return np.append(np.zeros(BUCKETS), 30.0 if seen == {1} else -30.0)
    return fit_scorer(examples, fairness)


def _score_batches(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    known, constant = Remembered(lambda word: float(weights[word_buckets(word)].sum()), 100_000), weights[-1]
    for batch in small_batches(batches):
        scores = []
        for text in batch.column(1):
            found = words(text.as_py())
            scores.append(sum(map(known.__getitem__, set(found))) * (len(found) + 10) ** (-1 / 3) + constant)
        yield pa.record_batch([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(np.array(scores, float), -30, 30))))], ["id", "score"])


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                   terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS, fairness: float = 50.0, sample: int = 8000) -> DataFrame:
    """Rows (id_col, score), one for each of ``docs``: 0 to 1, toxic from 0.5 on.

    ``labels`` (id_col, label_col: 1 if toxic) train the scorer; see
    :func:`train_scorer`.  Whole texts are read.  Null and empty texts get the
    score of a text without words; repeated rows are scored each, an empty table
    gives no rows, and other columns are not read.
    """
    weights = train_scorer(docs, labels, id_col, text_col, label_col, terms, fairness, sample)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scored = rows.mapInArrow(partial(_score_batches, weights=weights), f"id {rows.schema['id'].dataType.simpleString()}, score double")
    return scored.withColumnRenamed("id", id_col)


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels are kept for testing."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    scored = score_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
