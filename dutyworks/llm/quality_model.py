"""A quality classifier trained without labels.

Several simple rules vote on every document: good, bad or no opinion.
Expectation-maximisation over the counts of vote patterns estimates how often
each rule is right, and from that how likely a document with given votes is
good.  These likelihoods teach a linear scorer over hashed character triples,
which then judges whole texts, also where all rules abstain.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyworks.llm.cluster import ship_package, small_batches
from dutyworks.llm.quality_rules import COMMON_WORDS

BUCKETS = 1 << 11
GOOD, BAD, NONE = 1, 0, 2


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, BAD).when(good, GOOD).otherwise(NONE)


def votes(text: Column) -> Column:
    """One digit for each labelling rule, as a string."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    words = F.array_remove(F.split(text, "\\s+"), "")
    many = F.size(words) >= 20
    marks = F.regexp_count(text, F.lit("[*#$%&|<>{}]")) / chars
    capitals = F.regexp_count(text, F.lit("\\p{Lu}")) / chars
    stops = F.regexp_count(text, F.lit("[.?!](?=\\s|$)")) / F.greatest(F.size(words), F.lit(1))
    shouts = F.regexp_count(text, F.lit("!!|\\?\\?")) / F.greatest(F.size(words), F.lit(1))
    fresh = F.size(F.array_distinct(words)) / F.greatest(F.size(words), F.lit(1))
    common = F.size(F.filter(words, lambda w: w.isin(*COMMON_WORDS))) / F.greatest(F.size(words), F.lit(1))
    return F.concat(
        _vote(marks > 0.03, marks < 0.005), _vote(capitals > 0.3, capitals < 0.08),
        _vote(many & (stops > 0.5), many & (stops > 0.04) & (stops < 0.3)), _vote(shouts > 0.2, F.lit(False)),
        _vote(many & (fresh < 0.3), many & (fresh > 0.5)), _vote(many & (common < 0.08), many & (common > 0.2)))


def label_patterns(counts: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """Likelihood that a document with each vote pattern is good.

    Rules are taken to err independently; those that mostly agree with the
    others gain weight.  Starts from the majority of votes.
    """
    patterns = list(counts)
    if not patterns:
        return {}
    seen = np.array([[int(v) for v in p] for p in patterns])
    n = np.array([counts[p] for p in patterns], float)
    ups, downs = (seen == GOOD).sum(1), (seen == BAD).sum(1)
    good = (ups + 1.5) / (ups + 2 * downs + 2)
    each = np.stack([seen == v for v in (BAD, GOOD)], 2).astype(float)  # no opinion tells nothing
    for _ in range(rounds):
        share = (n * good).sum() / n.sum()
        share = min(max(share, 0.01), 0.99)
        odds = np.full(len(n), np.log(share / (1 - share)))
        chance = [np.einsum("p,prv->rv", n * w, each) + 1 for w in (good, 1 - good)]
        chance = [c / c.sum(1, keepdims=True) for c in chance]
        odds += np.einsum("prv,rv->p", each, np.log(chance[0]) - np.log(chance[1]))
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return dict(zip(patterns, good.tolist()))


def features(text: bytes | None) -> np.ndarray:
    """Square roots of the shares of hashed byte triples, smaller for short texts."""
    counts = np.zeros(BUCKETS)
    raw = np.frombuffer(text or b"", np.uint8)
    for at in range(0, len(raw), 1 << 20):
        b = raw[at:at + (1 << 20) + 2].astype(np.uint32)
        code = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761) >> np.uint32(21)
        counts += np.bincount(code, minlength=BUCKETS)
    return np.sqrt(counts / (counts.sum() + 100)).astype(np.float32)


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        rows = [features(text.as_py()).tobytes() for text in batch.column(1)]
        yield pa.record_batch([batch.column(0), pa.array(rows, pa.binary())], ["votes", "x"])


def fit_scorer(x: np.ndarray, good: np.ndarray, steps: int = 400, rate: float = 4.0, shrink: float = 1e-4) -> np.ndarray:
    """Weights (the last is the constant) of a logistic model of ``good``."""
    x = np.c_[x, np.ones(len(x))].astype(np.float32)
    weights, pace = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    for _ in range(steps):
        miss = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - good
        pace = 0.9 * pace - rate * (x.T @ miss / len(x) + shrink * weights)
        weights = weights + pace
    return weights


def train_scorer(docs: DataFrame, text_col: str = "text", sample: int = 4000, seed: int = 7) -> np.ndarray:
    """Fit the scorer: votes are counted over all of ``docs``, and about
    ``sample`` documents at random, with the likelihoods of their votes, teach it."""
    ship_package(docs.sparkSession)
    patterns = docs.select(votes(F.col(text_col)).alias("votes")).groupBy("votes").count()
    counts = {r["votes"]: r["count"] for r in patterns.collect()}  # 3 to the power of the rules at most
    total = sum(counts.values())
    if not total:
        return np.zeros(BUCKETS + 1, np.float32)
    likely = label_patterns(counts)

    drawn = docs.select(F.col(text_col).alias("text")).sample(min(1.0, sample / total), seed).limit(2 * sample)
    rows = drawn.select(votes(F.col("text")).alias("votes"), F.col("text").cast("binary")).mapInArrow(_feature_batches, "votes string, x binary").toArrow()
    if not rows.num_rows:
        return np.zeros(BUCKETS + 1, np.float32)
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float32).reshape(-1, BUCKETS)
    return fit_scorer(x, np.array([likely.get(v, 0.5) for v in rows["votes"].to_pylist()], np.float32))


def _score_batches(batches: Iterator[pa.RecordBatch], weights: np.ndarray, text_at: int, least: float, only_kept: bool) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        texts = batch.column(0).field(text_at).cast(pa.binary())
        found = np.array([features(text.as_py()) @ weights[:-1] + weights[-1] for text in texts], np.float64)
        score = 1 / (1 + np.exp(-np.clip(found, -30, 30)))
        out = pa.record_batch([batch.column(0), pa.array(score), pa.array(score >= least)], ["row", "score", "kept"])
        yield out.filter(out.column("kept")) if only_kept else out


def classify_documents(docs: DataFrame, text_col: str = "text", least: float = 0.4, sample: int = 4000, only_kept: bool = False) -> DataFrame:
    """All columns of ``docs`` in the struct ``row``, with score and kept.

    ``kept`` is whether the score reaches ``least``.  Null texts count as empty,
    whose score is that of the model's constant; repeated rows get one score.
    """
    weights = train_scorer(docs, text_col, sample)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    judge = partial(_score_batches, weights=weights, text_at=docs.columns.index(text_col), least=least, only_kept=only_kept)
    return rows.mapInArrow(judge, f"{rows.schema.simpleString()[7:-1].replace('row:', 'row ', 1)}, score double, kept boolean")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier keeps."""
    return classify_documents(docs, only_kept=True).select("row.*")


def classified_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score and verdict for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return classify_documents(docs).select("row.doc_id", "score", "kept")
