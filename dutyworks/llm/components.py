"""Connected components of a link table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyworks.llm.cluster import Workspace


def connected_components(edges: DataFrame, space: Workspace) -> DataFrame:
    """Rows (node, component) for every node of ``edges`` (a, b: long).

    The component is the smallest node reachable.  Alternates two steps until
    nothing changes: every node hands its larger neighbours to its smallest
    neighbour, then its smaller ones.  Each step is a combined minimum and a
    join, so a node with very many links is summed before it moves and its
    rows can be split over tasks.  Nulls and self-links are ignored.
    """
    edges = edges.select("a", "b").where("a <> b")
    edges = space.keep(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Now a > b in every row: a node's smaller neighbours join the smallest.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = space.keep(small.unionAll(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the sets of ``left[i]`` and ``right[i]`` in place.

    ``labels[i]`` is a member of i's set with an index of at most i; sets are
    fully merged when following labels from any member ends at their minimum.
    """
    while len(left):
        a, b = _root(labels, left), _root(labels, right)
        differ = a != b
        left, right = np.minimum(a, b)[differ], np.maximum(a, b)[differ]
        np.minimum.at(labels, right, left)


def _root(labels: np.ndarray, at: np.ndarray) -> np.ndarray:
    at = labels[at]
    while True:
        up = labels[at]
        if np.array_equal(up, at):
            return at
        at = up


def settle_labels(labels: np.ndarray) -> np.ndarray:
    """The minimum of each index's set."""
    return _root(labels, np.arange(len(labels)))
