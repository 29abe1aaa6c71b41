"""Near-duplicate vectors by cosine, found within cells of a spherical k-means.

Every vector belongs to the cell of its most similar centroid.  Two similar
vectors may lie on either side of a border, so a vector also visits each cell
whose border is nearer than two linked vectors can be apart.  A cell is cut
into blocks; tasks compare pairs of blocks as matrix products.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyworks.llm.cluster import Workspace, ship_package
from dutyworks.llm.components import connected_components, merge_labels, settle_labels

BLOCK = 2048


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 10, seed: int = 7) -> np.ndarray:
    """Unit centroids of unit ``vectors``; fewer than ``cells`` if vectors are few."""
    order = np.random.default_rng(seed).permutation(len(vectors))
    centroids = vectors[order[:cells]]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centroids)
    return np.unique(centroids, axis=0)


def _units(column: pa.Array, size: int) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def visited_cells(units: np.ndarray, centroids: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, cell, own cell) of each vector's own cell and those it visits.

    A border between two centroids is a plane through the origin.  Linked
    vectors are at most ``reach`` apart, so one further from the border than
    that has no partner behind it.  A pair is compared in the lower of its two
    cells: higher ones need no visit.
    """
    near = units @ centroids.T
    own = near.argmax(1)
    reach = math.sqrt(2 - 2 * least) + 1e-9
    apart = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 0))
    within = near.max(1)[:, None] - near <= reach * apart[own]
    within &= np.arange(len(centroids))[None, :] <= own[:, None]
    rows, cells = np.nonzero(within)
    return rows, cells, own[rows]


def _compare_blocks(key: tuple[pa.Scalar, ...], table: pa.Table, least: float) -> pa.Table:
    """Links of each vector in this pair of blocks, and the first of its set."""
    size, low, high = key[1].as_py(), key[3].as_py(), key[4].as_py()
    order = np.argsort(table["first"].to_numpy(), kind="stable")
    table = table.take(pa.array(order)).combine_chunks()
    ids, many, home, block = (table[c].to_numpy() for c in ("first", "many", "home", "block"))
    units = _units(table["embedding"].combine_chunks(), size)
    links, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    for a in range(0, len(left), BLOCK):
        for b in range(0, len(right), BLOCK):
            i, j = left[a:a + BLOCK], right[b:b + BLOCK]
            close = (units[i] @ units[j].T >= least) & (home[i][:, None] | home[j][None, :])
            if low == high:
                close &= i[:, None] < j[None, :]
            x, y = np.nonzero(close)
            x, y = i[x], j[y]
            links += np.bincount(x, many[y], len(ids)).astype(np.int64) + np.bincount(y, many[x], len(ids)).astype(np.int64)
            merge_labels(labels, x, y)
    found = links > 0
    return pa.table({"first": ids[found], "links": links[found], "root": ids[settle_labels(labels)][found]})


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                           least: float = 0.98, cells: int = 64, sample: int = 20_000, block: int = BLOCK) -> DataFrame:
    """Rows (id_col, n_links, component_id, kept), one for each vector.

    Vectors of one label and length link from a cosine of ``least`` on (above
    0); ``component_id`` is the smallest id reachable and ``kept`` its vector.
    Vectors without id, label or direction (null, empty, zero, or with a null or
    non-finite component) have no links and are kept.  Centroids are fitted to
    about ``sample`` vectors; all are assigned and compared.  Equal vectors are
    compared once and counted as many.  Other columns are not read.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    space = Workspace(spark, "vectors")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("embedding"), F.col(label_col).alias("label"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 1e150))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: F.abs(x) > 1e-150)
    valid = rows.where(usable)
    classes = space.keep(valid.groupBy("label", "embedding").agg(F.min("id").alias("first"), F.count("*").alias("many")), "classes")

    sizes = {r["n"]: r["count"] for r in classes.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count")).limit(100).collect()}
    centroids = {}
    for size, count in sizes.items():
        drawn = classes.where(F.size("embedding") == size).select("embedding").sample(min(1.0, sample / count), 7).limit(2 * sample).toArrow()
        if drawn.num_rows:
            centroids[size] = spherical_kmeans(_units(drawn["embedding"].combine_chunks(), size), cells)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes_here = batch.column("size").to_numpy()
            for size in np.unique(sizes_here):
                part = batch.filter(pa.array(sizes_here == size))
                if int(size) in centroids:
                    at, cell, own = visited_cells(_units(part.column("embedding"), int(size)), centroids[int(size)], least)
                else:  # rare lengths have one cell
                    at = np.arange(part.num_rows)
                    cell = own = np.zeros(len(at), np.int64)
                moved = part.take(pa.array(at))
                yield pa.record_batch([*moved.columns, pa.array(cell), pa.array(cell == own)], [*moved.schema.names, "cell", "home"])

    kind = rows.schema["label"].dataType.simpleString()
    fields = f"label {kind}, size int, first long, many long, embedding array<double>"
    assigned = classes.select("label", F.size("embedding").alias("size"), "first", "many", "embedding").mapInArrow(assign, f"{fields}, cell long, home boolean")
    assigned = space.keep(assigned, "assigned")
    blocks = assigned.groupBy("label", "size", "cell").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    placed = assigned.join(blocks, ["label", "size", "cell"]).withColumn("block", F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    paired = placed.withColumn("other", other).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return _compare_blocks(key, table, least)

    found = space.keep(paired.select("label", "size", "cell", "low", "high", "block", "first", "many", "home", "embedding")
                       .groupBy("label", "size", "cell", "low", "high").applyInArrow(compare, "first long, links long, root long"), "found")
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    linked = connected_components(found.select(F.col("first").alias("a"), F.col("root").alias("b")), space)
    of_class = classes.join(links, "first", "left").join(linked.withColumnRenamed("node", "first"), "first", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("many") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    joined = valid.join(of_class, ["label", "embedding"]).select("id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return joined.unionAll(alone).select(F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def deduplicated_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
