"""Whitening of embeddings along their principal components.

Golub-Kahan-Lanczos bidiagonalisation of the centred vectors X: each step is one
pass over the data that multiplies every row with a direction and the results
with the rows again (Xw, then X'u).  The long vectors u are never stored: each is
Xw for a short w.  Every new direction is made orthogonal to all before, twice.
What leaves the cluster is a few sums of the vectors' length; the singular
values of the small bidiagonal matrix give components and deviations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyworks.llm.cluster import Workspace, ship_package

ROWS = 4096


def grid_vector(vector: Column, steps: int = 256) -> Column:
    """Whole numbers of 1 / ``steps``, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("long"))


def _blocks(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            yield part, part.column(column).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, size)


def _sum_batches(batches: Iterator[pa.RecordBatch], mean: np.ndarray, width: int, product: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(width)
    for _, x in _blocks(batches, "x", len(mean)):
        found = product(x - mean)
        total[:len(found)] += found
    yield pa.record_batch([pa.array([total], pa.list_(pa.float64()))], ["sums"])


class CentredRows:
    """The distinct vectors of a written table, seen from their mean."""

    def __init__(self, rows: DataFrame, size: int):
        self.rows = rows
        found = rows.agg(F.count("*"), *(F.sum(F.get("x", F.lit(i))) for i in range(size))).first()
        self.n, self.sums = found[0], np.array([s or 0 for s in found[1:]], np.int64)
        self.mean = self.sums / max(self.n, 1)

    def total(self, product: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
        """Sum of ``product`` (``width`` numbers at most) over blocks of centred
        rows; each task hands on one row of sums."""
        parts = self.rows.mapInArrow(partial(_sum_batches, mean=self.mean, width=width, product=product), "sums array<double>")
        entries = parts.repartition(1).select(F.posexplode("sums").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x"))
        found = np.zeros(width)
        for at, x in entries.collect():
            found[at] = x
        return found


def principal_directions(data: CentredRows, wanted: int, seed: int = 7, precision: float = 1e-14) -> tuple[np.ndarray, np.ndarray, float]:
    """The first components (rows), the variances along them and the whole variance.

    Stops once the wanted triplets' residuals are below ``precision`` times the
    largest singular value, after as many steps as a vector has entries at most.
    Directions without variance are left out.
    """
    size = len(data.mean)
    start = np.random.default_rng(seed).standard_normal(size)
    right, left, back = [start / np.linalg.norm(start)], np.zeros((size, 0)), np.zeros((size, 0))
    diagonal, above, whole = [], [], 0.0
    while True:
        v = right[-1]
        w = v - left @ (back.T @ v)  # u = Xw is Xv without its share in earlier u

        def product(x: np.ndarray, w: np.ndarray = w, left: np.ndarray = left) -> np.ndarray:
            u = x @ w
            return np.r_[np.square(x).sum(), u @ u, u @ x, u @ (x @ left)]

        found = data.total(product, 2 + size + left.shape[1])
        whole, square, ahead, shared = found[0], found[1], found[2:2 + size], found[2 + size:2 + size + left.shape[1]]
        w, ahead, square = w - left @ shared, ahead - back @ shared, square - shared @ shared
        if square <= 1e-24 * whole or whole == 0:
            break
        length = np.sqrt(square)
        diagonal.append(length)
        left, back = np.c_[left, w / length], np.c_[back, ahead / length]
        rest, basis = ahead / length - length * v, np.array(right)
        for _ in range(2):
            rest = rest - basis.T @ (basis @ rest)
        following = np.linalg.norm(rest)
        u, values, _ = np.linalg.svd(np.diag(diagonal) + np.diag(above, 1))
        settled = len(diagonal) > wanted and np.all(following * np.abs(u[-1, :wanted]) <= precision * values[0])
        if settled or len(right) == size or following <= 1e-12 * values[0]:
            break
        above.append(following)
        right.append(rest / following)
    if not diagonal:
        return np.zeros((0, size)), np.zeros(0), 0.0
    small = np.zeros((len(diagonal), len(right)))  # one column more than rows if the last step found no new u
    np.fill_diagonal(small, diagonal)
    np.fill_diagonal(small[:, 1:], above)
    _, values, turned = np.linalg.svd(small, full_matrices=False)
    kept = values[:wanted] > 1e-10 * values[0]
    return (turned @ np.array(right))[:wanted][kept], np.square(values[:wanted][kept]) / data.n, whole / data.n


def _whitened_batches(batches: Iterator[pa.RecordBatch], data_n: int, sums: np.ndarray, scaled: np.ndarray, size: int) -> Iterator[pa.RecordBatch]:
    count = len(scaled)
    for part, x in _blocks(batches, "x", size):
        away = data_n * x - sums
        about = np.square(data_n * x.astype(float) - sums).sum(1)
        exact = pa.array(np.square(away).sum(1), pa.int64(), mask=about >= 2.0 ** 63 * (1 - 1e-9))
        each = np.repeat(np.arange(part.num_rows), count)
        yield pa.record_batch([part.column("id").take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), part.num_rows)),
                               exact.take(pa.array(each)), pa.array(((x - sums / data_n) @ scaled.T).ravel())], ["id", "component", "deviation", "whitened"])


def whiten_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4) -> DataFrame:
    """Rows (id_col, component, n, deviation, whitened, explained, identity_error),
    one for each vector and component.

    Vectors are put on a grid of 1/256; each distinct one counts once in means
    and variances, ``n`` of them.  ``deviation`` is the exact squared distance
    from the mean in units of 1 / (256 n), null if it exceeds 64 bits.
    ``explained`` is the component's share of the variance, and
    ``identity_error`` how far the covariance of the whitened fit is from the
    identity.  Vectors that are null or hold a null or non-finite entry are left
    out; a shorter vector counts as if zeros followed.  Components without
    variance are left out, so equal vectors, or a single one, give no rows, like
    an empty table.  Repeated rows are returned each; other columns are not read.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    space = Workspace(spark, "whitening")
    fields = "id long, component int, deviation long, whitened double"
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"))
    finite = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    rows = rows.where(F.coalesce(finite, F.lit(False))).select("id", grid_vector(F.col("v")).alias("x"))
    size = rows.agg(F.max(F.size("x"))).first()[0] or 0
    if size:
        filled = F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("x")))
        rows = rows.withColumn("x", F.when(F.size("x") == size, F.col("x")).otherwise(filled))
    data = CentredRows(space.keep(rows.select("x").distinct(), "distinct"), size)
    found, variances, whole = principal_directions(data, components) if size and data.n else (np.zeros((0, size)), np.zeros(0), 0.0)
    if not len(found):
        return spark.createDataFrame([], f"{id_col} long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    scaled = found / np.sqrt(variances)[:, None]

    def spread(x: np.ndarray) -> np.ndarray:
        y = x @ scaled.T
        return np.r_[y.sum(0), (y.T @ y).ravel()]

    k = len(found)
    sums = data.total(spread, k + k * k)
    middle = sums[:k] / data.n
    covariance = sums[k:].reshape(k, k) / data.n - np.outer(middle, middle)
    error = float(np.abs(covariance - np.eye(k)).max())
    placed = rows.mapInArrow(partial(_whitened_batches, data_n=data.n, sums=data.sums, scaled=scaled, size=size), fields)
    share = F.get(F.array(*(F.lit(float(e / whole)) for e in variances)), F.col("component") - 1)
    return placed.select(F.col("id").alias(id_col), "component", F.lit(data.n).cast("long").alias("n"), "deviation", "whitened", share.alias("explained"), F.lit(error).alias("identity_error"))


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings along their first four components."""
    return whiten_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
