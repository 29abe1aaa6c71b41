"""Whitened vectors against the eigenvectors that NumPy finds."""

import numpy as np
from pyspark.sql import functions as F

from dutyworks.llm.whitening import whiten_vectors


def test_components_equal_numpys(spark):
    rng = np.random.default_rng(3)
    made = (rng.standard_normal((400, 9)) @ rng.standard_normal((9, 9))).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    rows += [(1000 + i, made[5].tolist()) for i in range(300)]  # copies weigh nothing in the fit
    odd = [(2000, None), (2001, [1.0] * 8 + [None]), (2002, [float("nan")] + [0.0] * 8), (2003, [float("-inf")] * 9)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumns({c: F.lit("clash") for c in ("id", "x", "n", "component")})
    found = sorted(whiten_vectors(vectors).collect(), key=lambda r: (r.vec_id, r.component))
    assert [(r.vec_id, r.component) for r in found] == [(i, c) for i, _ in rows for c in (1, 2, 3, 4)]

    x = np.floor(256 * np.array([v for _, v in rows])).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    e, q = np.linalg.eigh(centred.T @ centred / n)
    e, q = e[::-1], q[:, ::-1]
    want = (x - sums / n) @ q[:, :4] / np.sqrt(e[:4])
    got = np.array([r.whitened for r in found]).reshape(-1, 4)
    assert np.abs(got * np.sign((got * want).sum(0)) - want).max() < 1e-9
    assert [r.deviation for r in found[::4]] == np.square(n * x - sums).sum(1).tolist()
    assert {r.n for r in found} == {n} and {r.identity_error < 1e-9 for r in found} == {True}
    assert np.allclose([r.explained for r in found[:4]], e[:4] / e.sum(), rtol=1e-9)


def test_few_directions(spark):
    """Vectors on a line have one component; equal ones, or none, have none."""
    line = spark.createDataFrame([(i, [i / 256, 2 * i / 256, 0.0]) for i in range(-2, 3)] + [(9, [])], "vec_id long, embedding array<double>")
    found = whiten_vectors(line).collect()
    assert [r.component for r in found] == [1] * 6 and abs(found[0].explained - 1) < 1e-12
    assert np.isclose(sorted(r.whitened ** 2 for r in found)[-1], 2)  # the ends lie at the square root of 2
    assert whiten_vectors(line.where("vec_id = 1")).collect() == [] and whiten_vectors(line.limit(0)).collect() == []


def test_sums_beyond_64_bits_are_null(spark):
    far = spark.createDataFrame([(0, [0.0]), (1, [1.0]), (2, [2.0 ** 30])], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.deviation for r in whiten_vectors(far).collect()}
    x = [0, 256, 2 ** 38]
    assert got == {i: d if (d := (3 * v - sum(x)) ** 2) < 2 ** 63 else None for i, v in enumerate(x)}
