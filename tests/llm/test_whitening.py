"""Exact whitening against numpy's eigenvectors, and the exact steps on matrices with known answers."""

from __future__ import annotations

import numpy as np
import pytest

from eventlens.llm import exact_whitening as w
from eventlens.llm import jobs

VECTORS = "vec_id long, embedding array<float>, n int, placed string"


def test_coordinates_match_numpy(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").collect()
    x = np.floor(1024 * np.array([r.embedding for r in rows], float))
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ axes[:, :-9:-1] / np.sqrt(values[:-9:-1])
    got = jobs.whitened_embeddings(spark, sf_dir).toPandas()
    table = got.pivot(index="vec_id", columns="component", values="whitened").loc[[r.vec_id for r in rows]].to_numpy()
    assert np.allclose(table * np.sign((table * want).sum(0)), want, atol=1e-9)
    assert np.allclose(got.groupby("component").explained.first(), values[:-9:-1] / values.sum())
    assert got.identity_error.max() < 1e-9 and set(got.n) == {len(rows)}
    exact = ((len(x) * x - x.sum(0)) ** 2).sum(1)
    assert got.drop_duplicates("vec_id").set_index("vec_id").deviation.loc[rows[0].vec_id] == exact[0]


def test_polynomial_and_roots_of_known_matrices(spark):
    matrix = np.array([[2, 0, 0], [0, 5, 0], [0, 0, 5]], object)
    polynomial = w.characteristic_polynomial(spark, matrix)
    assert polynomial == [-50, 45, -12, 1]  # (x - 2)(x - 5)(x - 5)
    assert [w.roots_above(polynomial, t) for t in (0, 1, 2, 4, 5)] == [3, 3, 2, 2, 0]
    assert [(r / 2 ** w.ROOT_BITS, n) for r, n in w.largest_roots(polynomial, 12, 3)] == [(5, 2), (2, 1)]
    pair = np.array(w.null_vectors(matrix, 5 << w.ROOT_BITS, 2))
    assert np.allclose(pair @ pair.T, np.eye(2)) and np.allclose(pair[:, 0], 0)
    r = np.random.default_rng(1).integers(-9, 9, (12, 12))
    assert np.allclose([float(c) for c in w.characteristic_polynomial(spark, (r @ r.T).astype(object))][::-1], np.poly(r @ r.T), rtol=1e-6)


@pytest.mark.parametrize("rows, ids, components", [
    ([], [], 0),
    ([(1, [1.0, 2.0])], [], 0),  # one vector has no variance
    ([(1, [1.0, 2.0, 0.0]), (2, [2.0, 1.0, 0.0]), (3, None), (4, [1.0, float("nan"), 0.0]), (5, [3.0]),
      (6, [None, 1.0, 1.0]), (7, []), (8, [float("inf"), 1.0, 1.0])], [1, 2], 1),
    # equal variances in all directions, and a repeated row
    ([(i, [float(i == 1) - float(i == 2), float(i == 3) - float(i == 4)]) for i in (1, 2, 3, 4)], [1, 2, 3, 4], 2),
    ([(None, [0.0, 4.0]), (9, [1.0, 0.0]), (9, [1.0, 0.0])], [9, 9, None], 1),
])
def test_odd_vectors(spark, rows, ids, components):
    got = w.whitened(spark.createDataFrame([(*r, 1, "x") for r in rows], VECTORS)).collect()
    assert sorted((r.vec_id for r in got), key=str) == sorted(ids * components, key=str)
    assert all(r.identity_error < 1e-9 for r in got)
