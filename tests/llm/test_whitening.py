"""Whitened components against a dense eigenvalue solver."""

from __future__ import annotations

import numpy as np
import pytest

from textgraph.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, component string"


@pytest.mark.parametrize(("rows", "size"), [(40, 9), (6, 8), (3, 1)])
def test_factor_and_rotations_give_the_eigenvalues(rows, size):
    x = np.random.default_rng(rows).normal(size=(rows, size))
    x -= x.mean(0)
    scatter = x.T @ x
    factor = whitening.pivoted_cholesky(scatter)
    assert factor.shape[1] == min(rows - 1, size)
    assert np.allclose(factor @ factor.T, scatter)
    values, vectors = whitening.eigen(scatter)
    assert np.allclose(values, np.linalg.eigvalsh(scatter)[::-1][: len(values)])
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)))
    assert np.allclose(scatter @ vectors, vectors * values)


def test_whitened_vectors_match_a_dense_solver(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(300, 6)) * [3, 2, 1.5, 1, 0.5, 0.2] + 5
    points[250:] = points[0]  # copies count once
    rows = [(i, p.tolist(), "own") for i, p in enumerate(points)]
    rows += [(900, None, ""), (901, [1.0, None] * 3, ""), (902, [float("nan")] * 6, ""), (903, [float("inf")] * 6, "")]
    rows += [(910, [1.0, 2.0], ""), (911, [3.0, 2.0], ""), (920, [7.0], ""), (921, [], "")]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()

    x = np.floor(points * 256)
    fit = np.unique(x, axis=0)
    n, centred = len(fit), fit - fit.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    white = ((x - fit.mean(0)) @ vectors / np.sqrt(values))[:, ::-1]
    main = [r for r in got if r.vec_id < 900]
    assert len(main) == 4 * len(points) and {r.n for r in main} == {n}
    for component in range(1, 5):
        column = {r.vec_id: r for r in main if r.component == component}
        found = np.array([column[i].whitened for i in range(len(points))])
        assert np.allclose(found, white[:, component - 1] * np.sign(found[0] * white[0, component - 1]))
        assert column[0].explained == pytest.approx(values[-component] / values.sum())
    apart = [int(((n * row - fit.sum(0)) ** 2).sum()) for row in x]
    assert [r.deviation for r in sorted(main, key=lambda r: r.vec_id) if r.component == 1] == apart
    assert max(r.identity_error for r in main) < 1e-9
    # two points have one component, on whose axis they are one deviation from their mean
    assert {(r.vec_id, r.component, abs(round(r.whitened, 9))) for r in got if r.vec_id > 900} == {(910, 1, 1.0), (911, 1, 1.0)}


def test_tables_without_variance_and_distances_beyond_a_bigint(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], "") for i in range(5)], SCHEMA)
    assert whitening.whiten(same).count() == 0
    assert whitening.whiten(same.limit(0)).count() == 0
    far = spark.createDataFrame([(1, [1e300, 0.0], ""), (2, [-1e300, 1.0], ""), (3, [0.0, 0.5], "")], SCHEMA)
    rows = whitening.whiten(far).where("component = 1").collect()
    assert {r.vec_id: r.deviation is None for r in rows} == {1: True, 2: True, 3: False}
