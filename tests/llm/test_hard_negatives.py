"""Mined negatives against a search of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from textgraph.llm import hard_negatives
from textgraph.llm.hard_negatives import Walk, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def _expected(rows, every=10, k=5):
    vectors = {i: np.floor(np.array(v) * 256).astype(int) for i, v, _, _ in rows}
    labels, out = {i: label for i, _, label, _ in rows}, set()
    for a in (i for i in vectors if i % every == 0):
        peers = [i for i in vectors if i != a and len(vectors[i]) == len(vectors[a])]
        score = {i: int(vectors[i] @ vectors[a]) for i in peers}
        order = sorted(peers, key=lambda i: (-score[i], i))
        for p in [i for i in order if labels[i] == labels[a]][:k]:
            near = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out |= {(a, p, r, i, score[p], score[i]) for r, i in enumerate(near[:k], 1)}
    return out


def _rows(rng, n=400, dims=8):
    points = rng.normal(size=(n, dims)) + 2 * rng.normal(size=(5, dims))[np.arange(n) % 5]
    points[50:110] = points[50]  # ties
    points[200:210] = 0
    points[210:220] *= 40
    return [(i, p.tolist(), int(rng.integers(0, 3)), "own") for i, p in enumerate(points)]


@pytest.mark.parametrize(("members", "tile"), [(256, 32_768), (4, 60)])
def test_negatives_equal_those_of_all_pairs(spark, monkeypatch, members, tile):
    monkeypatch.setattr(hard_negatives, "MEMBERS", members)
    monkeypatch.setattr(hard_negatives, "TILE_CANDIDATES", tile)
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", tile // 8)
    rows = _rows(np.random.default_rng(members))
    rows += [(1000, [1.0, 2.0], 1, ""), (1001, [1.0, 2.5], 1, ""), (1002, [1.0, 1.8], 2, ""), (1010, [], 1, "")]
    odd = [(2000, None, 1, ""), (2010, [1.0] * 8, None, ""), (2020, [float("nan")] * 8, 1, ""), (2030, [None] * 8, 1, "")]
    odd += [(2040, [1e30] * 8, 1, ""), (None, [1.0] * 8, 1, "")]
    frame = spark.createDataFrame(rows + odd, SCHEMA).repartition(3)
    got = [tuple(r) for r in mine_hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(rows)


def test_tables_without_anchors_labels_or_rows(spark):
    frame = spark.createDataFrame([(i, [float(i), 1.0], 1, "") for i in range(20)], SCHEMA)
    for case in (frame, frame.limit(0), frame.withColumn("label", F.lit(None).cast("int"))):
        assert mine_hard_negatives(case, F.col("vec_id") % 10 == 0).count() == 0
    assert mine_hard_negatives(frame, F.lit(False)).count() == 0


def test_a_walk_ends_where_the_bound_certifies_the_result():
    rng = np.random.default_rng(8)
    x = np.floor(rng.normal(size=(20_000, 2)) * 256)
    bound = np.linalg.norm(x, axis=1)
    order = np.argsort(-bound)
    anchor = np.array([[256.0, 0.0]])
    walk = Walk(anchor, np.array([1]), np.array([-1]), np.array([0]), np.array([-(2**62)]), np.array([2**62]), 5, True)
    walk.read(x[order], np.ones(len(x)), order, bound[order])
    best = np.lexsort((np.arange(len(x)), -(x @ anchor[0])))[:5]
    assert walk.kept[0][0].tolist() == best.tolist()
    assert walk.steps < 5
