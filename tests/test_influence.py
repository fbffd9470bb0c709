"""Influence scores against the exact solution of their equations."""

from __future__ import annotations

import random

import numpy as np

from textgraph.operators import graph
from textgraph.operators.graph import user_influence


def test_scores_are_within_one_percent_of_the_solution(spark):
    rng = random.Random(1)
    lists = {i: sorted({rng.choice([0, 1, rng.randint(0, 44)]) for _ in range(rng.randint(0, 5))} - {i}) for i in range(40)}
    rows = [(i, ",".join(map(str, f)) + f",{i},x") for i, f in lists.items()] + [(50, None)]
    got = {r.user_id: r.score for r in user_influence(spark.createDataFrame(rows, "user_id long, friends string")).collect()}
    nodes = sorted({*lists, 50, *(f for fs in lists.values() for f in fs)})
    place, n = {u: i for i, u in enumerate(nodes)}, len(nodes)
    passed = np.full((n, n), 1 / n)
    for user, friends in lists.items():
        if friends:
            passed[:, place[user]] = 0
            passed[[place[f] for f in friends], place[user]] = 1 / len(friends)
    exact = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    assert sorted(got) == nodes
    assert all(abs(got[u] / exact[place[u]] - 1) < 0.01 for u in nodes)


def test_no_users_no_scores(spark):
    assert user_influence(spark.createDataFrame([], "user_id long, friends string")).count() == 0


def test_no_step_shuffles_a_row_for_each_friendship(spark, monkeypatch):
    stored, store = [], graph.store
    monkeypatch.setattr(graph, "store", lambda df, name: stored.append(store(df, name)) or stored[-1])
    friends = [(i, ",".join(str(j) for j in range(20) if j != i)) for i in range(20)]
    assert user_influence(spark.createDataFrame(friends, "user_id long, friends string")).count() == 20
    assert max(table.count() for table in stored) == 20
