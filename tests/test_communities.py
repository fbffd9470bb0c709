"""Communities planted in a made-up friendship graph are found again."""

from __future__ import annotations

import random

import pytest

from textgraph.operators.communities import find_communities, friend_pairs, modularity


def test_planted_groups_a_hub_and_users_without_friends(spark):
    rng = random.Random(2)
    groups = [range(start, start + 14) for start in (100, 200, 300, 400)]
    edges = {(a, b) for g in groups for a in g for b in rng.sample(g, 7) if a != b}
    edges |= {(a[0], b[0]) for a, b in zip(groups, groups[1:])} | {(5, x) for g in groups for x in g[:4]} | {(5, 400 + i) for i in range(14)}
    edges |= {(900, 901), (901, 900)}
    frame = spark.createDataFrame(sorted(edges), "src long, dst long")
    users = spark.createDataFrame([(u,) for u in {x for e in edges for x in e} | {7}], "user_id long")
    pairs = friend_pairs(frame)
    assert pairs.count() == len({tuple(sorted(e)) for e in edges})
    found = find_communities(pairs, users)
    got = {r.user_id: r.community_id for r in found.collect()}
    want = {x: g[0] for g in groups[:3] for x in g} | {x: 5 for x in [5, *groups[3]]} | {900: 900, 901: 900, 7: 7}
    assert got == want
    assert 0.5 < modularity(pairs, found) < 0.8


def test_modularity_of_two_pairs_and_of_nothing(spark):
    pairs = spark.createDataFrame([(1, 2), (3, 4)], "a long, b long")
    apart = spark.createDataFrame([(1, 1), (2, 1), (3, 3), (4, 3)], "user_id long, community_id long")
    assert modularity(pairs, apart) == pytest.approx(0.5)
    assert modularity(pairs.limit(0), apart) == 0
    users = apart.select("user_id")
    assert {tuple(r) for r in find_communities(pairs.limit(0), users).collect()} == {(i, i) for i in range(1, 5)}
