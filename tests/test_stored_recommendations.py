"""Stored recommendations after random changes against a build from the changed graph."""

from __future__ import annotations

import random

import pytest

from textgraph.operators.graph import hide_friendships, recommend, recommendation_quality
from textgraph.plans import stored_recommendations as stored

EDGE = "src long, dst long"


def _edges(spark, pairs):
    return spark.createDataFrame(sorted(pairs), EDGE)


def test_refreshes_equal_a_rebuild_and_can_be_repeated(spark, tmp_path):
    rng, root = random.Random(6), str(tmp_path / "store")
    ids = range(40)
    graph = {(a, b) for a in ids for b in rng.sample(ids, 5) if a != b} | {(a, 0) for a in ids if a}  # 0 is a hub
    with pytest.raises(FileNotFoundError):
        stored.refresh_recommendations(spark, _edges(spark, graph), _edges(spark, graph), root)
    stored.build_recommendations(spark, _edges(spark, graph), root)
    for _ in range(2):
        added = {(rng.choice(ids), rng.choice(ids)) for _ in range(12)} | {(0, 7), (90, 1)}
        removed = set(rng.sample(sorted(graph), 15)) | {(5, 5), (70, 71)} | set(list(added)[:2])
        graph = (graph - removed) | {(a, b) for a, b in added if a != b}
        for _ in range(2):
            result = stored.refresh_recommendations(spark, _edges(spark, added), _edges(spark, removed), root)
        want = {tuple(r) for r in recommend(_edges(spark, graph)).collect()}
        assert {tuple(r) for r in result.collect()} == want
    changed = spark.read.parquet(f"{root}/v=4/counts").count()
    assert changed == 0  # the repeated changes stored nothing
    assert stored.build_recommendations(spark, _edges(spark, graph), root).count() == len(want)


def test_no_table_holds_the_counts_of_all_pairs(spark, tmp_path):
    root = str(tmp_path / "store")
    star = {(0, i) for i in range(1, 60)} | {(i, 0) for i in range(1, 60)}  # all but the hub have 58 candidates
    stored.build_recommendations(spark, _edges(spark, star), root)
    stored.refresh_recommendations(spark, _edges(spark, {(0, 60)}), _edges(spark, {(0, 1)}), root)
    tables = [p for p in tmp_path.glob("store/v=*/*") if p.is_dir()]
    assert len(tables) >= 5 and max(spark.read.parquet(str(p)).count() for p in tables) <= 600


def test_an_interrupted_refresh_leaves_the_stored_version(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "store")
    stored.build_recommendations(spark, _edges(spark, {(1, 2), (2, 3)}), root)
    with monkeypatch.context() as broken:
        broken.setattr(stored, "_commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            stored.refresh_recommendations(spark, _edges(spark, {(2, 4)}), _edges(spark, {(2, 3)}), root)
    assert [tuple(r) for r in stored.read_recommendations(spark, root).collect()] == [(1, 1, 3, 1)]
    done = stored.refresh_recommendations(spark, _edges(spark, {(2, 4)}), _edges(spark, {(2, 3)}), root)
    assert [tuple(r) for r in done.collect()] == [(1, 1, 4, 1)]


def test_quality_counts_hidden_friends_among_the_first_places(spark):
    recs = spark.createDataFrame(
        [(1, 1, 5, 3), (1, 2, 6, 2), (2, 1, 7, 1)], "user_id long, rank int, candidate_id long, mutual_count long"
    )
    hidden = _edges(spark, {(1, 6), (2, 7), (9, 1), (6, 1)})
    got = {r.k: tuple(r)[1:] for r in recommendation_quality(recs, hidden, 3).collect()}
    assert got == {1: (2, 1, 0.5, 0.25), 2: (3, 2, 2 / 3, 0.5), 3: (3, 2, 2 / 3, 0.5)}
    empty = recommendation_quality(recs.limit(0), hidden.limit(0), 1).first()
    assert tuple(empty) == (1, 0, 0, None, None)
    both = hide_friendships(_edges(spark, {(a, b) for a in range(30) for b in range(30) if a != b}), 0.5).collect()
    chosen = {(r.src, r.dst): r.hidden for r in both}
    assert all(chosen[a, b] == chosen[b, a] for a, b in chosen) and 300 < sum(chosen.values()) < 570
