"""Near duplicates, nearest neighbours and components against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from textgraph.llm import near_vectors, neighbours, simhash
from textgraph.llm.components import connected_components
from textgraph.llm.neighbours import nearest_neighbours


def _components(nodes, links) -> dict:
    """Smallest member of each node's component, by plain repetition."""
    lowest = {n: n for n in nodes}
    for _ in lowest:
        before = dict(lowest)
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
        if before == lowest:
            break
    return lowest


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5)]
    links += [(rng.randint(300, 400), rng.randint(300, 400)) for _ in range(60)]
    frame = spark.createDataFrame(rng.sample(links, len(links)), "src long, dst long")
    got = {r.id: r.component for r in connected_components(frame).collect()}
    links = [p for p in links if p[0] != p[1]]
    want = _components({n for p in links for n in p}, links)
    assert got == want
    assert connected_components(frame.limit(0)).count() == 0


@pytest.mark.parametrize("block", [None, 40])
def test_linked_fingerprints_form_the_same_groups_as_all_pairs(spark, monkeypatch, block):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, 12, dtype=np.uint64)
    values = {0}
    for b in base:
        for _ in range(30):
            flips = rng.choice(64, rng.integers(0, 7), replace=False)
            values.add(int(b) ^ sum(1 << int(f) for f in flips))
    prints = np.array(sorted(values), np.uint64)
    if block:  # a key with more members than a block holds
        near = prints[0] ^ (np.uint64(1) << np.arange(40, dtype=np.uint64))
        prints = np.unique(np.concatenate([prints, near, near ^ np.uint64(1 << 50)]))
        keys, size = np.zeros(len(prints), np.int32), simhash.BLOCK
        monkeypatch.setattr(simhash, "BLOCK", block)
        batches = simhash.pa.RecordBatch.from_arrays(
            [simhash.pa.array(keys), simhash.pa.array(prints.view(np.int64))], ["key", "fp"]
        )
        out = [b for b in simhash._link_sorted(iter([batches.slice(0, 70), batches.slice(70)]))]
        rows = [r for b in out for r in b.to_pylist()]
        members = {r["block"]: [x["src"] for x in rows if x["block"] == r["block"]] for r in rows if r["block"] is not None}
        assert size != block and sum(map(len, members.values())) == len(prints) and len(members) > 2
        links = [(r["src"], r["dst"]) for r in rows if r["block"] is None]
        for i in members:
            for j in members:
                table = simhash.pa.table({"src": members[i] + members[j]})
                links += [(r["src"], r["dst"]) for r in simhash._link_blocks(table).to_pylist()]
    else:
        frame = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fp long")
        links = [tuple(r) for r in simhash.fingerprint_links(frame).collect()]
    signed = prints.view(np.int64).tolist()
    true = [
        (signed[i], signed[j])
        for i in range(len(prints))
        for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= simhash.MOST_BITS)
    ]
    assert _components(signed, links) == _components(signed, true)


def test_near_duplicate_texts_with_odd_rows(spark):
    words = [f"word{i}" for i in range(3000)]
    long_text = " ".join(words)
    rows = [(9, long_text), (4, long_text.upper()), (6, " ".join([*words[:-1], "other"])), (1, "a b c d e f")]
    rows += [(2, None), (3, ""), (8, " \n"), (5, "short"), (7, "short")]
    docs = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id long, text string, fp string")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert got == {9: 4, 4: 4, 6: 4, 1: 1, 2: 2, 3: 2, 8: 2, 5: 5, 7: 5}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    assert simhash.fingerprint(" \t") == 0


def _vectors(spark, rng, n=600, dims=16):
    points = rng.normal(size=(n, dims))
    points[n // 2 :] = points[: n - n // 2] + rng.normal(scale=0.03, size=(n - n // 2, dims))
    points[10:40] = points[10]
    rows = [(i, p.tolist(), i % 2, "own") for i, p in enumerate(points)]
    rows += [(9001, None, 1, "x"), (9002, [0.0] * dims, 1, "x"), (9003, [float("nan")] * dims, 1, "x")]
    rows += [(9004, [1.0, None] * (dims // 2), 1, "x"), (9005, points[10].tolist(), None, "x"), (9006, [1.0], 0, "x")]
    return points, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, links string")


@pytest.mark.parametrize(("shard", "tile"), [(2048, 8192), (60, 8192), (2048, 120)])
def test_near_vectors_match_brute_force(spark, monkeypatch, shard, tile):
    monkeypatch.setattr(near_vectors, "SHARD", shard)
    monkeypatch.setattr(near_vectors, "TILE", tile)
    points, frame = _vectors(spark, np.random.default_rng(3))
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    true = unit @ unit.T >= near_vectors.LEAST_COSINE
    true &= np.arange(len(points))[:, None] % 2 == np.arange(len(points)) % 2
    np.fill_diagonal(true, False)
    groups = _components(range(len(points)), list(zip(*(x.tolist() for x in np.nonzero(true)))))
    rows = {r.vec_id: r for r in near_vectors.near_duplicate_vectors(frame).collect()}
    assert len(rows) == len(points) + 6
    assert all(rows[i].n_links == true[i].sum() for i in groups)
    assert all(rows[i].component_id == c and rows[i].kept == (i == c) for i, c in groups.items())
    assert all(rows[i].n_links == 0 and rows[i].kept for i in range(9001, 9007))


def test_links_between_dense_groups_are_found(spark):
    rng, dims = np.random.default_rng(8), 16
    axes = np.eye(dims)
    beside = 0.984 * axes[1] + np.sqrt(1 - 0.984**2) * axes[2]
    middles = np.repeat([axes[0], axes[1], beside], [300, 60, 60], axis=0)
    points = middles + rng.normal(scale=1e-4, size=middles.shape)
    rows = [(i, p.tolist(), 1) for i, p in enumerate(points)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_duplicate_vectors(frame).collect()}
    assert got == {i: (299, 0) if i < 300 else (119, 300) for i in range(420)}


def test_links_come_from_the_graph(monkeypatch):
    rng = np.random.default_rng(7)
    points = rng.normal(size=(3000, 24))
    points[1500:] = points[:1500] + rng.normal(scale=0.02, size=(1500, 24))
    points = near_vectors._unit(points)
    assert sorted(map(tuple, near_vectors.near_groups(points))) == [(i, i + 1500) for i in range(1500)]
    empty = np.full((len(points), 1), -1), np.zeros(1, np.int64)
    monkeypatch.setattr(near_vectors, "flat_graph", lambda _: empty)
    monkeypatch.setattr(near_vectors, "WIDEST_BEAM", 0)
    assert len(near_vectors.near_groups(points)) <= near_vectors.AUDITED


def test_a_low_recall_widens_the_search(monkeypatch):
    rng = np.random.default_rng(7)
    points = near_vectors._unit(np.repeat(rng.normal(size=(400, 24)), 2, axis=0) + rng.normal(scale=0.01, size=(800, 24)))
    widths, search = [], near_vectors.search_graph

    def blind_at_first(*args):
        widths.append(args[-1])
        return search(*args) if len(widths) > 1 else np.zeros((2, 0), np.int64)

    monkeypatch.setattr(near_vectors, "search_graph", blind_at_first)
    assert len(near_vectors.near_groups(points)) == 400
    assert widths == [near_vectors.BEAM, 4 * near_vectors.BEAM]


def test_vectors_meet_their_own_length_only(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0, 0.0], 1), (4, [3.0, 0.0, 0.0], 1), (5, [1.0] * 5, 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    groups = {r.vec_id: r.component_id for r in near_vectors.near_duplicate_vectors(frame).collect()}
    assert groups == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5}
    assert {tuple(r) for r in nearest_neighbours(frame, F.col("vec_id") < 4).collect()} == {
        (1, 1, 2, 1.0),
        (2, 1, 1, 1.0),
        (3, 1, 4, 2.0),
    }


def test_near_vectors_of_an_empty_table(spark):
    _, frame = _vectors(spark, np.random.default_rng(3))
    assert near_vectors.near_duplicate_vectors(frame.limit(0)).count() == 0
    assert nearest_neighbours(frame.limit(0), F.lit(True)).count() == 0


def test_nearest_vectors_reach_the_recall(spark):
    points, frame = _vectors(spark, np.random.default_rng(4), n=3000)
    found: dict[int, list] = {}
    rows = nearest_neighbours(frame, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    for r in rows:
        found.setdefault(r.query_id, []).append(r)
    with_9005 = np.vstack([points, points[10]])
    ids, hits = np.array([*range(len(points)), 9005]), 0
    for q in range(0, len(points), 20):
        apart = np.sqrt(((with_9005 - points[q]) ** 2).sum(1))
        apart[q] = np.inf
        best = np.lexsort((ids, apart))[:10]
        assert [r["rank"] for r in found[q]] == list(range(1, 11))
        assert all(abs(r.score - apart[np.flatnonzero(ids == r.vec_id)[0]]) < 1e-12 for r in found[q])
        hits += len({r.vec_id for r in found[q]} & set(ids[best].tolist()))
    assert len(found) == len(points) // 20 and hits >= 0.95 * 10 * len(found)
    assert [r.vec_id for r in found[20]] == [10, *range(11, 20)]


def test_few_candidates_are_all_returned(spark):
    frame = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(4)], "vec_id long, embedding array<double>")
    rows = nearest_neighbours(frame, F.col("vec_id") == 0).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in sorted(rows, key=lambda r: r["rank"])] == [(1, 1, 1.0), (2, 2, 2.0), (3, 3, 3.0)]


def test_rare_vectors_beside_large_groups_of_copies_get_all_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "lists_to_probe", lambda *_: 1)
    rng = np.random.default_rng(9)
    copies = np.repeat(rng.normal(size=(20, 8)), 100, axis=0)
    copies += rng.normal(scale=1e-3, size=copies.shape)
    points = np.vstack([copies, 50 * rng.normal(size=(12, 8))])
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(frame, F.col("vec_id") >= 1990).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == dict.fromkeys(range(1990, 2012), 10)
