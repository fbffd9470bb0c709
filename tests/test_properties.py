"""Laws that hold for any input: norms, score ranges, exclusions, symmetry, layout."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import data_dir
from textgraph.operators import graph as G
from textgraph.operators import search as S
from textgraph.sources import tables


def test_unit_vectors_have_norm_one_or_zero(spark):
    index = S.build_index(tables.plot_summaries(spark, data_dir("sf0.01")))
    norms = index.groupBy("movie_id").agg(F.sum(F.col("unit_weight") ** 2).alias("s"))
    bad = norms.where((F.abs(F.col("s") - 1) > 1e-9) & (F.abs(F.col("s")) > 1e-9))
    assert bad.count() == 0


def test_cosine_scores_lie_in_the_unit_interval(spark):
    folder = data_dir("sf0.01")
    index = S.build_index(tables.plot_summaries(spark, folder))
    queries = tables.search_queries(spark, folder)
    qvec = S.query_vectors(queries, index.select("term", "idf").distinct())
    scores = S.cosine_scores(index, qvec, S.route_queries(queries, qvec))
    assert scores.where((F.col("score") < -1e-9) | (F.col("score") > 1 + 1e-9)).count() == 0


def test_nobody_is_recommended_themself_or_a_friend(spark):
    edges = G.explode_edges(G.parse_friend_lists(tables.friend_lists(spark, data_dir("sf0.01"))))
    recs = G.recommend(edges)
    assert recs.where(F.col("user_id") == F.col("candidate_id")).count() == 0
    listed = edges.select(F.col("src").alias("user_id"), F.col("dst").alias("candidate_id"))
    assert recs.join(listed, ["user_id", "candidate_id"]).count() == 0


def test_recommendations_do_not_depend_on_layout(spark):
    edges = G.explode_edges(G.parse_friend_lists(tables.friend_lists(spark, data_dir("sf0.001"))))
    expected = sorted(G.recommend(edges).collect())
    shuffled = edges.repartition(3, "dst").sortWithinPartitions("src")
    assert sorted(G.recommend(shuffled).collect()) == expected


PAIRS = st.lists(
    st.tuples(st.integers(1, 12), st.integers(1, 12)).filter(lambda p: p[0] != p[1]),
    min_size=1,
    max_size=40,
)


@settings(max_examples=10, deadline=None)
@given(pairs=PAIRS)
def test_mutual_counts_are_symmetric_on_symmetric_graphs(spark, pairs):
    undirected = {tuple(sorted(p)) for p in pairs}
    edges = spark.createDataFrame(
        [(a, b) for a, b in undirected] + [(b, a) for a, b in undirected], "src long, dst long"
    )
    rows = G.mutual_counts(G.two_hop_paths(edges)).collect()
    counts = {(r.user_id, r.candidate_id): r.mutual_count for r in rows}
    assert all(counts.get((w, u)) == n for (u, w), n in counts.items())
    neighbours = {}
    for a, b in undirected:
        neighbours.setdefault(a, set()).add(b)
        neighbours.setdefault(b, set()).add(a)
    brute = {
        (u, w): len(neighbours[u] & neighbours[w])
        for u in neighbours
        for w in neighbours
        if u != w and neighbours[u] & neighbours[w]
    }
    assert counts == brute
