"""The best matches against all pairs, and how many rows and batches large inputs make."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from textgraph.operators import graph
from textgraph.operators import search as S
from textgraph.streaming.training import drain_training_stream


def test_a_common_word_gives_a_query_no_row_per_document(spark):
    texts = spark.createDataFrame([(i, f"film {'cat' if i % 2 else 'dog'} {'x' * (i % 7 + 2)}") for i in range(400)], "movie_id long, summary string")
    queries = spark.createDataFrame([(1, "film cat"), (2, "dog")], "query_id long, query string")
    index = S.build_index(texts)
    qvec = S.query_vectors(queries, index.select("term", "idf").distinct())
    routes = S.route_queries(queries, qvec)
    assert S.cosine_scores(index, qvec, routes).count() == 400
    assert S.cosine_scores(index, qvec, routes, 10).count() == 10
    assert S.single_term_scores(index, qvec, routes, 10).count() == 10


def test_paths_through_a_hub_are_split(spark, monkeypatch):
    edges = spark.createDataFrame([(i, 0) for i in range(1, 60)] + [(0, i) for i in range(1, 60)], "src long, dst long")
    whole = {tuple(r) for r in graph.two_hop_paths(edges).collect()}
    monkeypatch.setattr(graph, "PATHS_PER_SHARE", 100)
    assert graph._hub_shares(edges).first().shares == 35
    split = graph.two_hop_paths(edges).collect()
    assert len(split) == len(whole) and {tuple(r) for r in split} == whole


def test_more_paths_make_more_tasks_and_are_counted_where_they_lie(spark, monkeypatch):
    pairs = [(i, j) for i in range(30) for j in (0, (i * 7 + 3) % 30, (i * 11 + 5) % 30) if i != j] + [(0, i) for i in range(1, 30)]
    edges = spark.createDataFrame(sorted(set(pairs)), "src long, dst long")
    want = {tuple(r) for r in graph.exclude_friends(graph.mutual_counts(graph.two_hop_paths(edges)), edges).collect()}
    monkeypatch.setattr(graph, "PATHS_PER_SHARE", 50)
    tasks = graph.path_tasks(edges)
    assert tasks > 20
    counts = graph.mutual_counts(graph.two_hop_paths(edges, user_tasks=tasks))
    open_pairs = graph.exclude_friends(counts, edges, tasks)
    assert {tuple(r) for r in open_pairs.collect()} == want and want
    plan = open_pairs._jdf.queryExecution().executedPlan().toString()
    by_pair = [line for line in plan.splitlines() if "Exchange hashpartitioning(user_id" in line and "candidate_id" in line]
    assert not by_pair, by_pair


def test_many_small_files_are_learned_in_one_batch(spark, tmp_path):
    source, folder = str(tmp_path / "arrivals"), str(tmp_path / "model")
    # messages made up for the test
    rows = [(i, "ham" if i % 2 else "spam", f"lunch {i}", None) for i in range(12)]
    frame = spark.createDataFrame(rows, "msg_id long, category string, message string, received_at timestamp")
    frame.repartition(6).write.parquet(source)
    drain_training_stream(spark, source, folder)
    batches = spark.read.parquet(f"{folder}/counts").select(F.col("batch")).distinct().count()
    assert batches == 1
