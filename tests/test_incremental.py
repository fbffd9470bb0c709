"""Streaming answers, streaming scoring, index refresh and the vocabulary estimate."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from textgraph.operators import classify as C
from textgraph.operators import search as S
from textgraph.plans.index_refresh import build_versioned_index, read_index, refresh_index
from textgraph.sources import tables
from textgraph.streaming.messages import drain_message_stream
from textgraph.streaming.queries import drain_query_stream, fixed_index, start_query_stream
from textgraph.streaming.spam_rates import drain_spam_rates

SUMMARIES = [
    (1, "The robot loves the robot dog"),
    (2, "A dog chases a cat"),
    (9, "Space robot"),
    (10, "Space pirate"),
    (11, None),
]


def _rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_query_stream_resumes_without_repeats(spark):
    folder = tempfile.mkdtemp(prefix="textgraph-stream-")
    summaries = spark.createDataFrame(SUMMARIES, "movie_id long, summary string")
    metadata = spark.createDataFrame([(1, "Tin Heart"), (9, "Orbit")], "movie_id long, title string")
    index, titles, stats = fixed_index(spark, summaries, metadata, folder)
    schema = "query_id long, query string, submitted_at timestamp"
    first = spark.createDataFrame([(0, "robot", None), (1, "robot dog", None)], schema)
    # The second file repeats query 1, as a replayed delivery would.
    second = spark.createDataFrame([(1, "robot dog", None), (2, "space", None), (3, "zzz", None)], schema)
    source = f"{folder}/arrivals"
    first.write.mode("append").parquet(source)
    drain_query_stream(spark, index, titles, source, folder, stats)
    second.write.mode("append").parquet(source)
    answers = drain_query_stream(spark, index, titles, source, folder, stats)
    expected, _ = S.answer_queries(index, first.unionByName(second).distinct(), titles)
    assert _rows(answers) == _rows(expected)
    assert answers.groupBy("query_id", "rank").count().where("count > 1").count() == 0


def test_arriving_queries_are_stored_before_they_are_answered(spark, tmp_path, monkeypatch):
    summaries = spark.createDataFrame(SUMMARIES, "movie_id long, summary string")
    metadata = spark.createDataFrame([(1, "Tin Heart")], "movie_id long, title string")
    index, titles, stats = fixed_index(spark, summaries, metadata, str(tmp_path / "index"))
    queries = [(0, "robot", None), (1, "robot dog", None), (2, "space", None)]
    files, answer = [], S.answer_queries

    def watched(postings, batch, *args, **options):
        files.append(batch.inputFiles())
        return answer(postings, batch, *args, **options)

    monkeypatch.setattr(S, "answer_queries", watched)
    source = str(tmp_path / "arrivals")
    spark.createDataFrame(queries, "query_id long, query string, submitted_at timestamp").write.parquet(source)
    stream = start_query_stream(
        spark, index, titles, source, str(tmp_path / "answers"), str(tmp_path / "checkpoint"), term_stats=stats
    )
    stream.awaitTermination()
    assert len(files) == 1 and files[0] and all("query_batch" in f for f in files[0])


def test_message_stream_matches_batch_scoring(spark):
    folder = tempfile.mkdtemp(prefix="textgraph-sms-")
    messages = tables.sms_messages(spark, data_dir("sf0.001"))
    split = C.assign_split(C.prepare_examples(messages))
    train = split.where("split = 'train'")
    model, priors, labels = C.likelihoods(train), C.class_priors(train), C.index_labels(messages)
    model.write.mode("overwrite").parquet(f"{folder}/m")
    model = spark.read.parquet(f"{folder}/m")
    source = f"{folder}/arrivals"
    ordered = messages.withColumn("_half", F.col("msg_id") % 2)
    ordered.where("_half = 0").drop("_half").write.mode("append").parquet(source)
    drain_message_stream(spark, model, priors, labels, source, folder)
    ordered.where("_half = 1").drop("_half").write.mode("append").parquet(source)
    got = drain_message_stream(spark, model, priors, labels, source, folder)
    expected = C.score_messages(C.scoring_terms(messages), model, priors, labels)
    assert got.count() == got.select("msg_id").distinct().count()
    assert _rows(got) == _rows(expected)


def test_late_messages_correct_the_spam_rate_of_their_hour(spark):
    folder = tempfile.mkdtemp(prefix="textgraph-rates-")
    # Messages made up for the test.
    rows = [
        (1, "win cash now", "2026-03-01 10:59:59"), (2, "lunch today", "2026-03-01 11:00:00"),
        (3, None, "2026-03-01 11:00:00"), (4, "win cash now", None),
        (5, "win cash now", "2026-03-01 10:00:00"), (6, "lunch", "2026-03-01 10:30:00"),
    ]
    messages = spark.createDataFrame(rows, "msg_id long, message string, t string").select(
        "msg_id", F.lit("ham").alias("category"), "message", F.to_timestamp("t").alias("received_at")
    )
    train = spark.createDataFrame(
        [(1, 0, ["lunch", "today"]), (2, 1, ["win", "cash"])], "msg_id long, label_idx int, terms array<string>"
    )
    labels = spark.createDataFrame([("ham", 0), ("spam", 1)], "label string, label_idx int")
    model, priors = C.likelihoods(train), C.class_priors(train)
    for part in (F.col("msg_id") <= 4, F.col("msg_id") > 4):
        messages.where(part).write.mode("append").parquet(f"{folder}/arrivals")
        rates = drain_spam_rates(spark, model, priors, labels, f"{folder}/arrivals", folder)
    got = {r.hour_start.hour: (r.n, r.n_spam, round(r.share, 6)) for r in rates.collect()}
    assert sorted(got.values()) == [(1, 0, 0.0), (3, 2, 0.666667)]


def test_index_refresh_equals_rebuild_and_reruns_cleanly(spark):
    root = tempfile.mkdtemp(prefix="textgraph-index-")
    summaries = spark.createDataFrame(SUMMARIES, "movie_id long, summary string")
    batch = spark.createDataFrame(
        [(2, "A cat naps"), (12, "Robot pirate ship"), (13, None)], "movie_id long, summary string"
    )
    build_versioned_index(spark, summaries, root)
    refresh_index(spark, batch, root)
    merged = summaries.join(batch.select("movie_id"), "movie_id", "left_anti").unionByName(batch)
    rebuilt = S.build_index(merged)
    assert _rows(read_index(spark, root)) == _rows(rebuilt.select(*read_index(spark, root).columns))
    refresh_index(spark, batch, root)
    assert _rows(read_index(spark, root)) == _rows(rebuilt.select(*read_index(spark, root).columns))


def test_vocabulary_estimate_is_within_two_percent(spark):
    terms = S.summary_terms(tables.plot_summaries(spark, data_dir("sf0.01")))
    est = {r.band: r.est_terms for r in S.vocabulary_size_by_band(terms).collect()}
    n = F.size("terms")
    band = F.when(n < 100, "short").when(n < 1000, "medium").otherwise("long")
    exploded = terms.select(band.alias("band"), F.explode("terms").alias("term"))
    exact = {r.band: r.n for r in exploded.groupBy("band").agg(F.count_distinct("term").alias("n")).collect()}
    exact["all"] = exploded.select("term").distinct().count()
    assert set(est) == set(exact)
    for band, value in exact.items():
        assert est[band] == pytest.approx(value, rel=0.02)
