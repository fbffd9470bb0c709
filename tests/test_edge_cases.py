"""Unreadable stores, absent classes, crowded terms and dirty raw files."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from textgraph.operators import classify as C
from textgraph.operators import entities as E
from textgraph.operators import graph as G
from textgraph.operators import search as S
from textgraph.plans import classify_jobs
from textgraph.plans.index_refresh import apply_updates, build_versioned_index, read_index, refresh_index
from textgraph.plans.search_jobs import persist_index
from textgraph.plans.stored_search import search_stored
from textgraph.sources import files

PLOTS = [(1, "robot dog"), (2, "dog cat"), (3, "robot robot pirate"), (4, None)]


def _rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_unreadable_manifest_leaves_the_stored_version(spark):
    root = tempfile.mkdtemp(prefix="textgraph-index-")
    before = _rows(build_versioned_index(spark, spark.createDataFrame(PLOTS, "movie_id long, summary string"), root))
    part = glob.glob(f"{root}/manifest/v=0/part-*.parquet")[0]
    with open(part, "rb") as f:
        good = f.read()
    os.remove(os.path.join(os.path.dirname(part), f".{os.path.basename(part)}.crc"))
    with open(part, "wb") as f:
        f.write(b"damaged on purpose for this test")
    batch = spark.createDataFrame([(5, "space")], "movie_id long, summary string")
    with pytest.raises(Exception, match="(?i)parquet|FAILED_READ_FILE"):
        refresh_index(spark, batch, root)
    assert not os.path.exists(f"{root}/v=1")
    with open(part, "wb") as f:
        f.write(good)
    assert _rows(read_index(spark, root)) == before


def test_change_feed_by_hand(spark):
    root = tempfile.mkdtemp(prefix="textgraph-index-")
    build_versioned_index(spark, spark.createDataFrame(PLOTS, "movie_id long, summary string"), root)
    feed = [(3, 1, "delete", None), (2, 1, "upsert", "old"), (5, 9, "upsert", "dog pirate"), (5, 9, "upsert", "dog pirate")]
    feed += [(6, 2, "DELETE", None), (7, 8, "upsert", None)]
    updates = spark.createDataFrame(feed, "update_id long, movie_id long, action string, summary string")
    assert [r.update_id for r in apply_updates(spark, updates, root).collect()] == [6]
    merged = [(2, "dog cat"), (3, "robot robot pirate"), (4, None), (8, None), (9, "dog pirate")]
    corpus = spark.createDataFrame(merged, "movie_id long, summary string")
    assert _rows(read_index(spark, root)) == _rows(S.build_index(corpus))
    apply_updates(spark, updates, root)
    assert _rows(read_index(spark, root)) == _rows(S.build_index(corpus))
    queries = spark.createDataFrame([(0, "pirate"), (1, "old"), (2, "dog cat")], "query_id long, query string")
    titles = spark.createDataFrame([(9, "Orbit")], "movie_id long, title string")
    hits = search_stored(spark, root, queries, titles).orderBy("query_id", "rank").collect()
    assert [(h.query_id, h["rank"], h.movie_id, h.title) for h in hits] == [
        (0, 1, 9, "Orbit"), (0, 2, 3, None), (2, 1, 2, None), (2, 2, 9, "Orbit"),
    ]


def test_a_common_term_is_spread_over_files(spark):
    rows = spark.range(60_000).select(
        F.col("id").alias("movie_id"), F.lit("robot").alias("term"), F.lit(1).alias("tf"), F.lit(1).alias("df"),
        F.rand(1).alias("idf"), F.rand(2).alias("weight"), F.rand(3).alias("unit_weight"),
    ).repartition(12)
    folder = tempfile.mkdtemp(prefix="textgraph-index-")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "200k")
    try:
        persist_index(rows, spark.createDataFrame([(1,)], "n_docs long"), folder)
    finally:
        spark.conf.unset(size)
    written = spark.read.parquet(f"{folder}/index")
    assert written.select("term_bucket").distinct().count() == 1 and written.count() == 60_000
    assert len(glob.glob(f"{folder}/index/term_bucket=*/part-*")) > 3


def test_training_on_one_class_predicts_it(spark):
    rows = [(i, "ham", f"hello friend number{chr(97 + i)}") for i in range(6)]
    messages = spark.createDataFrame(rows, "msg_id long, category string, message string")
    examples = C.prepare_examples(messages)
    scores = C.score(examples, C.likelihoods(examples), C.class_priors(examples))
    assert {r.prediction for r in C.predict(scores).collect()} == {0}
    with pytest.raises(ValueError, match="2 classes"):
        C.prepare_examples(messages, n_classes=3)


def test_sweep_without_test_rows_has_all_strengths(spark):
    folder = tempfile.mkdtemp(prefix="textgraph-sms-")
    schema = "msg_id long, category string, message string, received_at timestamp"
    spark.createDataFrame([], schema).write.parquet(f"{folder}/sms_messages.parquet")
    rows = classify_jobs.nb_alpha_sweep_job(spark, folder).collect()
    assert sorted((r.alpha, r.n, r.accuracy) for r in rows) == [(a, 0, None) for a in classify_jobs.ALPHAS]


def test_ids_beyond_bigint_are_bad_and_no_friends(spark):
    adjacency = spark.createDataFrame([(1, "2,99999999999999999999"), (2, "1")], "user_id long, friends string")
    row = G.validate_friend_lists(adjacency).where("user_id = 1").first()
    assert (row.n_friends, row.issues) == (1, ["bad_id"])


def test_raw_files_with_blank_lines_and_several_query_files(spark):
    folder = tempfile.mkdtemp(prefix="textgraph-raw-")
    for name, text in (("a.txt", "dog\n\ncat\n"), ("b.txt", "robot\n")):
        with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
            f.write(text)
    queries = files.read_query_batch(spark, folder).orderBy("query_id").collect()
    assert [tuple(r) for r in queries] == [(0, "dog"), (1, ""), (2, "cat"), (3, "robot")]
    with open(f"{folder}/friends.tsv", "w", encoding="utf-8") as f:
        f.write("1\t2,3\n\nnone\t4\n5\n")
    rows = files.read_adjacency(spark, f"{folder}/friends.tsv").collect()
    assert sorted(map(tuple, rows), key=str) == [(1, "2,3"), (5, None)]


def test_query_term_coverage_by_hand(spark):
    queries = spark.createDataFrame([(0, "Dog zebra dog cat"), (1, "the"), (2, "robot")], "query_id long, query string")
    plots = spark.createDataFrame(PLOTS, "movie_id long, summary string")
    df_table = S.document_frequency(S.term_frequency(plots))
    rows = {r.query_id: r for r in S.query_term_coverage(queries, df_table).collect()}
    assert [tuple(t) for t in rows[0].known_terms] == [("cat", 1), ("dog", 2)]
    assert (rows[0].route, rows[0].unknown_terms) == ("multi", ["zebra"])
    assert (rows[1].route, rows[1].known_terms, rows[1].unknown_terms) == ("unmatched", [], [])
    assert rows[2].route == "single"


def test_frequent_entities_with_more_names_than_are_tracked(spark):
    n, tracked = 60_000, 1024
    name = F.when(F.col("id") % 20 == 0, "Often").when(F.col("id") % 25 == 1, "Also").otherwise(F.concat(F.lit("Rare"), "id"))
    mentions = spark.range(n).select(name.alias("entity"))
    true = {r.entity: r["count"] for r in mentions.groupBy("entity").count().where("count > 1").collect()}
    found = {r.entity: r.est_n for r in E.frequent_entities(mentions, 0.02, tracked).collect()}
    assert set(found) == set(true) == {"Often", "Also"}
    assert all(true[e] <= est <= true[e] + 3.5 / tracked * n for e, est in found.items())


def test_vocabulary_estimate_reads_the_terms_once(spark):
    terms = spark.createDataFrame([(["a", "b"],), (["b"] * 100 + ["c"],), ([],)], "terms array<string>")
    estimates = S.vocabulary_size_by_band(terms)
    assert {r.band: r.est_terms for r in estimates.collect()} == {"short": 2, "medium": 2, "all": 3}
    plan = estimates._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LocalRelation") + plan.count("LogicalRDD") == 1
