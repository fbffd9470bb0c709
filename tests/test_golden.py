"""Small hand-worked cases for each workload, built inside the tests."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from textgraph.functions import index_terms, unit_hash, word_tokens
from textgraph.operators import classify as C
from textgraph.operators import entities as E
from textgraph.operators import graph as G
from textgraph.operators import search as S
from textgraph.sources import files

LEXICON = [("the", "DT", False), ("in", "IN", False), ("to", "TO", False), ("mr", "NN", True)]

BOOK = [
    "Ada Stone met  Ben Vale in Port Royal.",
    "",
    "Then Ada",
    "Stone sailed to Lisbon. The crew praised Mr. Vale!",
    "Did Lisbon welcome Ada Stone?",
]


def _book(spark):
    lines = spark.createDataFrame(
        [("b1", i, line) for i, line in enumerate(BOOK)], "book_id string, line_no long, line string"
    )
    lexicon = spark.createDataFrame(LEXICON, "word string, tag string, abbreviation boolean")
    return lines, lexicon


def test_entities_golden(spark):
    lines, lexicon = _book(spark)
    parts = E.sentence_parts(lines, lexicon)
    sentences = E.split_sentences(parts).orderBy("sent_no").collect()
    assert [r.sentence for r in sentences] == [
        "Ada Stone met Ben Vale in Port Royal.",
        "Then Ada Stone sailed to Lisbon.",
        "The crew praised Mr. Vale!",
        "Did Lisbon welcome Ada Stone?",
    ]
    ranked = E.rank_entities(E.book_mentions(lines, lexicon)).orderBy("rank").collect()
    assert [(r.entity, r.n) for r in ranked] == [
        ("Ada Stone", 3),
        ("Lisbon", 2),
        ("Ben Vale", 1),
        ("Port Royal", 1),
        ("Vale", 1),
    ]
    assert [r.rank for r in ranked] == [1, 2, 3, 4, 5]


def test_entities_with_tiny_blocks_match(spark, monkeypatch):
    """Splitting books into one block per line gives the same sentences and chunks."""
    lines, lexicon = _book(spark)
    expected = sorted(E.book_mentions(lines, lexicon).collect())
    monkeypatch.setattr(E, "LINE_BLOCK_BITS", 0)
    assert sorted(E.book_mentions(lines, lexicon).collect()) == expected


def test_word_tokens_and_index_terms(spark):
    df = spark.createDataFrame([("Ada's well-known café can't open in 2024!",)], "t string")
    row = df.select(word_tokens("t").alias("w"), index_terms("t").alias("i")).first()
    assert row.w == ["Ada", "'s", "well-known", "café", "ca", "n't", "open", "in", "2024", "!"]
    assert row.i == ["ada", "café", "ca", "open"]


def _search_tables(spark):
    summaries = spark.createDataFrame(
        [
            (1, "The robot loves the robot dog"),
            (2, "A dog chases a cat"),
            (9, "Space robot"),
            (10, "Space pirate"),
            (11, "the of and 42"),
        ],
        "movie_id long, summary string",
    )
    titles = spark.createDataFrame(
        [(1, "Tin Heart"), (2, "The Chase"), (9, "Orbit"), (11, "Blank")],
        "movie_id long, title string",
    )
    queries = spark.createDataFrame(
        [(0, "robot"), (1, "space"), (2, "robot dog"), (3, "the Robot robot unicorn"), (4, "unicorn"), (5, "")],
        "query_id long, query string",
    )
    return summaries, titles, queries


def test_search_golden(spark):
    summaries, titles, queries = _search_tables(spark)
    index = S.build_index(summaries)
    idf = {r.term: r.idf for r in index.select("term", "idf").distinct().collect()}
    assert idf["robot"] == pytest.approx(math.log(5 / 2))
    assert idf["cat"] == pytest.approx(math.log(5))
    hits, routes = S.answer_queries(index, queries, S.title_lookup(titles))
    got = {}
    for r in hits.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.movie_id, round(r.score, 6), r.title))
    assert got[0] == [(1, 1.832581, "Tin Heart"), (9, 0.916291, "Orbit")]
    assert got[1] == [(9, 0.916291, "Orbit"), (10, 0.916291, None)]
    assert got[2] == [(1, 0.746038, "Tin Heart"), (9, 0.5, "Orbit"), (2, 0.264067, "The Chase")]
    assert got[3] == got[0]
    assert 4 not in got and 5 not in got
    assert {r.query_id: r.route for r in routes.collect()} == {
        0: "single", 1: "single", 2: "multi", 3: "single", 4: "unmatched", 5: "unmatched"
    }
    report = {r.query_id: r.report for r in S.search_report(queries, hits, routes).collect()}
    assert report[1] == "1: Orbit\n2: 10"
    assert report[4] == "No matches could be found for query: unicorn"


def test_search_padding_uses_smallest_ids(spark):
    summaries, _, queries = _search_tables(spark)
    index = S.build_index(summaries)
    idf = index.select("term", "idf").distinct()
    qvec = S.query_vectors(queries, idf)
    routes = S.route_queries(queries, qvec)
    scores = S.padded_cosine_scores(S.cosine_scores(index, qvec, routes), index, routes)
    padded = S.top_cosine_hits(scores).where("query_id = 2").orderBy("rank").collect()
    assert [r.movie_id for r in padded] == [1, 9, 2, 10]


def test_zero_vector_keeps_rows(spark):
    summaries = spark.createDataFrame([(1, "robot"), (2, "robot dog")], "movie_id long, summary string")
    index = {(r.movie_id, r.term): r.unit_weight for r in S.build_index(summaries).collect()}
    assert index[(1, "robot")] == 0.0
    assert index[(2, "dog")] == pytest.approx(1.0)


GRAPH = [
    (1, "2,3,4"), (2, "1,3,5"), (3, "1,2,5,6"), (4, "1,6,7"), (5, "2,3"), (6, "3,4"), (7, "4"),
    (8, ""), (12, "123"), (20, "123"), (123, "12,20"), (30, "31,99"), (31, "30"),
]

EXPECTED_RECS = {
    1: [(5, 2), (6, 2), (7, 1)], 2: [(4, 1), (6, 1)], 3: [(4, 2)], 4: [(3, 2), (2, 1)],
    5: [(1, 2), (6, 1)], 6: [(1, 2), (2, 1), (5, 1), (7, 1)], 7: [(1, 1), (6, 1)],
    12: [(20, 1)], 20: [(12, 1)], 31: [(99, 1)],
}


def test_friend_graph_golden(spark):
    adj = spark.createDataFrame(GRAPH, "user_id long, friends string")
    edges = G.explode_edges(G.parse_friend_lists(adj))
    assert edges.count() == 25
    recs = G.recommend(edges).orderBy("user_id", "rank").collect()
    got = {}
    for r in recs:
        got.setdefault(r.user_id, []).append((r.candidate_id, r.mutual_count))
    assert got == EXPECTED_RECS
    lists = {r.user_id: r.candidates for r in G.recommendation_lists(adj, G.recommend(edges)).collect()}
    assert lists[8] == [] and lists[123] == [] and lists[1] == [5, 6, 7]


def test_friend_list_parsing_and_checks(spark):
    # Made-up adjacency rows with every kind of defect.
    adj = spark.createDataFrame(
        [(1, "2, 3,,3,x,1"), (2, None), (3, ""), (4, "1")], "user_id long, friends string"
    )
    parsed = {r.user_id: r.friends for r in G.parse_friend_lists(adj).collect()}
    assert parsed == {1: [2, 3], 2: [], 3: [], 4: [1]}
    issues = {r.user_id: (r.n_friends, r.issues) for r in G.validate_friend_lists(adj).collect()}
    assert issues[1] == (2, ["bad_id", "blank_piece", "repeat", "self", "spaces"])
    assert issues[2] == (0, ["no_list"])
    assert issues[3] == (0, ["empty"])
    assert issues[4] == (1, [])


def _nb_frames(spark):
    rows = [
        ("train", "ham", "Lunch at noon"), ("train", "ham", "lunch meeting today"),
        ("train", "ham", "meeting moved"), ("train", "spam", "WIN cash, win prize!"),
        ("train", "spam", "cash prize 4u"),
        ("test", "ham", "lunch meeting"), ("test", "spam", "win win cash"),
        ("test", "ham", "zebra"), ("test", "spam", "lunch prize"),
    ]
    df = spark.createDataFrame(
        [(i, s, c, m) for i, (s, c, m) in enumerate(rows)],
        "msg_id long, split string, category string, message string",
    )
    ex = df.select(
        "msg_id", "split", F.col("category").alias("label"),
        F.when(F.col("category") == "ham", 0).otherwise(1).alias("label_idx"),
        C.message_terms("message").alias("terms"),
    )
    return ex.where("split = 'train'"), ex.where("split = 'test'")


def test_naive_bayes_golden(spark):
    train, test = _nb_frames(spark)
    model = C.likelihoods(train)
    priors = C.class_priors(train)
    assert {r.label_idx: r.prior for r in priors.collect()} == {0: 0.6, 1: 0.4}
    assert C.vocabulary(C.class_term_counts(train)).first().v == 9
    preds = C.predict(C.score(test, model, priors).join(test.select("msg_id", "label_idx"), "msg_id"))
    got = {r.msg_id: (round(r.score_0, 6), round(r.score_1, 6), r.prediction) for r in preds.collect()}
    assert got == {
        5: (-3.283414, -5.712081, 0), 6: (-7.965546, -4.81414, 1),
        7: (-0.510826, -0.916291, 0), 8: (-4.382027, -4.613469, 0),
    }
    assert C.accuracy(preds).first().accuracy == 0.75
    tokens_model = C.likelihoods(train, denominator="tokens")
    sums = {r.label_idx: r.s for r in tokens_model.groupBy("label_idx").agg(F.sum("prob").alias("s")).collect()}
    assert sums[0] == pytest.approx(1.0) and sums[1] == pytest.approx(1.0)


def test_naive_bayes_long_message_does_not_underflow(spark):
    train, _ = _nb_frames(spark)
    long = spark.createDataFrame([(99, 0, ["lunch"] * 600)], "msg_id long, label_idx int, terms array<string>")
    row = C.predict(C.score(long, C.likelihoods(train), C.class_priors(train))).first()
    assert round(row.score_0, 6) == -832.287442 and round(row.score_1, 6) == -1439.653454
    assert row.prediction == 0


def test_unit_hash_values(spark):
    got = [round(r.u, 6) for r in spark.range(5).select(unit_hash("id", 1).alias("u")).collect()]
    assert got == [0.506623, 0.815389, 0.870918, 0.372629, 0.953615]


def test_raw_file_sources(spark):
    folder = tempfile.mkdtemp(prefix="textgraph-src-")
    with open(os.path.join(folder, "book.txt"), "w", newline="") as f:
        f.write("a\n\nb\r\nc\n")
    lines = files.read_text_lines(spark, os.path.join(folder, "book.txt")).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in lines] == [(0, "a"), (1, ""), (2, "b"), (3, "c")]
    with open(os.path.join(folder, "corpus.tsv"), "w") as f:
        f.write("7\n8\tx\ty\n")
    corpus = {r.doc_id: r.text for r in files.read_tsv_corpus(spark, os.path.join(folder, "corpus.tsv")).collect()}
    assert corpus == {"7": None, "8": "x"}
    with open(os.path.join(folder, "adj.txt"), "w") as f:
        f.write("8\t\n9\t1,2\n")
    adj = G.parse_friend_lists(files.read_adjacency(spark, os.path.join(folder, "adj.txt")))
    assert {r.user_id: r.friends for r in adj.collect()} == {8: [], 9: [1, 2]}
    with open(os.path.join(folder, "msgs.csv"), "w") as f:
        f.write('Category,Message\na,"say ""hi"", ok"\nb,"two\nlines"\n')
    csv = files.read_labeled_csv(spark, os.path.join(folder, "msgs.csv"), multiline=True).collect()
    assert [(r.label, r.text) for r in csv] == [("a", 'say "hi", ok'), ("b", "two\nlines")]


def test_line_numbers_survive_many_file_splits(spark):
    folder = tempfile.mkdtemp(prefix="textgraph-lines-")
    path = os.path.join(folder, "long.txt")
    lines = [f"line {i} " + "x" * (i % 7) if i % 5 else "" for i in range(400)]
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        df = files.read_text_lines(spark, path)
        assert df.rdd.getNumPartitions() > 5
        got = [(r.line_no, r.line) for r in df.orderBy("line_no").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == list(enumerate(lines))


def test_title_and_query_readers(spark):
    folder = tempfile.mkdtemp(prefix="textgraph-meta-")
    with open(os.path.join(folder, "meta.tsv"), "w") as f:
        f.write("1\t/m/0aaaa\tTin Heart\t2001\n2\t/m/0bbbb\n")
    titles = files.read_title_lookup(spark, os.path.join(folder, "meta.tsv")).collect()
    assert sorted((r.doc_id, r.title) for r in titles) == [("1", "Tin Heart"), ("2", None)]
    with open(os.path.join(folder, "queries.txt"), "w") as f:
        f.write("robot\n\nspace pirate\n")
    batch = files.read_query_batch(spark, os.path.join(folder, "queries.txt")).collect()
    assert sorted((r.query_id, r.query) for r in batch) == [(0, "robot"), (1, ""), (2, "space pirate")]


def test_sparse_line_numbers_give_full_blocks(spark, monkeypatch):
    lines, lexicon = _book(spark)
    expected = sorted(E.book_mentions(lines, lexicon).drop("book_id").collect())
    monkeypatch.setattr(E, "LINE_BLOCK_BITS", 1)
    sparse = lines.withColumn("line_no", F.col("line_no") * 1_000_003 + 17)
    blocked = E.blocked_lines(sparse)
    sizes = [r["count"] for r in blocked.groupBy("_line_block").count().collect()]
    assert max(sizes) <= 2 and len(sizes) >= 3
    got = sorted(E.book_mentions(sparse, lexicon).drop("book_id").collect())
    assert [(r.chunk_no, r.sent_no, r.entity) for r in got] == [
        (r.chunk_no, r.sent_no, r.entity) for r in expected
    ]


def test_each_text_file_is_numbered_on_its_own(spark):
    folder = tempfile.mkdtemp(prefix="textgraph-books-")
    for name, body in [("a.txt", "one\ntwo\nthree\n"), ("b.txt", "alpha\n\nbeta\n")]:
        with open(os.path.join(folder, name), "w") as f:
            f.write(body)
    rows = files.read_text_lines(spark, folder).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(os.path.basename(r.doc_id), []).append((r.line_no, r.line))
    assert sorted(by_file["a.txt"]) == [(0, "one"), (1, "two"), (2, "three")]
    assert sorted(by_file["b.txt"]) == [(0, "alpha"), (1, ""), (2, "beta")]
