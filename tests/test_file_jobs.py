"""The headline jobs run from raw exports written by the tests."""

from __future__ import annotations

import os
import tempfile

from textgraph.plans import file_jobs


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_entities_from_a_text_file(spark):
    folder = tempfile.mkdtemp(prefix="textgraph-book-")
    book = _write(
        folder,
        "book.txt",
        "Ada Stone met  Ben Vale in Port Royal.\n\nThen Ada\n"
        "Stone sailed to Lisbon. The crew praised Mr. Vale!\nDid Lisbon welcome Ada Stone?\n",
    )
    lexicon = spark.createDataFrame(
        [("the", "DT", False), ("in", "IN", False), ("to", "TO", False), ("mr", "NN", True)],
        "word string, tag string, abbreviation boolean",
    )
    ranked = file_jobs.count_named_entities_in_files(spark, book, lexicon).orderBy("rank").collect()
    assert [(r.entity, r.n) for r in ranked] == [
        ("Ada Stone", 3), ("Lisbon", 2), ("Ben Vale", 1), ("Port Royal", 1), ("Vale", 1)
    ]


def test_search_from_tsv_files(spark):
    folder = tempfile.mkdtemp(prefix="textgraph-tsv-")
    corpus = _write(
        folder,
        "plots.tsv",
        "1\tThe robot loves the robot dog\n2\tA dog chases a cat\n9\tSpace robot\n"
        "10\tSpace pirate\n11\tthe of and 42\n",
    )
    meta = _write(folder, "meta.tsv", "1\t/m/0a\tTin Heart\n2\t/m/0b\tThe Chase\n9\t/m/0c\tOrbit\n")
    queries = _write(folder, "queries.txt", "robot\nspace\nrobot dog\n\n")
    hits = file_jobs.search_files(spark, corpus, meta, queries).orderBy("query_id", "rank").collect()
    got = {}
    for r in hits:
        got.setdefault(r.query_id, []).append((r.movie_id, r.title))
    assert got[0] == [("1", "Tin Heart"), ("9", "Orbit")]
    assert got[1] == [("9", "Orbit"), ("10", None)]
    assert [m for m, _ in got[2]] == ["1", "9", "2"]
    assert 3 not in got


def test_recommendations_from_an_adjacency_file(spark):
    folder = tempfile.mkdtemp(prefix="textgraph-adj-")
    adjacency = _write(
        folder, "friends.txt", "1\t2,3,4\n2\t1,3,5\n3\t1,2,5,6\n4\t1,6,7\n5\t2,3\n6\t3,4\n7\t4\n8\t\n"
    )
    rows = file_jobs.recommend_friends_from_file(spark, adjacency).collect()
    lists = {r.user_id: r.candidates for r in rows}
    assert lists[1] == [5, 6, 7] and lists[8] == [] and lists[4] == [3, 2]


def test_classification_from_a_csv_export(spark):
    folder = tempfile.mkdtemp(prefix="textgraph-csv-")
    # Made-up messages for the test.
    texts = {"spam": "win cash prize now", "ham": "lunch at noon, ok"}
    labels = ["spam" if i % 3 == 0 else "ham" for i in range(60)]
    rows = ["Category,Message"] + [f'{label},"{texts[label]} {i}"' for i, label in enumerate(labels)]
    csv = _write(folder, "messages.csv", "\n".join(rows) + "\n")
    preds = file_jobs.classify_csv(spark, csv).collect()
    assert preds and all(r.prediction in (0, 1) for r in preds)
    assert len({r.msg_id for r in preds}) == len(preds)
    assert sum(r.prediction == r.label_idx for r in preds) == len(preds)
