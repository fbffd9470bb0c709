"""A model learned from arriving messages. All messages here are made up for the test."""

from __future__ import annotations

from textgraph.streaming import training
from textgraph.streaming.training import drain_training_stream

SCHEMA = "msg_id long, category string, message string, received_at timestamp"


def _arrive(spark, folder, rows):
    frame = spark.createDataFrame([(i, c, m, None) for i, c, m in rows], SCHEMA)
    frame.coalesce(1).write.mode("append").parquet(folder)


def test_a_late_leader_brings_its_earlier_messages(spark, tmp_path):
    source, folder = str(tmp_path / "arrivals"), str(tmp_path / "model")
    first = [(1, "ham", "lunch lunch"), (2, "ham", "walk"), (3, "promo", "prize"), (4, "spam", "cash prize")]
    _arrive(spark, source, [*first, (5, None, "lost"), (6, "spam", None), (7, "promo", "the")])
    model = drain_training_stream(spark, source, folder)
    assert {(r.label_idx, r.label) for r in model.collect()} == {(0, "ham"), (1, "promo")}
    assert {r.term for r in model.collect()} == {"lunch", "walk", "prize"}

    _arrive(spark, source, [*first, (8, "spam", "cash"), (9, "spam", "cash")])  # four come again
    for _ in range(2):  # a restart without arrivals changes nothing
        rows = {(r.label, r.term): (r.n, r.n_docs, r.prior, r.prob) for r in drain_training_stream(spark, source, folder).collect()}
    assert len(rows) == 8
    assert rows["spam", "cash"] == (3, 3, 3 / 5, 4 / 7)
    assert rows["ham", "lunch"] == (2, 2, 2 / 5, 3 / 6)
    assert rows["ham", "cash"] == (0, 2, 2 / 5, 1 / 6)


def test_arriving_messages_are_stored_before_they_are_counted(spark, tmp_path, monkeypatch):
    source, files, count = str(tmp_path / "arrivals"), [], training.label_counts

    def watched(messages):
        files.append(messages.inputFiles())
        return count(messages)

    monkeypatch.setattr(training, "label_counts", watched)
    _arrive(spark, source, [(1, "ham", "lunch"), (2, "spam", "prize")])
    drain_training_stream(spark, source, str(tmp_path / "model"))
    assert len(files) == 1 and files[0] and all("message_batch" in f for f in files[0])
