"""Classify text messages as they arrive with a fixed, persisted Naive Bayes model.

Messages stream in from a folder of Parquet files. Every message with text is scored
under its own ``msg_id``, labelled or not, late or not; repeated texts are scored
again because they are different messages. The only state is the set of message
ids already seen, so a replayed row is never emitted twice. Each micro-batch writes
its own output folder with overwrite, so a re-run batch replaces rather than adds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from textgraph.operators import classify as C
from textgraph.sources.tables import SMS_MESSAGES
from textgraph.streaming import BATCH_BYTES


def start_message_stream(
    spark: SparkSession,
    model: DataFrame,
    priors: DataFrame,
    labels: DataFrame,
    source_dir: str,
    results_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start scoring the message files arriving in ``source_dir``."""
    reader = spark.readStream.schema(SMS_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    arriving = reader.parquet(source_dir).dropDuplicates(["msg_id"])

    def score(batch: DataFrame, batch_id: int) -> None:
        preds = C.score_messages(C.scoring_terms(batch), model, priors, labels)
        preds.write.mode("overwrite").parquet(f"{results_dir}/batch={batch_id}")

    writer = arriving.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_predictions(spark: SparkSession, results_dir: str) -> DataFrame:
    """All predictions written so far, one row per message."""
    return spark.read.parquet(results_dir).select(
        "msg_id", "score_0", "score_1", "prediction", "label"
    )


def drain_message_stream(
    spark: SparkSession,
    model: DataFrame,
    priors: DataFrame,
    labels: DataFrame,
    source_dir: str,
    folder: str,
) -> DataFrame:
    """Score every message file present now, resuming from the folder's checkpoint.

    Returns all predictions written under ``folder`` so far.
    """
    query = start_message_stream(
        spark, model, priors, labels, source_dir, f"{folder}/predictions",
        f"{folder}/checkpoint", max_bytes_per_trigger=BATCH_BYTES,
    )
    query.awaitTermination()
    return read_predictions(spark, f"{folder}/predictions")
