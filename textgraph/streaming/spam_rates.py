"""Watch arriving messages: per hour, how many came and what share the model calls spam.

Each micro-batch adds its counts per hour to the results as a folder of its own, written with
overwrite, so that a batch run again after a failure replaces its counts. An hour's figures are
the sums over all batches; a message that comes days late thus corrects its hour, and no
state or watermark is needed. A batch's distinct texts are scored once each, since campaigns
repeat them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.functions.text import message_terms
from textgraph.operators import classify as C
from textgraph.sources.tables import SMS_MESSAGES
from textgraph.streaming import BATCH_BYTES

_HOUR = 3600


def hourly_counts(
    messages: DataFrame, model: DataFrame, priors: DataFrame, labels: DataFrame
) -> DataFrame:
    """``(hour_start, n, n_spam)`` of the messages with both a text and a time, in UTC hours."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / _HOUR) * _HOUR)
    timed = messages.where(F.col("message").isNotNull() & F.col("received_at").isNotNull())
    counts = timed.groupBy(hour.alias("hour_start"), "message").agg(F.count("*").alias("n"))
    # The text stands in for the message's id: equal texts get equal predictions.
    texts = timed.select(F.col("message").alias("msg_id")).distinct()
    predicted = C.score_messages(
        texts.withColumn("terms", message_terms("msg_id")), model, priors, labels
    ).select(F.col("msg_id").alias("message"), (F.col("label") == "spam").alias("spam"))
    return counts.join(predicted, "message", "left").groupBy("hour_start").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("spam"), F.col("n")).otherwise(0)).alias("n_spam")
    )


def read_spam_rates(spark: SparkSession, results_dir: str) -> DataFrame:
    """``(hour_start, n, n_spam, share)`` over everything counted so far."""
    counted = spark.read.schema("hour_start timestamp, n long, n_spam long").parquet(results_dir)
    return (
        counted.groupBy("hour_start")
        .agg(F.sum("n").alias("n"), F.sum("n_spam").alias("n_spam"))
        .withColumn("share", F.col("n_spam") / F.col("n"))
    )


def drain_spam_rates(
    spark: SparkSession,
    model: DataFrame,
    priors: DataFrame,
    labels: DataFrame,
    source_dir: str,
    folder: str,
) -> DataFrame:
    """Count every message file present now, resuming from the folder's checkpoint."""

    def count(batch: DataFrame, batch_id: int) -> None:
        counts = hourly_counts(batch, model, priors, labels)
        counts.write.mode("overwrite").parquet(f"{folder}/hours/batch={batch_id}")

    arriving = spark.readStream.schema(SMS_MESSAGES).option("maxBytesPerTrigger", BATCH_BYTES).parquet(source_dir)
    writer = arriving.writeStream.foreachBatch(count).option("checkpointLocation", f"{folder}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    return read_spam_rates(spark, f"{folder}/hours")
