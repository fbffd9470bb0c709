"""Keep the message classifier learning: add every labelled message that arrives to its counts.

Each micro-batch writes what it adds to the counts in a folder of its own, with overwrite, so that
a batch run again after a failure replaces its counts instead of adding them twice. The model is
worked out from the sums over all batches, between arrivals at any time. Counts are kept for every
label, not only for the two that lead now: when another label takes the lead, its earlier messages
are already counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.functions.text import message_terms
from textgraph.operators.classify import CLASSES, usable_messages
from textgraph.operators.ordering import top_k
from textgraph.sources.sinks import store
from textgraph.sources.tables import SMS_MESSAGES
from textgraph.streaming import BATCH_BYTES

_COUNTS = "label string, term string, n long, n_docs long, n_messages long"


def label_counts(messages: DataFrame) -> DataFrame:
    """What messages add to the counts: ``(label, term, n, n_docs, n_messages)``.

    A row with a term counts its occurrences under the label. The row without one counts the
    label's messages, and those of them that have terms.
    """
    labelled = usable_messages(messages).select(
        F.col("category").alias("label"), message_terms("message").alias("terms")
    )
    none = F.lit(0).cast("long")
    per_term = labelled.select("label", F.explode("terms").alias("term")).groupBy("label", "term").agg(
        F.count("*").alias("n")
    )
    per_label = labelled.groupBy("label").agg(
        F.count_if(F.size("terms") > 0).alias("n_docs"), F.count("*").alias("n_messages")
    )
    return per_term.select("label", "term", "n", none.alias("n_docs"), none.alias("n_messages")).unionByName(
        per_label.select("label", F.lit(None).cast("string").alias("term"), none.alias("n"), "n_docs", "n_messages")
    )


def read_learned_model(spark: SparkSession, folder: str) -> DataFrame:
    """The model of all messages so far: ``(label_idx, label, term, n, n_docs, prior, prob)``.

    Of the two most frequent labels, those with examples have a row for every term of either.
    """
    counts = spark.read.schema(_COUNTS).parquet(f"{folder}/counts")
    sums = counts.groupBy("label", "term").agg(*[F.sum(c).alias(c) for c in ("n", "n_docs", "n_messages")])
    labels = sums.where("term IS NULL")
    leading = labels.orderBy(F.col("n_messages").desc(), F.col("label")).limit(len(CLASSES))
    ranked = top_k(leading, [], [F.col("n_messages").desc(), F.col("label")], len(CLASSES))
    classes = F.broadcast(ranked.select("label", (F.col("rank") - 1).cast("int").alias("label_idx"), "n_docs"))
    used = sums.where("term IS NOT NULL").select("label", "term", "n").join(classes, "label")
    words = used.groupBy("term").agg(
        *[F.sum(F.when(F.col("label_idx") == c, F.col("n")).otherwise(0)).alias(f"n{c}") for c in CLASSES]
    )
    size, total = words.agg(F.count("*")).scalar(), classes.agg(F.sum("n_docs")).scalar()
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("label_idx"), F.col(f"n{c}").alias("n")) for c in CLASSES]))
    return (
        words.select("term", each.alias("c"))
        .select("term", "c.*")
        .join(classes.where("n_docs > 0"), "label_idx")
        .select(
            "label_idx",
            "label",
            "term",
            "n",
            "n_docs",
            (F.col("n_docs") / total).alias("prior"),
            ((F.col("n") + 1) / (F.col("n_docs") + size)).alias("prob"),
        )
    )


def drain_training_stream(spark: SparkSession, source_dir: str, folder: str) -> DataFrame:
    """Learn every message file present now, resuming from the folder's checkpoint.

    A message delivered again, under the same ``msg_id``, is learned once. Returns the model.
    """

    def learn(batch: DataFrame, batch_id: int) -> None:
        # terms and labels are counted apart, and each count would go through the state of seen ids again
        label_counts(store(batch, "message_batch")).write.mode("overwrite").parquet(f"{folder}/counts/batch={batch_id}")

    arriving = spark.readStream.schema(SMS_MESSAGES).option("maxBytesPerTrigger", BATCH_BYTES).parquet(source_dir)
    writer = arriving.dropDuplicates(["msg_id"]).writeStream.foreachBatch(learn)
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    return read_learned_model(spark, folder)
