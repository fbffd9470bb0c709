"""Answer search queries as they arrive, against a fixed persisted index.

Queries are read with Structured Streaming from a folder of Parquet files. Each
micro-batch is answered with the same routing and ranking as the batch job and
appended to a results table. The stream keeps no windowed state, so a query is
answered whenever it arrives, however old its ``submitted_at``; the only state is
the set of query ids already seen, which drops replayed rows.

Exactly-once output: each micro-batch writes its answers to its own folder
(``batch=<id>``) with overwrite, and progress is tracked in the checkpoint. A batch
that is re-run after a failure replaces its own folder instead of adding rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textgraph.operators import search as S
from textgraph.plans.search_jobs import (
    INDEX_BUCKETS,
    persist_index,
    read_bucketed_index,
    read_term_stats,
)
from textgraph.sources.sinks import store
from textgraph.sources.tables import SEARCH_QUERIES
from textgraph.streaming import BATCH_BYTES


def start_query_stream(
    spark: SparkSession,
    index: DataFrame,
    titles: DataFrame,
    source_dir: str,
    results_dir: str,
    checkpoint_dir: str,
    k: int = 10,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
    term_stats: DataFrame | None = None,
    buckets: int = INDEX_BUCKETS,
) -> StreamingQuery:
    """Start answering the query files arriving in ``source_dir``.

    When ``index`` carries the ``term_bucket`` partition column (see
    ``read_bucketed_index``), each micro-batch reads only the buckets of its terms.
    """
    reader = spark.readStream.schema(SEARCH_QUERIES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    arriving = reader.parquet(source_dir).dropDuplicates(["query_id"])

    def answer(batch: DataFrame, batch_id: int) -> None:
        # every use of the arriving rows would read them and go through the state of seen ids again
        batch, postings = store(batch, "query_batch"), index
        if "term_bucket" in index.columns:
            # At most one value per bucket reaches the driver; the scan then reads only
            # the buckets that hold this batch's terms.
            wanted = (
                S.query_terms(batch)
                .select(F.explode("terms").alias("t"))
                .select(S.term_bucket("t", buckets).alias("b"))
                .distinct()
                .collect()
            )
            postings = index.where(F.col("term_bucket").isin([r.b for r in wanted]))
        hits, _ = S.answer_queries(postings, batch, titles, k, term_stats=term_stats)
        hits.write.mode("overwrite").parquet(f"{results_dir}/batch={batch_id}")

    writer = arriving.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_answers(spark: SparkSession, results_dir: str) -> DataFrame:
    """All answers written so far, one row per query and rank."""
    return spark.read.parquet(results_dir).drop("batch").select(
        "query_id", "query", "route", F.col("rank").cast("int").alias("rank"), "movie_id", "title", "score"
    )


def fixed_index(spark: SparkSession, summaries: DataFrame, metadata: DataFrame, folder: str):
    """Build and persist the index, its term statistics and the title lookup.

    Returns ``(index, titles, term_stats)``, all read back from ``folder``.
    """
    persist_index(S.build_index(summaries), S.corpus_size(summaries), f"{folder}/index")
    S.title_lookup(metadata).write.mode("overwrite").parquet(f"{folder}/titles")
    index = read_bucketed_index(spark, f"{folder}/index")
    stats = read_term_stats(spark, f"{folder}/index")
    return index, spark.read.parquet(f"{folder}/titles"), stats


def drain_query_stream(
    spark: SparkSession,
    index: DataFrame,
    titles: DataFrame,
    source_dir: str,
    folder: str,
    term_stats: DataFrame | None = None,
) -> DataFrame:
    """Answer every query file present now, resuming from the folder's checkpoint.

    Returns all answers written under ``folder`` so far, this run's and earlier ones'.
    """
    query = start_query_stream(
        spark, index, titles, source_dir, f"{folder}/answers", f"{folder}/checkpoint",
        max_bytes_per_trigger=BATCH_BYTES, term_stats=term_stats,
    )
    query.awaitTermination()
    return read_answers(spark, f"{folder}/answers")
