"""Answer queries from a stored index that a change feed keeps current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.operators import search as S
from textgraph.plans.index_refresh import (
    apply_updates,
    build_versioned_index,
    read_index,
    read_statistics,
)
from textgraph.plans.search_jobs import INDEX_BUCKETS
from textgraph.plans.search_sql import SEARCH_HITS_SQL
from textgraph.sources import tables
from textgraph.sources.sinks import run_folder, write_table

#: DuckDB statement of the hits over the changed corpus.
CHANGED_CORPUS_HITS_SQL = SEARCH_HITS_SQL.replace("plot_summaries", "changed_plots").replace(
    "WITH",
    """WITH latest AS (
  SELECT movie_id, arg_max(action, update_id) AS action,
         arg_max(struct_pack(s := summary), update_id).s AS summary
  FROM plot_updates WHERE action IN ('upsert', 'delete') GROUP BY movie_id
),
changed_plots AS (
  SELECT movie_id, summary FROM plot_summaries WHERE movie_id NOT IN (SELECT movie_id FROM latest)
  UNION ALL SELECT movie_id, summary FROM latest WHERE action = 'upsert'
),""",
    1,
)


def search_stored(spark: SparkSession, root: str, queries: DataFrame, titles: DataFrame) -> DataFrame:
    """Answer ``queries`` from the current index version under ``root``.

    Reads only the index buckets that hold query terms; at most one number per bucket
    reaches the driver.
    """
    terms = S.query_terms(queries).select(F.explode("terms").alias("term"))
    wanted = terms.select(S.term_bucket("term", INDEX_BUCKETS).alias("bucket")).distinct().collect()
    buckets = [r["bucket"] for r in wanted]
    index = read_index(spark, root, with_buckets=True).where(F.col("term_bucket").isin(buckets))
    hits, _ = S.answer_queries(index, queries, titles, term_stats=read_statistics(spark, root))
    return hits


def search_stored_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the index, apply the change feed to it, and answer the query batch from it."""
    folder = run_folder(spark, "stored_search")
    root = f"{folder}/store"
    build_versioned_index(spark, tables.plot_summaries(spark, data_dir), root)
    ignored = apply_updates(spark, tables.plot_updates(spark, data_dir), root)
    write_table(ignored, f"{folder}/quarantine")
    titles = S.title_lookup(tables.movie_metadata(spark, data_dir))
    hits = search_stored(spark, root, tables.search_queries(spark, data_dir), titles)
    return write_table(hits, f"{folder}/hits")
