"""Keep a persisted TF-IDF index current as plot summaries are added or changed.

Layout under the index root:

- ``v=<n>/tf``: term counts per document (the analysed corpus)
- ``v=<n>/docs``: the distinct document ids, whose number is N
- ``v=<n>/index``: the full index rows, partitioned by term bucket
- ``manifest/v=<n>``: one row written last; a version exists once its manifest does

An upsert analyses only the batch: documents named in the batch drop their stored
term counts and take the batch's. Because N and document frequencies change, every
weight and unit weight is recomputed, but from the stored counts, without tokenising
the untouched corpus again. A run that fails before its manifest is written leaves
the current version untouched, and rerunning it overwrites the partial folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.operators import search as S
from textgraph.operators.ordering import top_k
from textgraph.plans.search_jobs import (
    INDEX_COLUMNS,
    persist_index,
    read_bucketed_index,
    read_term_stats,
)


def current_version(spark: SparkSession, root: str) -> int | None:
    """The newest committed version under ``root``, or None if there is none.

    Only a missing manifest means that there is no index yet. Any other error is raised, so
    that a store which can't be read for the moment is never taken for an empty one.
    """
    try:
        manifest = spark.read.schema("version int").parquet(f"{root}/manifest")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = manifest.agg(F.max("version").alias("v")).first()
    return None if row is None or row["v"] is None else int(row["v"])


def _write_version(spark: SparkSession, root: str, version: int, tf: DataFrame, docs: DataFrame) -> DataFrame:
    folder = f"{root}/v={version}"
    tf.write.mode("overwrite").parquet(f"{folder}/tf")
    docs.write.mode("overwrite").parquet(f"{folder}/docs")
    tf = spark.read.parquet(f"{folder}/tf")
    docs = spark.read.parquet(f"{folder}/docs")
    n_docs = docs.agg(F.count("*")).scalar()
    idf = S.inverse_document_frequency(S.document_frequency(tf), n_docs)
    index = S.normalize_vectors(S.tfidf_weights(tf, idf))
    written = persist_index(index, docs.agg(F.count("*").alias("n_docs")), folder)
    spark.createDataFrame([(version,)], "version int").write.mode("overwrite").parquet(
        f"{root}/manifest/v={version}"
    )
    return written


def read_index(spark: SparkSession, root: str, with_buckets: bool = False) -> DataFrame:
    """The index rows of the current version; ``with_buckets`` adds what lookups prune by."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed index under {root}")
    return read_bucketed_index(spark, f"{root}/v={version}").select(
        *INDEX_COLUMNS, *(["term_bucket"] if with_buckets else [])
    )


def read_statistics(spark: SparkSession, root: str) -> DataFrame:
    """``(term, df, idf)`` of the current version."""
    return read_term_stats(spark, f"{root}/v={current_version(spark, root)}")


def build_versioned_index(spark: SparkSession, summaries: DataFrame, root: str) -> DataFrame:
    """Index a corpus from scratch as the next version under ``root``."""
    current = current_version(spark, root)
    version = 0 if current is None else current + 1
    docs = summaries.select("movie_id").distinct()
    return _write_version(spark, root, version, S.term_frequency(summaries), docs)


def refresh_index(spark: SparkSession, batch: DataFrame, root: str) -> DataFrame:
    """Upsert ``batch`` (``movie_id, summary`` rows) into the current index version.

    A movie id present in the batch keeps only its batch texts; other ids keep
    theirs. The result equals a full rebuild over the merged corpus.
    """
    version = current_version(spark, root)
    if version is None:
        return build_versioned_index(spark, batch, root)
    return _replace(spark, root, version, batch.select("movie_id").distinct(), batch)


def apply_updates(spark: SparkSession, updates: DataFrame, root: str) -> DataFrame:
    """Apply a change feed to the current version; return the ignored updates.

    ``updates`` has ``update_id``, ``movie_id``, ``action`` and ``summary``. Of a movie's valid
    updates only the one with the highest id counts: ``upsert`` makes its summary the movie's
    only text, ``delete`` removes the movie. Applying a feed again changes nothing.
    """
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed index under {root}")
    valid = F.col("action").isin("upsert", "delete")
    last = top_k(updates.where(valid), ["movie_id"], [F.col("update_id").desc()], 1)
    upserts = last.where(F.col("action") == "upsert").select("movie_id", "summary")
    _replace(spark, root, version, last.select("movie_id"), upserts)
    return updates.where(~valid).dropDuplicates(["update_id"])


def _replace(
    spark: SparkSession, root: str, version: int, changed: DataFrame, batch: DataFrame
) -> DataFrame:
    """The next version: ``changed`` movies leave, then the movies of ``batch`` join."""
    folder = f"{root}/v={version}"
    kept_tf = spark.read.parquet(f"{folder}/tf").join(changed, "movie_id", "left_anti")
    kept_docs = spark.read.parquet(f"{folder}/docs").join(changed, "movie_id", "left_anti")
    tf = kept_tf.unionByName(S.term_frequency(batch))
    docs = kept_docs.unionByName(batch.select("movie_id").distinct())
    return _write_version(spark, root, version + 1, tf, docs)
