"""Readers for the raw text formats the jobs were first written against.

They turn plain text, tab-separated, adjacency and CSV exports into the same shapes
as the Parquet tables, so the operators run unchanged on either. All of them are
splittable scans except ``read_labeled_csv(multiline=True)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every file under ``path``: ``(doc_id, line_no, line)``.

    ``doc_id`` is the file's path and ``line_no`` the 0-based line number in that file,
    blank lines included. Numbers are derived without collecting anything: rows are
    numbered inside each file split, and the sizes of earlier splits of the same file
    are added as an offset.
    """
    raw = (
        spark.read.text(path)
        .select(
            F.col("_metadata.file_path").alias("doc_id"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("row_mark"),
            F.col("value").alias("line"),
        )
    )
    splits = raw.groupBy("doc_id", "block_start").agg(
        F.min("row_mark").alias("first_mark"), F.count("*").alias("n_rows")
    )
    by_file = Window.partitionBy("doc_id").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.select(
        "doc_id",
        "block_start",
        "first_mark",
        F.coalesce(F.sum("n_rows").over(by_file), F.lit(0)).alias("offset"),
    )
    return raw.join(offsets, ["doc_id", "block_start"]).select(
        "doc_id",
        (F.col("offset") + F.col("row_mark") - F.col("first_mark")).alias("line_no"),
        "line",
    )


def _fields(path_df: DataFrame) -> DataFrame:
    return path_df.select(F.split(F.col("value"), "\t", -1).alias("f"))


def read_tsv_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Headerless, unquoted TSV: field 0 is the document id, field 1 its text.

    Later fields are ignored; a line without a tab has a null text.
    """
    return _fields(spark.read.text(path)).select(
        F.get("f", 0).alias("doc_id"), F.get("f", 1).alias("text")
    )


def read_title_lookup(
    spark: SparkSession, path: str, id_field: int = 0, title_field: int = 2
) -> DataFrame:
    """Headerless TSV of metadata, keeping the id and title fields (null when missing)."""
    return _fields(spark.read.text(path)).select(
        F.get("f", id_field).alias("doc_id"), F.get("f", title_field).alias("title")
    )


def read_query_batch(spark: SparkSession, path: str) -> DataFrame:
    """One query per line; ``query_id`` is the 0-based line number, blank lines included.

    Of several files the numbers run on from one to the next, in path order.
    """
    lines = read_text_lines(spark, path)
    earlier = Window.orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = lines.groupBy("doc_id").agg(F.count("*").alias("n")).select(
        "doc_id", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    return lines.join(offsets, "doc_id").select(
        (F.col("before") + F.col("line_no")).alias("query_id"), F.col("line").alias("query")
    )


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """``user<TAB>f1,f2,...`` lines as ``(user_id, friends)`` with the list kept raw.

    A line without a tab gives a null list; ``parse_friend_lists`` cleans the list. Lines
    without a valid id, blank ones too, are dropped.
    """
    rows = _fields(spark.read.text(path)).select(
        F.get("f", 0).try_cast(T.LongType()).alias("user_id"), F.get("f", 1).alias("friends")
    )
    return rows.where(F.col("user_id").isNotNull())


def read_labeled_csv(
    spark: SparkSession,
    path: str,
    label_col: str = "Category",
    text_col: str = "Message",
    schema: T.StructType | None = None,
    multiline: bool = False,
) -> DataFrame:
    """CSV export with a header; doubled quotes inside quoted fields are unescaped.

    Types are inferred only when no schema is given. ``multiline`` accepts quoted
    newlines but makes each file a single split.
    """
    reader = spark.read.option("header", True).option("escape", '"').option(
        "multiLine", multiline
    )
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    return df.withColumnRenamed(label_col, "label").withColumnRenamed(text_col, "text")
