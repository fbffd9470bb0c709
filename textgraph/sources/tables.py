"""Readers for the Parquet tables the jobs consume, each with an explicit schema.

An explicit schema means no inference pass over the data and a stable shape for
downstream operators; Parquet column pruning still reads only the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BOOK_LINES = T.StructType(
    [
        T.StructField("book_id", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

PLOT_SUMMARIES = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("summary", T.StringType()),
    ]
)

MOVIE_METADATA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("freebase_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("box_office", T.LongType()),
        T.StructField("runtime_min", T.DoubleType()),
        T.StructField("languages", T.ArrayType(T.StringType())),
        T.StructField("genres", T.ArrayType(T.StringType())),
    ]
)

SEARCH_QUERIES = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("query", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

FRIEND_LISTS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("friends", T.StringType()),
    ]
)

SMS_MESSAGES = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

TAG_LEXICON = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("abbreviation", T.BooleanType()),
    ]
)

PLOT_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("summary", T.StringType()),
    ]
)

ENTITY_GAZETTEER = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("entity_type", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "book_lines": BOOK_LINES,
    "plot_summaries": PLOT_SUMMARIES,
    "movie_metadata": MOVIE_METADATA,
    "search_queries": SEARCH_QUERIES,
    "friend_lists": FRIEND_LISTS,
    "sms_messages": SMS_MESSAGES,
    "tag_lexicon": TAG_LEXICON,
    "plot_updates": PLOT_UPDATES,
    "entity_gazetteer": ENTITY_GAZETTEER,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def book_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_lines")


def plot_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "plot_summaries")


def movie_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_metadata")


def search_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_queries")


def friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "friend_lists")


def sms_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sms_messages")


def plot_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "plot_updates")


def tag_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tag_lexicon")


def entity_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "entity_gazetteer")
