"""The four headline jobs run straight from raw exports instead of Parquet tables.

Each function reads the raw format with ``sources.files``, renames columns to the table
shapes the operators expect, and runs the same operators as the table jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.operators import classify as C
from textgraph.operators import entities as E
from textgraph.operators import graph as G
from textgraph.operators import search as S
from textgraph.sources import files
from textgraph.sources.sinks import materialize


def count_named_entities_in_files(
    spark: SparkSession, text_path: str, lexicon: DataFrame
) -> DataFrame:
    """Ranked entities of plain-text books; each file is one book, named by its path."""
    lines = files.read_text_lines(spark, text_path).withColumnRenamed("doc_id", "book_id")
    return E.rank_entities(E.book_mentions(lines, lexicon))


def search_files(
    spark: SparkSession, corpus_tsv: str, metadata_tsv: str, queries_txt: str, k: int = 10
) -> DataFrame:
    """Top-k titled hits for every line of a query file against a TSV plot corpus."""
    summaries = files.read_tsv_corpus(spark, corpus_tsv).select(
        F.col("doc_id").alias("movie_id"), F.col("text").alias("summary")
    )
    titles = S.title_lookup(
        files.read_title_lookup(spark, metadata_tsv).withColumnRenamed("doc_id", "movie_id")
    )
    queries = files.read_query_batch(spark, queries_txt)
    hits, _ = S.answer_queries(S.build_index(summaries), queries, titles, k)
    return hits


def recommend_friends_from_file(spark: SparkSession, adjacency_path: str, k: int = 10) -> DataFrame:
    """Every user's recommended friends from a ``user<TAB>f1,f2,...`` file."""
    adj = files.read_adjacency(spark, adjacency_path)
    return G.recommendation_lists(adj, G.recommend(G.explode_edges(G.parse_friend_lists(adj)), k=k))


def classify_csv(
    spark: SparkSession, csv_path: str, label_col: str = "Category", text_col: str = "Message"
) -> DataFrame:
    """Hold-out predictions of the standard classifier for a labelled CSV export.

    Rows get ids from their position in the export so the hashed split has a key; the
    numbered rows are checkpointed so every branch sees the same ids.
    """
    raw = materialize(
        files.read_labeled_csv(spark, csv_path, label_col, text_col, multiline=True).select(
            F.monotonically_increasing_id().alias("msg_id"),
            F.col("label").cast("string").alias("category"),
            F.col("text").cast("string").alias("message"),
        )
    )
    split = C.assign_split(C.prepare_examples(raw))
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    scores = C.score(test, C.likelihoods(train), C.class_priors(train))
    return C.predict(scores.join(test.select("msg_id", "label_idx"), "msg_id"))
