"""Exact phrases in a text corpus: every place where given words follow each other.

Texts and phrases are cut by the same tokeniser, and nothing is dropped, so a phrase matches word
for word, punctuation included, and never inside a longer word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textgraph.functions.text import word_tokens
from textgraph.sources.sinks import spread, store


def _tokens(text: Column | str) -> Column:
    return F.transform(word_tokens(text), F.lower)


def as_phrases(names: DataFrame) -> DataFrame:
    """``(phrase, size)`` of each distinct ``name``: its tokens joined by single spaces."""
    tokens = names.select(_tokens("name").alias("t")).where(F.size("t") > 0)
    return tokens.select(F.array_join("t", " ").alias("phrase"), F.size("t").alias("size")).distinct()


def phrase_hits(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """``(phrase, movie_id, n)``: how often each phrase occurs in a movie's distinct texts.

    At each position of a text stands one run of words for every length that phrases have. Runs
    are counted movie by movie, where the texts already are, and only then joined with the
    phrases. So the work grows with the texts, not with the number of phrases, and a phrase that
    many movies repeat costs one row for each of them.
    """
    phrases = store(phrases, "phrases")
    # every length that occurs, a few numbers
    sizes = phrases.agg(F.array_sort(F.collect_set("size"))).scalar()
    distinct = spread(texts.where(F.col("summary").isNotNull()).select("movie_id", "summary"), "movie_id").distinct()
    tokens = distinct.select("movie_id", _tokens("summary").alias("t")).withColumn("_sizes", sizes)
    runs = tokens.select("movie_id", "t", F.explode("_sizes").alias("size")).where(F.size("t") >= F.col("size"))
    places = F.sequence(F.lit(1), F.size("t") - F.col("size") + 1)
    written = F.transform(places, lambda at: F.array_join(F.slice("t", at, F.col("size")), " "))
    counted = runs.select("movie_id", F.explode(written).alias("phrase")).groupBy("movie_id", "phrase")
    return (
        counted.agg(F.count("*").alias("n"))
        .join(phrases.select("phrase"), "phrase", "left_semi")
        .select("phrase", "movie_id", "n")
    )
