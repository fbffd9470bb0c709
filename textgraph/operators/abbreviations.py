"""Abbreviations learned from the books themselves.

A word that nearly always carries a period, though few words do, is an abbreviation rather than
a word that happens to end sentences. The test compares two explanations of a word's counts: that
99% of its occurrences carry a period, or that as many do as of all words. Short words and words
with inner periods are likelier abbreviations, and every occurrence without a period speaks
against one, the more so the longer the word is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textgraph.operators.entities import split_words
from textgraph.sources.sinks import store

#: Share of an abbreviation's occurrences that carry its period.
PERIOD_SHARE = 0.99
LEAST_SCORE = 0.3
_OUTSIDE = r"^[^\p{L}\p{N}.]+|[^\p{L}\p{N}.]+$"


def period_counts(lines: DataFrame) -> DataFrame:
    """``(word, n_period, n_plain)``: how often each lower-cased word has a period after it.

    ``lines`` has each line once. Signs around a word don't count, nor do words without letters.
    """
    bare = F.regexp_replace(F.lower("word"), _OUTSIDE, "")
    words = split_words(lines).select(bare.alias("word")).where(F.col("word").rlike(r"\p{L}"))
    ends = F.col("word").endswith(".")
    return words.groupBy(F.regexp_replace("word", r"\.$", "").alias("word")).agg(
        F.count_if(ends).alias("n_period"), F.count_if(~ends).alias("n_plain")
    )


def learn_abbreviations(lines: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Words that carry a period without ending a sentence: ``(word, n_period, n_plain, score)``."""
    counts = store(period_counts(lines), "period_counts")
    # the totals of all words; one row, so joining them costs nothing
    share: Column = counts.agg(F.sum("n_period") / F.sum(F.col("n_period") + F.col("n_plain"))).scalar()
    a, b, p = F.col("n_period"), F.col("n_plain"), F.col("_share")
    plain = F.when(b > 0, b * (F.ln(F.lit(1 - PERIOD_SHARE)) - F.ln(1 - p))).otherwise(0.0)
    gain = 2 * (a * (F.ln(F.lit(PERIOD_SHARE)) - F.ln(p)) + plain)
    length = F.length(F.replace(F.col("word"), F.lit("."))).cast("double")
    periods = F.length("word") - length
    return (
        counts.where(a > 0)
        .withColumn("_share", share)
        .withColumn("score", gain * (1 + periods) * F.exp(-length) * F.pow(length, -b))
        .where(F.col("score") >= least_score)
        .select("word", "n_period", "n_plain", "score")
    )


def extended_lexicon(lexicon: DataFrame, learned: DataFrame) -> DataFrame:
    """The lexicon with the learned abbreviations that it lacks, for finding sentence ends.

    The new words are tagged as proper nouns, which most abbreviations before names are part of.
    """
    known = lexicon.where("abbreviation").select(F.lower("word").alias("word"))
    new = learned.select("word").join(known, "word", "left_anti")
    return lexicon.select("word", "tag", "abbreviation").unionByName(
        new.select("word", F.lit("NNP").alias("tag"), F.lit(True).alias("abbreviation"))
    )
