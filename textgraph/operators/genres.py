"""Predict the genre of a movie from its plot, with one add-one Naive Bayes class per genre."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def movie_genres(metadata: DataFrame) -> DataFrame:
    """Distinct ``(movie_id, genre)`` over all metadata rows of a movie."""
    genres = metadata.select("movie_id", F.explode("genres").alias("genre"))
    return genres.where(F.col("genre").isNotNull()).distinct()


def fit_genres(tf: DataFrame, genres: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The model: ``(term, genre, n)`` and ``(genre, log_prior, log_total)``.

    ``n`` counts a term in the genre's plots. ``log_total`` is the logarithm of all of them
    plus the vocabulary size, the denominator of every likelihood of the genre.
    """
    examples = tf.join(genres, "movie_id")
    counts = examples.groupBy("term", "genre").agg(F.sum("tf").alias("n"))
    terms = examples.agg(F.count_distinct("term")).scalar()
    movies = examples.select("movie_id", "genre").distinct().groupBy("genre").agg(F.count("*").alias("m"))
    memberships = examples.select("movie_id", "genre").distinct().agg(F.count("*")).scalar()
    totals = counts.groupBy("genre").agg(F.sum("n").alias("t"))
    priors = movies.join(totals, "genre").select(
        "genre",
        F.ln(F.col("m") / memberships).alias("log_prior"),
        F.ln((F.col("t") + terms).cast("double")).alias("log_total"),
    )
    return counts, priors


def predict_genres(tf: DataFrame, counts: DataFrame, priors: DataFrame) -> DataFrame:
    """``(movie_id, genre, score)``: the likeliest genre of each document of ``tf``.

    Only terms that a genre's plots hold are joined: a missing one adds nothing above the
    genre's denominator, which counts once per known term occurrence. The genres, a closed
    list, enter as one scalar. Scores equal to six decimals tie, and the smallest genre wins.
    """
    known = tf.join(counts.select("term").distinct(), "term", "left_semi")
    length = known.groupBy("movie_id").agg(F.sum("tf").alias("known"))
    shared = (
        known.join(counts, "term")
        .groupBy("movie_id", "genre")
        .agg(F.sum(F.col("tf") * F.ln(F.col("n") + F.lit(1.0))).alias("shared"))
    )
    stats = priors.agg(F.collect_list(F.struct("genre", "log_prior", "log_total"))).scalar()
    classes = (
        tf.select("movie_id")
        .distinct()
        .join(length, "movie_id", "left")
        .withColumn("_genres", stats)
        .select("movie_id", "known", F.inline("_genres"))
    )
    score = (
        F.col("log_prior")
        + F.coalesce("shared", F.lit(0.0))
        - F.coalesce("known", F.lit(0)) * F.col("log_total")
    )
    scored = classes.join(shared, ["movie_id", "genre"], "left").withColumn("score", score)
    best = F.min(F.struct((-F.round("score", 6)).alias("less"), "genre", "score"))
    return scored.groupBy("movie_id").agg(best.alias("best")).select(
        "movie_id", "best.genre", "best.score"
    )
