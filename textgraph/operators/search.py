"""TF-IDF indexing and ranked retrieval over a plot corpus.

Tables are long-form (one row per document and term) so every step is a native join
or aggregate. Corpus-wide scalars (the document count N) enter as scalar subqueries,
which Spark evaluates once and inlines, so no join is needed to attach them.

Conventions: a document is a distinct ``movie_id``; its text is the set of its
distinct non-null summaries, so exact repeats count once and conflicting texts of one
id are all indexed. Ranks sort on scores rounded to 9 decimals so that summation
order cannot reorder ties.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textgraph.functions.text import index_terms as index_terms_expr
from textgraph.operators.matches import all_matches, best_matches
from textgraph.operators.ordering import top_k
from textgraph.sources.sinks import materialize, spread

NO_MATCH_PREFIX = "No matches could be found for query: "


def _rounded(col: str) -> Column:
    return F.round(F.col(col), 9)


# ---------------------------------------------------------------- corpus analysis


def term_bucket(term: Column | str, buckets: int) -> Column:
    """The hash bucket of a term in a persisted index with ``buckets`` buckets."""
    t = F.col(term) if isinstance(term, str) else term
    return F.pmod(F.xxhash64(t), F.lit(buckets)).cast("int")


def summary_terms(summaries: DataFrame) -> DataFrame:
    """One row per distinct ``(movie_id, summary)`` with its index terms, in order."""
    return spread(summaries.select("movie_id", "summary"), "movie_id").distinct().select(
        "movie_id", "summary", index_terms_expr("summary").alias("terms")
    )


def corpus_size(summaries: DataFrame) -> DataFrame:
    """``n_docs`` = distinct ids (termless ones included); ``n_rows`` = all rows."""
    return summaries.agg(
        F.count_distinct("movie_id").alias("n_docs"), F.count("*").alias("n_rows")
    )


def document_count(summaries: DataFrame) -> Column:
    """N as a scalar column: the number of distinct movie ids."""
    return summaries.agg(F.count_distinct("movie_id")).scalar()


def term_frequency(summaries: DataFrame) -> DataFrame:
    """``(movie_id, term, tf)`` over each document's distinct non-null texts."""
    texts = summaries.where(F.col("summary").isNotNull()).select("movie_id", "summary")
    docs = spread(texts, "movie_id").distinct()
    return (
        docs.select("movie_id", F.explode(index_terms_expr("summary")).alias("term"))
        .groupBy("movie_id", "term")
        .agg(F.count("*").alias("tf"))
    )


def document_frequency(tf: DataFrame) -> DataFrame:
    """``(term, df)``: the number of documents containing each term."""
    return tf.groupBy("term").agg(F.count("*").alias("df"))


def inverse_document_frequency(df_table: DataFrame, n_docs: Column) -> DataFrame:
    """``(term, df, idf)`` with ``idf = ln(N / df)``, unsmoothed."""
    return df_table.select(
        "term", "df", F.ln(n_docs.cast("double") / F.col("df")).alias("idf")
    )


def tfidf_weights(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """Join counts with idf: ``(movie_id, term, tf, df, idf, weight)``."""
    return tf.join(idf, "term").select(
        "movie_id", "term", "tf", "df", "idf", (F.col("tf") * F.col("idf")).alias("weight")
    )


def normalize_vectors(weights: DataFrame, key: str = "movie_id") -> DataFrame:
    """Add ``unit_weight`` = weight / L2 norm of the key's weights (0 when the norm is 0).

    The norm is a window over one key's distinct terms, which are no more than its own text
    gave, so the weights are computed once and shuffled once.
    """
    weight, own = F.col("weight"), Window.partitionBy(key)
    return weights.withColumn("_norm", F.sqrt(F.sum(weight * weight).over(own))).withColumn(
        "unit_weight", F.when(F.col("_norm") > 0, weight / F.col("_norm")).otherwise(F.lit(0.0))
    ).drop("_norm")


def build_index(summaries: DataFrame) -> DataFrame:
    """The full term index: ``(movie_id, term, tf, df, idf, weight, unit_weight)``.

    The term counts are the costly, text-analysing part and feed both the document
    frequencies and the weights, so they are checkpointed once.
    """
    tf = materialize(term_frequency(summaries))
    idf = inverse_document_frequency(document_frequency(tf), document_count(summaries))
    return normalize_vectors(tfidf_weights(tf, idf))


def document_vectors(index: DataFrame) -> DataFrame:
    """One sparse unit vector per document, sorted by term."""
    return index.groupBy("movie_id").agg(
        F.array_sort(F.collect_list(F.struct("term", "unit_weight"))).alias("vector")
    )


def document_keywords(index: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-weighted terms of each document."""
    return top_k(
        index.select("movie_id", "term", "weight"),
        ["movie_id"],
        [_rounded("weight").desc(), F.col("term")],
        k,
    ).select("movie_id", "rank", "term", "weight")


def vocabulary_size_by_band(terms: DataFrame, precision: int = 17) -> DataFrame:
    """HyperLogLog estimate of distinct terms overall and per summary length band.

    The bands' sketches are merged for the overall figure, so texts are read once. A sketch of
    two to the 17 registers errs by about 0.3%.
    """
    n = F.size("terms")
    banded = terms.select(
        F.when(n < 100, "short").when(n < 1000, "medium").otherwise("long").alias("band"),
        F.explode("terms").alias("term"),
    )
    per_band = banded.groupBy("band").agg(F.hll_sketch_agg("term", precision).alias("sketch"))
    merged = per_band.agg(
        F.collect_list(F.struct("band", "sketch")).alias("bands"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    overall = F.struct(F.lit("all").alias("band"), F.col("sketch"))
    rows = merged.select(F.explode(F.array_append("bands", overall)).alias("b"))
    estimate = F.coalesce(F.hll_sketch_estimate("b.sketch"), F.lit(0).cast("long"))
    return rows.select("b.band", estimate.alias("est_terms"))


def widest_terms(df_table: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` terms with the largest document frequency (ties by term)."""
    return df_table.orderBy(F.col("df").desc(), F.col("term")).limit(k).select(
        "term", F.col("df").alias("est_df")
    )


# ---------------------------------------------------------------- queries


def query_terms(queries: DataFrame) -> DataFrame:
    """Each query with its index terms (same analysis as documents)."""
    return queries.select("query_id", "query", index_terms_expr("query").alias("terms"))


def query_vectors(queries: DataFrame, idf: DataFrame) -> DataFrame:
    """Unit TF-IDF vector of each query under the corpus idf.

    Terms without an idf drop out before normalising; queries left with no term have
    no rows. Columns: ``(query_id, term, qtf, weight, unit_weight)``.
    """
    qtf = (
        queries.select("query_id", F.explode(index_terms_expr("query")).alias("term"))
        .groupBy("query_id", "term")
        .agg(F.count("*").alias("qtf"))
    )
    weighted = qtf.join(idf.select("term", "idf"), "term").select(
        "query_id", "term", "qtf", (F.col("qtf") * F.col("idf")).alias("weight")
    )
    return normalize_vectors(weighted, key="query_id")


def route_queries(queries: DataFrame, qvec: DataFrame) -> DataFrame:
    """``(query_id, n_terms, route)``: unmatched, single or multi by kept distinct terms."""
    counts = qvec.groupBy("query_id").agg(F.count("*").alias("n_terms"))
    n = F.coalesce(F.col("n_terms"), F.lit(0).cast("long"))
    return queries.select("query_id").join(counts, "query_id", "left").select(
        "query_id",
        n.alias("n_terms"),
        F.when(n == 0, "unmatched").when(n == 1, "single").otherwise("multi").alias("route"),
    )


def query_term_coverage(queries: DataFrame, df_table: DataFrame) -> DataFrame:
    """``(query_id, route, known_terms, unknown_terms)``: which query terms the corpus has.

    Both lists are sorted by term and empty, not null, if nothing belongs there. Known terms
    carry their document frequency.
    """
    terms = queries.select(
        "query_id", F.explode(F.array_distinct(index_terms_expr("query"))).alias("term")
    ).join(df_table.select("term", "df"), "term", "left")
    known = F.when(F.col("df").isNotNull(), F.struct("term", "df"))
    lists = terms.groupBy("query_id").agg(
        F.array_sort(F.collect_list(known)).alias("known"),
        F.array_sort(F.collect_list(F.when(F.col("df").isNull(), F.col("term")))).alias("unknown"),
    )
    n = F.size("known_terms")
    return (
        queries.select("query_id")
        .join(lists, "query_id", "left")
        .select(
            "query_id",
            F.coalesce("known", F.array().cast("array<struct<term:string,df:bigint>>")).alias("known_terms"),
            F.coalesce("unknown", F.array().cast("array<string>")).alias("unknown_terms"),
        )
        .select(
            "query_id",
            F.when(n == 0, "unmatched").when(n == 1, "single").otherwise("multi").alias("route"),
            "known_terms",
            "unknown_terms",
        )
    )


def _routed(qvec: DataFrame, routes: DataFrame, route: str) -> DataFrame:
    return qvec.join(routes.where(F.col("route") == route).select("query_id"), "query_id", "left_semi")


def _term_hit_order(score: str) -> list[Column]:
    return [_rounded(score).desc(), F.col("movie_id").cast("string").desc()]


def single_term_scores(
    index: DataFrame, qvec: DataFrame, routes: DataFrame, k: int | None = None
) -> DataFrame:
    """Single-term route: every document holding the term, scored by its raw weight.

    With ``k``, only each query's ``k`` best. They are the term's best, so they are found once
    for all queries that ask for it.
    """
    single = _routed(qvec, routes, "single").select("query_id", "term")
    postings = index.select("movie_id", "term", "weight")
    if k is not None:
        asked = postings.join(single.select("term").distinct(), "term", "left_semi")
        postings = top_k(asked, ["term"], _term_hit_order("weight"), k).drop("rank")
    return postings.join(single, "term").select("query_id", "movie_id", F.col("weight").alias("score"))


def cosine_scores(
    index: DataFrame, qvec: DataFrame, routes: DataFrame, k: int | None = None
) -> DataFrame:
    """Multi-term route: dot product of unit vectors over documents sharing a term.

    With ``k``, only documents that can be among a query's ``k`` best. Terms and postings are shuffled,
    but no row for each document that shares a word with a query.
    """
    multi = _routed(qvec, routes, "multi").select(
        F.col("query_id").alias("key"), F.col("term").alias("item"), F.col("unit_weight").alias("weight")
    )
    asked = index.join(multi.select(F.col("item").alias("term")).distinct(), "term", "left_semi").select(
        F.col("movie_id").alias("match"), F.col("term").alias("item"), F.col("unit_weight").alias("weight")
    )
    found = all_matches(multi, asked) if k is None else best_matches(multi, asked, k)
    return found.toDF("query_id", "movie_id", "score")


def top_term_hits(scores: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` per single-term query; ties by movie id descending as a string."""
    return top_k(
        scores, ["query_id"], _term_hit_order("score"), k
    ).select("query_id", F.col("rank").cast("int").alias("rank"), "movie_id", "score")


def top_cosine_hits(scores: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` per multi-term query; ties by movie id ascending."""
    return top_k(
        scores, ["query_id"], [_rounded("score").desc(), F.col("movie_id")], k
    ).select("query_id", F.col("rank").cast("int").alias("rank"), "movie_id", "score")


def padded_cosine_scores(
    scores: DataFrame, index: DataFrame, routes: DataFrame, k: int = 10
) -> DataFrame:
    """Cosine scores plus zero-score fillers, so each multi query can fill ``k`` places.

    Documents that share no term all score 0 and rank by id, so the ``k`` smallest
    ids of documents with a term always suffice as fillers. They are computed once as
    a scalar array and exploded per query, never paired with the whole corpus.
    """
    fillers = (
        index.select("movie_id").distinct().orderBy("movie_id").limit(k)
        .agg(F.collect_list("movie_id")).scalar()
    )
    padding = routes.where(F.col("route") == "multi").select(
        "query_id", F.explode(fillers).alias("movie_id"), F.lit(0.0).alias("score")
    )
    return scores.unionByName(padding).groupBy("query_id", "movie_id").agg(
        F.max("score").alias("score")
    )


def title_lookup(metadata: DataFrame) -> DataFrame:
    """One title per movie id: the smallest non-null title, and the distinct title count."""
    return metadata.groupBy("movie_id").agg(
        F.min("title").alias("title"), F.count_distinct("title").alias("n_titles")
    )


def attach_titles(hits: DataFrame, titles: DataFrame, queries: DataFrame) -> DataFrame:
    """Add the query text and the movie title to each hit; a missing title is null."""
    return (
        hits.join(titles.select("movie_id", "title"), "movie_id", "left")
        .join(queries.select("query_id", "query"), "query_id", "left")
        .select("query_id", "rank", "movie_id", "score", "query", "title")
    )


def unmatched_queries(queries: DataFrame, qvec: DataFrame) -> DataFrame:
    """Queries with no term in the corpus vocabulary."""
    return queries.select("query_id", "query").join(qvec, "query_id", "left_anti")


def term_statistics(index: DataFrame) -> DataFrame:
    """``(term, df, idf)``: one row per indexed term."""
    return index.select("term", "df", "idf").distinct()


def matched_terms(qvec: DataFrame) -> DataFrame:
    """``(query_id, term, q_unit, route)``: the known terms of each query and how it is answered."""
    several = F.count("*").over(Window.partitionBy("query_id")) > 1
    return qvec.select(
        "query_id",
        "term",
        F.col("unit_weight").alias("q_unit"),
        F.when(several, "multi").otherwise("single").alias("route"),
    )


def score_postings(postings: DataFrame) -> DataFrame:
    """``(query_id, route, movie_id, score)`` from the postings that each query's terms met.

    One aggregate per query and document yields both the raw weight (single-term queries have
    one term) and the cosine sum.
    """
    score = F.when(F.col("route") == "single", F.col("_weight")).otherwise(F.col("_cosine"))
    return (
        postings.groupBy("query_id", "route", "movie_id")
        .agg(
            F.max("weight").alias("_weight"),
            F.sum(F.col("q_unit") * F.col("unit_weight")).alias("_cosine"),
        )
        .select("query_id", "route", "movie_id", score.alias("score"))
    )


def rank_hits(scored: DataFrame, queries: DataFrame, titles: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of each query, with its text and their titles."""
    single = F.col("route") == "single"
    ranked = top_k(
        scored,
        ["query_id"],
        [
            _rounded("score").desc(),
            F.when(single, F.col("movie_id").cast("string")).desc(),
            F.when(~single, F.col("movie_id")).asc(),
        ],
        k,
    ).select("query_id", "route", F.col("rank").cast("int").alias("rank"), "movie_id", "score")
    hits = ranked.join(titles.select("movie_id", "title"), "movie_id", "left").join(
        queries.select("query_id", "query"), "query_id", "left"
    )
    return hits.select("query_id", "query", "route", "rank", "movie_id", "title", "score")


def answer_queries(
    index: DataFrame,
    queries: DataFrame,
    titles: DataFrame,
    k: int = 10,
    term_stats: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Route and answer a query batch against an index.

    Only documents that can be among a query's best leave the scoring step. ``term_stats``, when
    the index was persisted with them, spares a scan of all postings for the idf.

    Returns ``(hits, routes)`` where hits are
    ``(query_id, query, route, rank, movie_id, title, score)``.
    """
    stats = term_stats if term_stats is not None else index.select("term", "idf").distinct()
    qvec = materialize(query_vectors(queries, stats))
    routes = route_queries(queries, qvec)
    single = single_term_scores(index, qvec, routes, k).withColumn("route", F.lit("single"))
    multi = cosine_scores(index, qvec, routes, k).withColumn("route", F.lit("multi"))
    return rank_hits(single.unionByName(multi), queries, titles, k), routes


def search_report(queries: DataFrame, hits: DataFrame, routes: DataFrame) -> DataFrame:
    """One text report per query: numbered titles, or a no-match notice."""
    lines = hits.groupBy("query_id").agg(
        F.array_join(
            F.transform(
                F.array_sort(
                    F.collect_list(
                        F.struct(
                            "rank",
                            F.coalesce(F.col("title"), F.col("movie_id").cast("string")).alias("label"),
                        )
                    )
                ),
                lambda h: F.concat(h["rank"].cast("string"), F.lit(": "), h["label"]),
            ),
            "\n",
        ).alias("listing")
    )
    return (
        queries.select("query_id", "query")
        .join(routes.select("query_id", "route"), "query_id", "left")
        .join(lines, "query_id", "left")
        .select(
            "query_id",
            "query",
            F.coalesce(F.col("route"), F.lit("unmatched")).alias("route"),
            F.when(F.col("listing").isNotNull(), F.col("listing"))
            .otherwise(F.concat(F.lit(NO_MATCH_PREFIX), F.col("query")))
            .alias("report"),
        )
    )
