"""Search jobs over the plot corpus, metadata and query batch tables.

Each ``*_job`` takes a session and the folder holding the tables and returns a
DataFrame; jobs that publish results also write them under the shared output root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.operators import genres as G
from textgraph.operators import search as S
from textgraph.operators import suggest
from textgraph.operators.blocks import answer_from_blocks, block_index
from textgraph.operators.phrases import as_phrases, phrase_hits
from textgraph.operators.similar import similar_documents
from textgraph.sources import tables
from textgraph.sources.sinks import materialize, run_folder, write_table

INDEX_COLUMNS = ["movie_id", "term", "tf", "df", "idf", "weight", "unit_weight"]
INDEX_BUCKETS = 32
#: Hits listed for a query.
MOST_HITS = 10


def _index(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.build_index(tables.plot_summaries(spark, data_dir))


def _term_counts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Term counts per document, analysed once, and the idf table they give."""
    summaries = tables.plot_summaries(spark, data_dir)
    tf = materialize(S.term_frequency(summaries))
    idf = S.inverse_document_frequency(S.document_frequency(tf), S.document_count(summaries))
    return tf, idf


def _query_side(spark: SparkSession, data_dir: str):
    """Queries, their vectors and routes, and the index rows of the corpus.

    Vectors and routes need the idf only. The index is a plan until a job uses it, so jobs
    about queries alone compute no document weights.
    """
    queries = tables.search_queries(spark, data_dir)
    tf, idf = _term_counts(spark, data_dir)
    qvec = materialize(S.query_vectors(queries, idf))
    return queries, S.normalize_vectors(S.tfidf_weights(tf, idf)), qvec, S.route_queries(queries, qvec)


def persist_index(
    index: DataFrame, n_docs: DataFrame, folder: str, buckets: int = INDEX_BUCKETS
) -> DataFrame:
    """Write the index partitioned by a hash bucket of the term, and N and term stats beside it.

    Bucketing by term keeps every posting of a term in one folder, so term lookups can
    prune to the buckets they need. The rebalancing shuffle lets adaptive execution split
    large buckets over several tasks, also one that a single common term fills, and files are
    sorted by term so that Parquet statistics narrow a lookup to few row groups.
    """
    bucketed = index.withColumn("term_bucket", S.term_bucket("term", buckets))
    laid_out = bucketed.hint("rebalance", F.col("term_bucket")).sortWithinPartitions(
        "term_bucket", "term"
    )
    written = write_table(laid_out, f"{folder}/index", ["term_bucket"])
    write_table(n_docs, f"{folder}/corpus_stats")
    write_table(S.term_statistics(written), f"{folder}/term_stats")
    return written.select(*INDEX_COLUMNS)


def read_bucketed_index(spark: SparkSession, folder: str) -> DataFrame:
    """A persisted index with its ``term_bucket`` partition column, for pruned lookups."""
    return spark.read.parquet(f"{folder}/index")


def read_term_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The ``(term, df, idf)`` table written beside a persisted index."""
    return spark.read.parquet(f"{folder}/term_stats")


def index_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.summary_terms(tables.plot_summaries(spark, data_dir))


def corpus_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.corpus_size(tables.plot_summaries(spark, data_dir))


def term_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.term_frequency(tables.plot_summaries(spark, data_dir))


def document_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.document_frequency(S.term_frequency(tables.plot_summaries(spark, data_dir)))


def inverse_document_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    summaries = tables.plot_summaries(spark, data_dir)
    return S.inverse_document_frequency(
        S.document_frequency(S.term_frequency(summaries)), S.document_count(summaries)
    )


def tfidf_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.tfidf_weights(*_term_counts(spark, data_dir)).select("movie_id", "term", "weight")


def normalize_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _index(spark, data_dir).select("movie_id", "term", "unit_weight")


def build_search_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index, persist it with N, and return the persisted rows."""
    summaries = tables.plot_summaries(spark, data_dir)
    folder = run_folder(spark, "search_index")
    return persist_index(S.build_index(summaries), S.corpus_size(summaries), folder)


def document_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.document_vectors(_index(spark, data_dir))


def search_plot_phrases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mention of a listed name in the plots, word for word."""
    names = as_phrases(tables.entity_gazetteer(spark, data_dir))
    return phrase_hits(tables.plot_summaries(spark, data_dir), names)


def similar_plots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_documents(_index(spark, data_dir))


def document_keywords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.document_keywords(_index(spark, data_dir))


def approx_vocabulary_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.vocabulary_size_by_band(S.summary_terms(tables.plot_summaries(spark, data_dir)))


def approx_top_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    summaries = tables.plot_summaries(spark, data_dir)
    return S.widest_terms(S.document_frequency(S.term_frequency(summaries)))


def load_plot_corpus_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each distinct corpus line and quarantine the ones that are not usable."""
    summaries = tables.plot_summaries(spark, data_dir)
    pairs = summaries.groupBy("movie_id", "summary").agg(F.count("*").alias("n_copies"))
    texts = pairs.where(F.col("summary").isNotNull()).groupBy("movie_id").agg(
        F.count("*").alias("n_texts")
    )
    status = (
        F.when(F.col("summary").isNull(), "no_text")
        .when(F.col("summary").rlike(r"^\s*$"), "empty")
        .when(F.col("n_texts") > 1, "conflict")
        .otherwise("ok")
    )
    classified = pairs.join(texts, "movie_id", "left").select(
        "movie_id", "summary", "n_copies", status.alias("status")
    )
    folder = run_folder(spark, "plot_corpus")
    written = write_table(classified, f"{folder}/classified")
    write_table(written.where(F.col("status") != "ok"), f"{folder}/quarantine")
    return written


def load_title_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.title_lookup(tables.movie_metadata(spark, data_dir))


def load_query_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.query_terms(tables.search_queries(spark, data_dir))


def query_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, qvec, _ = _query_side(spark, data_dir)
    return qvec.select("query_id", "term", "qtf", "weight", "unit_weight")


def route_queries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, _, routes = _query_side(spark, data_dir)
    return routes


def single_term_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, index, qvec, routes = _query_side(spark, data_dir)
    return S.single_term_scores(index, qvec, routes)


def cosine_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, index, qvec, routes = _query_side(spark, data_dir)
    return S.cosine_scores(index, qvec, routes)


def top_term_hits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, index, qvec, routes = _query_side(spark, data_dir)
    return S.top_term_hits(S.single_term_scores(index, qvec, routes, MOST_HITS))


def top_cosine_hits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, index, qvec, routes = _query_side(spark, data_dir)
    return S.top_cosine_hits(S.cosine_scores(index, qvec, routes, MOST_HITS))


def top_cosine_hits_padded_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, index, qvec, routes = _query_side(spark, data_dir)
    scores = S.padded_cosine_scores(S.cosine_scores(index, qvec, routes, MOST_HITS), index, routes)
    return S.top_cosine_hits(scores)


def attach_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    queries, index, qvec, routes = _query_side(spark, data_dir)
    hits = S.top_term_hits(S.single_term_scores(index, qvec, routes, MOST_HITS)).unionByName(
        S.top_cosine_hits(S.cosine_scores(index, qvec, routes, MOST_HITS))
    )
    titles = S.title_lookup(tables.movie_metadata(spark, data_dir))
    return S.attach_titles(hits, titles, queries)


def unmatched_queries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    queries, _, qvec, _ = _query_side(spark, data_dir)
    return S.unmatched_queries(queries, qvec)


def query_term_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which terms of each query the corpus knows, to explain the query's route."""
    summaries = tables.plot_summaries(spark, data_dir)
    df_table = S.document_frequency(S.term_frequency(summaries))
    return S.query_term_coverage(tables.search_queries(spark, data_dir), df_table)


def _answered(spark: SparkSession, data_dir: str, job: str):
    summaries = tables.plot_summaries(spark, data_dir)
    queries = tables.search_queries(spark, data_dir)
    titles = S.title_lookup(tables.movie_metadata(spark, data_dir))
    folder = run_folder(spark, job)
    index = persist_index(S.build_index(summaries), S.corpus_size(summaries), folder)
    stats = read_term_stats(spark, folder)
    hits, routes = S.answer_queries(index, queries, titles, term_stats=stats)
    return folder, queries, hits, routes


def search_movie_plots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the corpus, persist the index, answer the batch and write the hits."""
    folder, _, hits, _ = _answered(spark, data_dir, "search")
    return write_table(hits, f"{folder}/hits")


def search_block_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the index in blocks with their highest weights, and unpack only those that can matter.

    Rows are sorted by term, so that Parquet statistics narrow a lookup to few row groups.
    """
    summaries = tables.plot_summaries(spark, data_dir)
    folder = run_folder(spark, "block_index")
    index = materialize(S.build_index(summaries))
    laid_out = block_index(index).repartitionByRange("term", "block").sortWithinPartitions("term", "block")
    blocks = write_table(laid_out, f"{folder}/blocks")
    stats = write_table(S.term_statistics(index), f"{folder}/term_stats")
    titles = S.title_lookup(tables.movie_metadata(spark, data_dir))
    return answer_from_blocks(blocks, tables.search_queries(spark, data_dir), titles, stats)


def search_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the batch and write one formatted report per query."""
    folder, queries, hits, routes = _answered(spark, data_dir, "search_report")
    return write_table(S.search_report(queries, hits, routes), f"{folder}/report")


def suggest_query_corrections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest known term for each query term that no plot holds."""
    df_table = materialize(
        S.document_frequency(S.term_frequency(tables.plot_summaries(spark, data_dir)))
    )
    return suggest.suggest_corrections(tables.search_queries(spark, data_dir), df_table)


def search_snippets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the batch and show the best matching sentence of every hit."""
    folder, queries, hits, _ = _answered(spark, data_dir, "search_snippets")
    return suggest.hit_snippets(
        write_table(hits, f"{folder}/hits"),
        queries,
        tables.plot_summaries(spark, data_dir),
        tables.tag_lexicon(spark, data_dir),
    )


def predict_movie_genres_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a genre model of the labelled plots and apply it to those without a genre."""
    tf = materialize(S.term_frequency(tables.plot_summaries(spark, data_dir)))
    genres = G.movie_genres(tables.movie_metadata(spark, data_dir))
    counts, priors = G.fit_genres(tf, genres)
    folder = run_folder(spark, "genre_model")
    counts, priors = write_table(counts, f"{folder}/counts"), write_table(priors, f"{folder}/priors")
    return G.predict_genres(tf.join(genres, "movie_id", "left_anti"), counts, priors)
