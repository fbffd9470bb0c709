"""The training-data operators applied to whole tables.

Each function takes a session and the folder holding the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.llm import (
    bpe,
    licenses,
    near_vectors,
    neighbours,
    packing,
    pii,
    quality,
    secrets,
    simhash,
    toxicity,
    url_rules,
    whitening,
)
from textgraph.llm.training import held_out


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def word_tokenizer_file() -> str:
    """The word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document: ``(doc_id, held_out, score, predicted)``."""
    docs = table(spark, data_dir, "documents")
    model = quality.train_quality(docs, table(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        quality.quality_score(model, F.col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= quality.KEEP_FROM).cast("int"))


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document: ``(doc_id, held_out, score, predicted)``."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.train_toxicity(docs, table(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        toxicity.toxicity_score(model, F.col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC_FROM).cast("int"))


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    encoder = bpe.load_encoder(spark, word_tokenizer_file())
    return bpe.round_trip_digests(encoder, table(spark, data_dir, "documents"))


def group_near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of every document: ``(doc_id, fingerprint, component_id)``."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    hexadecimal = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return found.select("doc_id", hexadecimal.alias("fingerprint"), "component_id")


def group_near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every vector: ``(vec_id, n_links, component_id, kept)``."""
    return near_vectors.near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def search_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one: ``(query_id, rank, vec_id, score)``."""
    vectors = table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0)


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page: ``(page_id, host, path, rule, verdict)``."""
    return url_rules.judge_urls(table(spark, data_dir, "pages"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and places of the personal data in every document."""
    docs = table(spark, data_dir, "documents")
    return pii.personal_data(pii.train_tagger(docs), docs)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training batches of all documents, by length in tokens."""
    encoder = bpe.load_encoder(spark, word_tokenizer_file())
    docs = table(spark, data_dir, "documents")
    return packing.pack(docs, bpe.token_count(encoder, F.col("text")))


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence passages of every document: ``(doc_id, licenses, passages)``."""
    return licenses.scan_licenses(table(spark, data_dir, "documents"))


def whiten_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first whitened components of every vector, one row each."""
    return whitening.whiten(table(spark, data_dir, "embeddings"))


def find_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and places of the secrets in every document."""
    return secrets.find_secrets(table(spark, data_dir, "documents"), F.col("source"))
