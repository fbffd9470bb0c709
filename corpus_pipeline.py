"""From raw documents to training batches, in five stages.

Each stage is a function of the session, the documents that the stage before kept, and the
folder holding the tables. All but the last return the columns of ``documents``. ``run`` writes
every stage's result as Parquet in the shared folder and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.llm import bpe, packing, pii, quality, simhash, toxicity
from textgraph.llm.jobs import table, word_tokenizer_file
from textgraph.sources.sinks import run_folder, write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.train_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return docs.where(quality.quality_score(model, F.col("text")) >= quality.KEEP_FROM)


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity scorer rejects."""
    model = toxicity.train_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity_score(model, F.col("text")) < toxicity.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near duplicates."""
    groups = simhash.near_duplicates(docs)
    others = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count the characters again."""
    tagger = pii.train_tagger(table(spark, data_dir, "documents"))
    clean = docs.withColumn("text", pii.redacted(tagger, F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the texts into pieces and deal them to batches of similar length."""
    encoder = bpe.load_encoder(spark, word_tokenizer_file())
    return packing.pack(docs, bpe.token_count(encoder, F.col("text")))


STAGES = [
    ("quality", keep_good_documents),
    ("toxicity", drop_toxic_documents),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the batches."""
    docs, folder = table(spark, data_dir, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), f"{folder}/{name.replace(' ', '_')}")
    return docs
