"""The classifier's preparation steps agree with Spark MLlib's feature transformers."""

from __future__ import annotations

from pyspark.ml.feature import RegexTokenizer, StopWordsRemover, StringIndexer
from pyspark.sql import functions as F

from compare import data_dir
from textgraph.functions import ENGLISH_STOP_WORDS
from textgraph.operators import classify as C
from textgraph.sources import tables


def test_stop_list_is_sparks_default(spark):
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_tokens_and_terms_match_mllib(spark):
    messages = tables.sms_messages(spark, data_dir("sf0.01")).where(F.col("message").isNotNull())
    tokenizer = RegexTokenizer(inputCol="message", outputCol="ml_tokens", pattern="[\\W+|\\d+]")
    remover = StopWordsRemover(inputCol="ml_tokens", outputCol="ml_terms")
    ml = remover.transform(tokenizer.transform(messages)).select("msg_id", "ml_tokens", "ml_terms")
    ours = C.message_token_lists(messages).join(C.scoring_terms(messages), "msg_id")
    mismatches = ours.join(ml, "msg_id").where(
        (F.col("tokens") != F.col("ml_tokens")) | (F.col("terms") != F.col("ml_terms"))
    )
    assert mismatches.count() == 0


def test_label_index_matches_string_indexer(spark):
    messages = C.usable_messages(tables.sms_messages(spark, data_dir("sf0.01")))
    model = StringIndexer(inputCol="category", outputCol="idx", stringOrderType="frequencyDesc").fit(
        messages
    )
    ml = {label: i for i, label in enumerate(model.labels)}
    ours = {r.label: r.label_idx for r in C.index_labels(messages).collect()}
    assert ours == ml
