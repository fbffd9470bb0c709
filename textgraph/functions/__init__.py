"""Column-level building blocks: analysers, the stop list and id hashing."""

from textgraph.functions.hashing import unit_hash
from textgraph.functions.stopwords import ENGLISH_STOP_WORDS
from textgraph.functions.text import (
    index_terms,
    message_terms,
    message_tokens,
    split_clitics,
    without_stop_words,
    word_tokens,
)

__all__ = [
    "ENGLISH_STOP_WORDS",
    "index_terms",
    "message_terms",
    "message_tokens",
    "split_clitics",
    "unit_hash",
    "without_stop_words",
    "word_tokens",
]
