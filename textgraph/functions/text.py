"""Column expressions that analyse text.

Everything here returns a ``Column`` built from Spark built-ins, so analysis runs
inside the JVM next to the scan; no Python worker is involved.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from textgraph.functions.stopwords import ENGLISH_STOP_WORDS

# English clitics split off a preceding word before tokenising: n't 's 're 've 'll 'd 'm.
CLITIC_PATTERN = r"(?i)(n't|'(?:s|re|ve|ll|d|m))\b"

# One word token: an apostrophe clitic at a word end; a run of letters or digits with
# single inner apostrophes or hyphens; or one character that is neither a letter,
# a digit nor white space.
WORD_TOKEN_PATTERN = (
    r"(?i)'(?:s|re|ve|ll|d|m)\b|[\p{L}\p{N}]+(?:['-][\p{L}\p{N}]+)*|[^\p{L}\p{N}\s]"
)

# Tokens made of letters only, in any script.
ALL_LETTERS_PATTERN = r"^\p{L}+$"

# Message tokens of the classifier: runs of a-z and underscore in the lower-cased text.
MESSAGE_TOKEN_PATTERN = r"[a-z_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_clitics(text: Column | str) -> Column:
    """Put a space before every clitic that ends a word (``didn't`` -> ``did n't``)."""
    return F.regexp_replace(_col(text), CLITIC_PATTERN, " $1")


def word_tokens(text: Column | str) -> Column:
    """Treebank-style tokens of a text, case kept: words, clitics and punctuation."""
    return F.regexp_extract_all(split_clitics(text), F.lit(WORD_TOKEN_PATTERN), F.lit(0))


def without_stop_words(tokens: Column | str, stop_words: Iterable[str] = ENGLISH_STOP_WORDS) -> Column:
    """Drop stop words from an array of tokens, ignoring case; order and repeats kept."""
    words = sorted({w.lower() for w in stop_words})
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(words))


def index_terms(text: Column | str, stop_words: Iterable[str] = ENGLISH_STOP_WORDS) -> Column:
    """Index terms of a text: all-letter word tokens, lower-cased, minus stop words.

    A null text gives an empty array. Hyphenated and digit-bearing tokens are dropped
    whole, so the result does not depend on the text's case.
    """
    tokens = word_tokens(F.coalesce(_col(text), F.lit("")))
    letters = F.filter(tokens, lambda t: t.rlike(ALL_LETTERS_PATTERN))
    return without_stop_words(F.transform(letters, F.lower), stop_words)


def message_tokens(text: Column | str) -> Column:
    """Runs of ``[a-z_]`` in the lower-cased text; digits and other letters split tokens."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(MESSAGE_TOKEN_PATTERN), F.lit(0))


def message_terms(text: Column | str, stop_words: Iterable[str] = ENGLISH_STOP_WORDS) -> Column:
    """Message tokens without stop words: the classifier's features."""
    return without_stop_words(message_tokens(text), stop_words)


def has_no_visible_char(text: Column | str) -> Column:
    """True when the text is empty or white space only."""
    return _col(text).rlike(r"^\s*$")
