"""Pieces shared by the DuckDB statements that state what the jobs return.

The statements read tables registered as views under their own names and restate
each job's definition in plain SQL, so tests can compare the Spark result with an
independent evaluation.
"""

from __future__ import annotations

from textgraph.functions.stopwords import ENGLISH_STOP_WORDS
from textgraph.functions.text import CLITIC_PATTERN, WORD_TOKEN_PATTERN


def sql_string(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


STOP_LIST = "[" + ", ".join(sql_string(w) for w in ENGLISH_STOP_WORDS) + "]"


def word_tokens_sql(text: str) -> str:
    """DuckDB expression for the word tokens of ``text``."""
    split = f"regexp_replace({text}, {sql_string(CLITIC_PATTERN)}, ' \\1', 'g')"
    return f"regexp_extract_all({split}, {sql_string(WORD_TOKEN_PATTERN)}, 0)"


def index_terms_sql(text: str) -> str:
    """DuckDB expression for the index terms of ``text`` (null gives an empty list)."""
    tokens = word_tokens_sql(f"coalesce({text}, '')")
    letters = f"list_filter({tokens}, lambda t: regexp_full_match(t, '\\p{{L}}+'))"
    lowered = f"list_transform({letters}, lambda t: lower(t))"
    return f"list_filter({lowered}, lambda t: NOT list_contains({STOP_LIST}, t))"


def message_terms_sql(text: str) -> str:
    """DuckDB expression for the classifier terms of ``text``."""
    tokens = f"regexp_extract_all(lower({text}), '[a-z_]+', 0)"
    return f"list_filter({tokens}, lambda t: NOT list_contains({STOP_LIST}, t))"


def unit_hash_sql(id_expr: str, seed: int = 1) -> str:
    """DuckDB form of ``u(seed, id)``."""
    return (
        f"(('0x' || substr(md5('{seed}:' || CAST({id_expr} AS VARCHAR)), 1, 8))::BIGINT"
        " / 4294967296.0)"
    )
