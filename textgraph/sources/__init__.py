"""Table and raw-file readers."""

from textgraph.sources.files import (
    read_adjacency,
    read_labeled_csv,
    read_query_batch,
    read_text_lines,
    read_title_lookup,
    read_tsv_corpus,
)
from textgraph.sources.tables import SCHEMAS, read_table

__all__ = [
    "SCHEMAS",
    "read_adjacency",
    "read_labeled_csv",
    "read_query_batch",
    "read_table",
    "read_text_lines",
    "read_title_lookup",
    "read_tsv_corpus",
]
