"""Entity jobs over the ``book_lines`` and ``tag_lexicon`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textgraph.operators import entities as E
from textgraph.operators.abbreviations import learn_abbreviations
from textgraph.sources import tables
from textgraph.sources.sinks import run_folder, write_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.book_lines(spark, data_dir), tables.tag_lexicon(spark, data_dir)


def _tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, lexicon = _inputs(spark, data_dir)
    return E.tag_tokens(E.tokenize_words(E.sentence_parts(lines, lexicon)), lexicon)


def load_book_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the de-duplicated lines and report each book's size."""
    lines = tables.book_lines(spark, data_dir)
    folder = run_folder(spark, "book_lines")
    write_table(E.distinct_lines(lines), f"{folder}/lines")
    return E.book_sizes(lines)


def split_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.split_words(E.distinct_lines(tables.book_lines(spark, data_dir)))


def reassemble_book_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.reassemble_text(tables.book_lines(spark, data_dir))


def split_sentences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, lexicon = _inputs(spark, data_dir)
    return E.split_sentences(E.sentence_parts(lines, lexicon))


def tokenize_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, lexicon = _inputs(spark, data_dir)
    return E.tokenize_words(E.sentence_parts(lines, lexicon)).drop("_line_block")


def tag_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tagged(spark, data_dir).select("book_id", "sent_no", "pos", "token", "tag")


def chunk_entities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.chunk_entities(_tagged(spark, data_dir))


def extract_entities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.extract_entities(E.chunk_entities(_tagged(spark, data_dir)))


def count_named_entities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all entity strings of all books and write the ranked table."""
    lines, lexicon = _inputs(spark, data_dir)
    folder = run_folder(spark, "named_entities")
    ranked = E.rank_entities(E.book_mentions(lines, lexicon))
    return write_table(ranked, f"{folder}/ranked_entities")


def entity_counts_per_book_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, lexicon = _inputs(spark, data_dir)
    return E.rank_entities_per_book(E.book_mentions(lines, lexicon))


def approx_entity_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, lexicon = _inputs(spark, data_dir)
    return E.frequent_entities(E.book_mentions(lines, lexicon))


def count_entities_by_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the entities of all books within their type, as the name lists give it."""
    lines, lexicon = _inputs(spark, data_dir)
    gazetteer = tables.entity_gazetteer(spark, data_dir)
    return E.rank_entities_by_type(E.book_mentions(lines, lexicon), gazetteer)


def entity_cooccurrence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who is named together: entity pairs by the sentences of a book that hold both."""
    lines, lexicon = _inputs(spark, data_dir)
    return E.entity_pairs(E.book_mentions(lines, lexicon))


def merge_entity_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who and what each book is about, short mentions counted with the full name."""
    lines, lexicon = _inputs(spark, data_dir)
    return E.merge_names(E.book_mentions(lines, lexicon))


def learn_abbreviations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the books that carry a period without ending a sentence."""
    return learn_abbreviations(E.distinct_lines(tables.book_lines(spark, data_dir)))
