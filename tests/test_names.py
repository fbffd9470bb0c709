"""Learned abbreviations, exact phrases and merged names on hand-worked rows.

The books and plots here are made up for the tests.
"""

from __future__ import annotations


from textgraph.operators.abbreviations import extended_lexicon, learn_abbreviations
from textgraph.operators.entities import merge_names, sentence_parts, split_sentences, tag_tokens
from textgraph.operators.phrases import as_phrases, phrase_hits

LEXICON = "word string, tag string, abbreviation boolean"


def _lines(spark, texts):
    return spark.createDataFrame([("book", n, t) for n, t in enumerate(texts)], "book_id string, line_no long, line string")


def test_unlisted_abbreviations_no_longer_end_sentences(spark):
    texts = [f"then Qz. Smith went home and the {w} came along there to see him there." for w in ("dog", "cat", "sun")] * 30
    lines = _lines(spark, texts)
    learned = learn_abbreviations(lines)
    assert [(r.word, r.n_period, r.n_plain) for r in learned.collect()] == [("qz", 90, 0)]
    lexicon = spark.createDataFrame([("the", "DT", False), ("mr", "NNP", True)], LEXICON)
    assert split_sentences(sentence_parts(lines, lexicon)).count() == 180
    longer = extended_lexicon(lexicon, learned)
    assert longer.count() == 3 and extended_lexicon(longer, learned).count() == 3
    sentences = [r.sentence for r in split_sentences(sentence_parts(lines, longer)).orderBy("sent_no").collect()]
    assert sentences == texts


def test_no_abbreviations_without_periods_or_with_periods_everywhere(spark):
    assert learn_abbreviations(_lines(spark, ["no sign here", "", "12 .", "..."])).count() == 0
    assert learn_abbreviations(_lines(spark, ["a. b. a. b."] * 50)).count() == 0
    assert learn_abbreviations(_lines(spark, ["x"]).limit(0)).count() == 0


def test_phrases_match_word_for_word(spark):
    names = spark.createDataFrame(
        [("Anna Berg",), ("anna  berg",), ("Berg",), ("the end",), (" ",), ("O'Neil's",), ("É",)], "name string"
    )
    texts = spark.createDataFrame(
        [
            (1, "ANNA BERG met Anna Berg, then Anna. Berg left."),
            (1, "ANNA BERG met Anna Berg, then Anna. Berg left."),
            (1, "Berg"),
            (2, "Annaberg and the  ending"),
            (3, "The\nEnd of O'Neil's e"),
            (4, None),
        ],
        "movie_id long, summary string",
    )
    got = {tuple(r) for r in phrase_hits(texts, as_phrases(names)).collect()}
    assert got == {("anna berg", 1, 2), ("berg", 1, 4), ("the end", 3, 1), ("o'neil 's", 3, 1)}
    assert phrase_hits(texts, as_phrases(names.limit(0))).count() == 0


def test_short_mentions_count_for_the_one_name_they_are_part_of(spark):
    named = {"Ann Lee Fox": 2, "Ann Lee": 1, "Lee": 3, "Fox": 4, "Tom Fox": 1, "Lee Fox": 5, "Ann Fox": 1, "Ox": 1, "Tom": 2}
    rows = [("a", i, name) for name, n in named.items() for i in range(n)] + [("b", 0, "Fox")]
    mentions = spark.createDataFrame(rows, "book_id string, chunk_no int, entity string")
    got = {(r.book_id, r.name): (r.n, r.short_forms) for r in merge_names(mentions).collect()}
    assert got == {
        ("a", "Ann Lee Fox"): (2 + 1 + 3 + 5, ["Ann Lee", "Lee", "Lee Fox"]),
        ("a", "Tom Fox"): (3, ["Tom"]),
        ("a", "Ann Fox"): (1, []),  # its words aren't next to each other in the longer name
        ("a", "Fox"): (4, []),  # either of three people
        ("a", "Ox"): (1, []),
        ("b", "Fox"): (1, []),
    }


def test_digits_of_any_script_are_numbers(spark):
    tokens = spark.createDataFrame([("b", 0, 1, t, 0) for t in ("٣٤", "12", "a1")], "book_id string, sent_no int, pos int, token string, _line_block int")
    lexicon = spark.createDataFrame([], LEXICON)
    assert {r.token: r.tag for r in tag_tokens(tokens, lexicon).collect()} == {"٣٤": "CD", "12": "CD", "a1": "NN"}
