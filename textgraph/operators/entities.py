"""Named-entity extraction from books, as corpus-wide Spark jobs.

The pipeline never rebuilds a book as one string. Each line is cut at its sentence ends,
and only the lines are numbered: sentence numbers and token positions are running figures
over a book's lines, computed block by block, so a book holding a large share of all lines
is still spread over many tasks. Tokenising parts of a sentence gives the same tokens as
tokenising it whole, because no token spans white space.

Tagging is rule-based: a closed-class lexicon, corpus capitalisation statistics and
suffix rules. A proper noun (``NNP``) is a capitalised token that also occurs
capitalised somewhere other than a sentence start; runs of proper nouns in a sentence
are the entity chunks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textgraph.functions.text import word_tokens
from textgraph.operators.ordering import rank_in_order, running_sum
from textgraph.sources.sinks import spread, store

# Lines per block of the running sums over a book (line numbers divided by 2^16).
LINE_BLOCK_BITS = 16

# A word ends a sentence if it ends in . ! or ?, optionally followed by closing quotes
# or brackets.
SENTENCE_END_PATTERN = r"""[.!?]["')\]”’]*$"""


def _ordered_join(sort_fields: list[str], value: str, sep: str = " ") -> Column:
    """Join ``value`` of the group's rows in ``sort_fields`` order."""
    items = F.array_sort(F.collect_list(F.struct(*sort_fields, value)))
    return F.array_join(F.transform(items, lambda x: x[value]), sep)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(book_id, line_no)``; repeated reads of a line are copies.

    Because copies are identical rows, a plain ``distinct`` (a hash aggregate on the
    three columns) removes them.
    """
    return spread(lines.select("book_id", "line_no", "line"), "book_id", "line_no").distinct()


def book_sizes(lines: DataFrame) -> DataFrame:
    """Per book: distinct lines, blank lines, first and last number, repeats, longest line."""
    per_line = lines.groupBy("book_id", "line_no").agg(
        F.first("line").alias("line"), F.count("*").alias("_copies")
    )
    return per_line.groupBy("book_id").agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.col("line").rlike(r"^\s*$")).alias("n_blank"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        F.sum(F.col("_copies") - 1).alias("n_repeated"),
        F.max(F.length("line")).cast("int").alias("max_line_chars"),
    )


def _line_words(line: Column) -> Column:
    return F.array_remove(F.split(line, " "), "")


def split_words(lines: DataFrame) -> DataFrame:
    """``(book_id, line_no, pos, word)``: space-split words, empty pieces dropped.

    Other columns of ``lines`` except the text are carried along.
    """
    keep = [c for c in lines.columns if c != "line"]
    return lines.select(*keep, F.posexplode(_line_words(F.col("line"))).alias("pos", "word"))


def blocked_lines(lines: DataFrame) -> DataFrame:
    """De-duplicated lines with ``_line_block``: consecutive ranges of a book's line
    numbers, about ``2^LINE_BLOCK_BITS`` lines each, whatever the spacing of the numbers.

    The width of a book's blocks comes from its number span and row count (one small row
    per book, taken from the raw rows so that the lines are shuffled only once; repeated
    copies merely widen the estimate), so sparse numbering such as byte offsets still
    gives full blocks and a short per-book block table.
    """
    span = lines.groupBy("book_id").agg(
        F.min("line_no").alias("_lo"), F.max("line_no").alias("_hi"), F.count("*").alias("_n")
    )
    blocks = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(float(1 << LINE_BLOCK_BITS))))
    width = F.greatest(F.lit(1), F.ceil((F.col("_hi") - F.col("_lo") + 1) / blocks)).cast("long")
    distinct = distinct_lines(lines)
    return distinct.join(span, "book_id").select(
        *distinct.columns,
        ((F.col("line_no") - F.col("_lo")) / width).cast("long").alias("_line_block"),
    )


def reassemble_text(lines: DataFrame) -> DataFrame:
    """Each book's words in order, joined by single spaces: ``(book_id, n_words, text)``.

    Repeated lines count once. Lines are joined inside blocks of line numbers first and
    the block texts are then joined per book, so no single aggregation buffers all lines
    of a book.
    """
    words = _line_words(F.col("line"))
    per_line = blocked_lines(lines).select(
        "book_id",
        "line_no",
        F.col("_line_block").alias("block"),
        F.array_join(words, " ").alias("text"),
        F.size(words).alias("n"),
    ).where(F.col("n") > 0)
    blocks = per_line.groupBy("book_id", "block").agg(
        _ordered_join(["line_no"], "text").alias("text"), F.sum("n").alias("n")
    )
    return blocks.groupBy("book_id").agg(
        F.sum("n").alias("n_words"), _ordered_join(["block"], "text").alias("text")
    )


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _cut_after(words: Column, ends: Callable[[Column], Column]) -> Column:
    """Cut an array of words after each word that ``ends`` accepts.

    The last part holds the words after the last cut and may be empty.
    """

    def parts(ws: Column) -> Column:
        ending = F.array_compact(F.transform(ws, lambda w, i: F.when(ends(w), i + 1)))
        cuts = F.concat(F.array(F.lit(0)), ending, F.array(F.size(ws)))
        return _with(
            cuts,
            lambda c: F.transform(
                F.slice(c, F.lit(2), F.size(c) - 1),
                lambda end, i: F.slice(ws, c[i] + 1, end - c[i]),
            ),
        )

    return _with(words, parts)


def abbreviations(lexicon: DataFrame) -> Column:
    """The lexicon's lower-cased abbreviations, a closed list of the language, as a scalar."""
    return lexicon.where(F.col("abbreviation")).agg(F.collect_set(F.lower("word"))).scalar()


def cut_sentences(text: Column, shortened: Column) -> Column:
    """The words of a text in one array per sentence; the last one is unfinished or empty.

    A word ends a sentence when it matches ``SENTENCE_END_PATTERN`` unless it is one of the
    ``shortened`` words followed by a period (``Mr.``).
    """

    def ends(word: Column) -> Column:
        stem = F.lower(word.substr(F.lit(1), F.length(word) - 1))
        return word.rlike(SENTENCE_END_PATTERN) & ~(
            word.endswith(".") & F.array_contains(shortened, stem)
        )

    return _cut_after(_line_words(text), ends)


def sentence_parts(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(book_id, line_no, _line_block, parts)``: each line's words, cut at sentence ends.

    The last part of a line is the start of a sentence that a later line continues; it may be
    empty. Lines without words have no row.
    """
    written = blocked_lines(lines.where(F.col("line").rlike("[^ ]")))
    return written.withColumn("_shortened", abbreviations(lexicon)).select(
        "book_id",
        "line_no",
        "_line_block",
        cut_sentences(F.col("line"), F.col("_shortened")).alias("parts"),
    )


def number_parts(parts: DataFrame) -> DataFrame:
    """Add each line's place in its book: ``sent_no`` and ``carried``.

    ``sent_no`` counts the sentences that ended before the line, and ``carried`` the items
    (words or tokens) that the sentence open at its start already has. Both are running
    figures over lines, not words: they run inside each block of lines first, and a table
    with one row per block carries them on. The analysed lines are stored once.
    """
    staged = store(
        parts.select(
            "*",
            (F.size("parts") - 1).cast("long").alias("_ends"),
            F.size(F.flatten("parts")).cast("long").alias("_items"),
            F.size(F.element_at("parts", -1)).alias("_open"),
        ),
        "sentence_parts",
    )
    block = Window.partitionBy("book_id", "_line_block").orderBy("line_no")
    before = block.rowsBetween(Window.unboundedPreceding, -1)
    # Where the sentence that a line leaves open began, in items since the block's start.
    opened = F.when(F.col("_ends") > 0, F.col("_seen") - F.col("_open"))
    local = staged.withColumn(
        "_seen", F.sum("_items").over(block.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("_opened", opened)

    totals = local.groupBy("book_id", "_line_block").agg(
        F.sum("_ends").alias("_ends"), F.sum("_items").alias("_items"), F.max("_opened").alias("_opened")
    )
    earlier = Window.partitionBy("book_id").orderBy("_line_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        totals.withColumn("_items_before", F.coalesce(F.sum("_items").over(earlier), F.lit(0)))
        .withColumn("_ends_before", F.coalesce(F.sum("_ends").over(earlier), F.lit(0)))
        .withColumn("_opened", F.col("_opened") + F.col("_items_before"))
        .select(
            "book_id",
            "_line_block",
            "_items_before",
            "_ends_before",
            F.coalesce(F.max("_opened").over(earlier), F.lit(0)).alias("_opened_before"),
        )
    )
    began = F.coalesce(F.col("_last_opened") + F.col("_items_before"), F.col("_opened_before"))
    return (
        local.withColumn("_last_opened", F.max("_opened").over(before))
        .withColumn("_ended", F.coalesce(F.sum("_ends").over(before), F.lit(0)))
        .join(offsets, ["book_id", "_line_block"])
        .select(
            "book_id",
            "line_no",
            "_line_block",
            "parts",
            (F.col("_ended") + F.col("_ends_before")).alias("sent_no"),
            (F.col("_seen") - F.col("_items") + F.col("_items_before") - began).alias("carried"),
        )
    )


def split_sentences(parts: DataFrame) -> DataFrame:
    """``(book_id, sent_no, sentence)`` from the sentence parts of all lines."""
    pieces = number_parts(parts).select(
        "book_id", "line_no", "sent_no", F.posexplode("parts").alias("_i", "words")
    )
    return (
        pieces.where(F.size("words") > 0)
        .select(
            "book_id",
            (F.col("sent_no") + F.col("_i")).alias("sent_no"),
            "line_no",
            F.array_join("words", " ").alias("piece"),
        )
        .groupBy("book_id", "sent_no")
        .agg(_ordered_join(["line_no"], "piece").alias("sentence"))
    )


def tokenize_words(parts: DataFrame) -> DataFrame:
    """``(book_id, sent_no, pos, token, _line_block)``: tokens numbered within their sentence."""
    tokens = F.transform("parts", lambda words: word_tokens(F.array_join(words, " ")))
    per_part = number_parts(parts.withColumn("parts", tokens)).select(
        "book_id", "_line_block", "sent_no", "carried", F.posexplode("parts").alias("_part", "tokens")
    )
    carried = F.when(F.col("_part") == 0, F.col("carried")).otherwise(F.lit(0))
    return per_part.select(
        "book_id",
        "_line_block",
        (F.col("sent_no") + F.col("_part")).alias("sent_no"),
        carried.alias("_carried"),
        F.posexplode("tokens").alias("_i", "token"),
    ).select(
        "book_id",
        "sent_no",
        (F.col("_carried") + F.col("_i")).cast("int").alias("pos"),
        "token",
        "_line_block",
    )


def tag_tokens(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add a part-of-speech ``tag`` to every token; the first matching rule wins.

    No letter or digit: ``.``; only digits: ``CD``; lexicon word (lower-cased): its tag;
    capitalised and seen capitalised at a position after a sentence's first token
    anywhere in the corpus: ``NNP``; suffix ``ing``/``ed``/``ly``: ``VBG``/``VBD``/``RB``;
    otherwise ``NN``.
    """
    lex = lexicon.groupBy(F.lower("word").alias("_lw")).agg(F.min("tag").alias("_lt"))
    capitalised = F.col("token").rlike(r"^\p{Lu}")
    seen_inside = (
        tokens.where((F.col("pos") > 0) & capitalised)
        .select("token")
        .distinct()
        .withColumn("_inside", F.lit(True))
    )
    with_lex = tokens.join(lex, F.lower("token") == F.col("_lw"), "left")
    # Only capitalised tokens outside the lexicon can become proper nouns, so only they
    # meet the capitalisation table; frequent tokens such as punctuation never enter
    # that shuffle join.
    candidate = capitalised & F.col("_lt").isNull()
    joined = with_lex.where(candidate).join(seen_inside, "token", "left").unionByName(
        with_lex.where(~candidate).withColumn("_inside", F.lit(None).cast("boolean"))
    )
    tag = (
        F.when(~F.col("token").rlike(r"[\p{L}\p{N}]"), ".")
        .when(F.col("token").rlike(r"^\p{N}+$"), "CD")
        .when(F.col("_lt").isNotNull(), F.col("_lt"))
        .when(capitalised & F.col("_inside").isNotNull(), "NNP")
        .when(F.col("token").endswith("ing"), "VBG")
        .when(F.col("token").endswith("ed"), "VBD")
        .when(F.col("token").endswith("ly"), "RB")
        .otherwise("NN")
    )
    return joined.withColumn("tag", tag).drop("_lw", "_lt", "_inside")


def chunk_entities(tagged: DataFrame) -> DataFrame:
    """Maximal runs of ``NNP`` tokens within a sentence, numbered per book.

    A proper noun starts a chunk unless the token right before it in the same sentence
    is a proper noun too; that check is a join on the unique ``(book_id, sent_no, pos)``.
    Chunk numbers are a running count of starts over the book. The proper nouns, a small
    share of all tokens, are stored first because three branches read them.
    """
    nnp = store(
        tagged.where(F.col("tag") == "NNP").select(
            "book_id", "sent_no", "pos", "token", "_line_block"
        ),
        "proper_nouns",
    )
    followers = nnp.select(
        "book_id", "sent_no", (F.col("pos") + 1).alias("pos"), F.lit(True).alias("_after")
    )
    marked = nnp.join(followers, ["book_id", "sent_no", "pos"], "left").withColumn(
        "_start", F.col("_after").isNull()
    )
    numbered = running_sum(
        marked,
        ["book_id"],
        F.col("_line_block"),
        [F.col("sent_no"), F.col("pos")],
        {"_chunks": F.col("_start").cast("long")},
        inclusive=True,
        freeze_input=False,
    )
    return numbered.select(
        "book_id",
        "sent_no",
        "pos",
        "token",
        (F.col("_chunks") - 1).alias("chunk_no"),
        F.when(F.col("_start"), "B").otherwise("I").alias("bio"),
        F.lit("NE").alias("entity_type"),
    )


def extract_entities(chunks: DataFrame) -> DataFrame:
    """One mention per chunk: ``(book_id, chunk_no, sent_no, entity)``."""
    return chunks.groupBy("book_id", "chunk_no").agg(
        F.min("sent_no").alias("sent_no"), _ordered_join(["pos"], "token").alias("entity")
    )


def book_mentions(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """All entity mentions of all books, from raw lines and the lexicon."""
    tokens = tokenize_words(sentence_parts(lines, lexicon))
    return extract_entities(chunk_entities(tag_tokens(tokens, lexicon)))


def rank_entities(mentions: DataFrame) -> DataFrame:
    """``(rank, entity, n)``: mentions per exact entity string, ranked by n then entity."""
    counts = mentions.groupBy("entity").agg(F.count("*").alias("n"))
    ranked = rank_in_order(counts, [F.col("n").desc(), F.col("entity")])
    return ranked.select("rank", "entity", "n")


def rank_entities_per_book(mentions: DataFrame) -> DataFrame:
    """``(book_id, entity, n, rank)`` with ranks restarting in every book."""
    counts = mentions.groupBy("book_id", "entity").agg(F.count("*").alias("n"))
    ranked = rank_in_order(counts, [F.col("n").desc(), F.col("entity")], partition_by=["book_id"])
    return ranked.select("book_id", "entity", "n", "rank")


def name_types(gazetteer: DataFrame) -> DataFrame:
    """``(name, entity_type)``: the type most entries give a name; ties go to the smallest."""
    votes = (
        gazetteer.where(F.col("name").isNotNull() & F.col("entity_type").isNotNull())
        .groupBy("name", "entity_type")
        .agg(F.count("*").alias("n"))
    )
    best = F.min(F.struct((-F.col("n")).alias("n"), "entity_type"))
    return votes.groupBy("name").agg(best["entity_type"].alias("entity_type"))


def rank_entities_by_type(mentions: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """``(entity_type, rank, entity, n)`` with ranks restarting in every type.

    An entity is looked up whole; one that no list types is ``NE``.
    """
    counts = mentions.groupBy("entity").agg(F.count("*").alias("n"))
    types = name_types(gazetteer).withColumnRenamed("name", "entity")
    typed = counts.join(types, "entity", "left").na.fill("NE", ["entity_type"])
    ranked = rank_in_order(
        typed, [F.col("n").desc(), F.col("entity")], partition_by=["entity_type"]
    )
    return ranked.select("entity_type", "rank", "entity", "n")


def entity_pairs(mentions: DataFrame) -> DataFrame:
    """``(book_id, entity_a, entity_b, n)``: sentences of a book that name both entities.

    Pairs form inside single sentences only, and a sentence counts once for a pair.
    """
    named = store(mentions.select("book_id", "sent_no", "entity").distinct(), "named_in_sentence")
    first = named.withColumnRenamed("entity", "entity_a")
    second = named.withColumnRenamed("entity", "entity_b")
    return (
        first.join(second, ["book_id", "sent_no"])
        .where(F.col("entity_a") < F.col("entity_b"))
        .groupBy("book_id", "entity_a", "entity_b")
        .agg(F.count("*").alias("n"))
    )


def merge_names(mentions: DataFrame) -> DataFrame:
    """``(book_id, name, n, short_forms)``: each book's names with short mentions added to them.

    An entity is part of another if its words stand there next to each other. One that is part of a
    single full name of its book (``Elton`` of ``Mr. Elton``) is a short form and counts for it. One
    that is part of several stays apart, since it may mean either. Full names are those that are
    part of no other; ``n`` counts their own mentions and those of their short forms.

    Entities meet by equality with the runs of words that a longer name holds, and only runs as
    long as some entity of the book are formed.
    """
    counts = store(mentions.groupBy("book_id", "entity").agg(F.count("*").alias("n")), "book_names")
    named = counts.withColumn("words", F.split("entity", " ")).withColumn("size", F.size("words"))
    sizes = named.groupBy("book_id").agg(F.collect_set("size").alias("sizes"))
    shorter = named.join(sizes, "book_id").select(
        "book_id", "entity", "words", F.explode(F.filter("sizes", lambda s: s < F.col("size"))).alias("size")
    )
    places = F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)
    runs = F.array_distinct(
        F.transform(places, lambda at: F.array_join(F.slice("words", at, F.col("size")), " "))
    )
    parts = store(
        shorter.select("book_id", F.col("entity").alias("name"), F.explode(runs).alias("entity")).join(
            counts.select("book_id", "entity"), ["book_id", "entity"], "left_semi"
        ),
        "name_parts",
    )
    contained = parts.select("book_id", "entity").distinct()
    full = parts.join(contained.withColumnRenamed("entity", "name"), ["book_id", "name"], "left_anti")
    short = (
        full.groupBy("book_id", "entity")
        .agg(F.count("*").alias("names"), F.min("name").alias("name"))
        .where("names = 1")
        .select("book_id", "entity", F.col("name").alias("full_name"))
    )
    owned = counts.join(short, ["book_id", "entity"], "left")
    return owned.groupBy("book_id", F.coalesce("full_name", "entity").alias("name")).agg(
        F.sum("n").alias("n"),
        F.array_sort(F.collect_list(F.when(F.col("full_name").isNotNull(), F.col("entity")))).alias("short_forms"),
    )


def frequent_entities(
    mentions: DataFrame, threshold: float = 0.00075, tracked: int = 32_768
) -> DataFrame:
    """Entities with about ``threshold`` of all mentions or more, in bounded memory.

    A frequent-items sketch follows at most ``tracked`` entities per task. An estimate is never
    below the true count, and above it by at most 3.5 / ``tracked`` of all mentions: about
    0.0001 as set, so the cut keeps every entity with 0.001 and none with under 0.0005.
    """
    most = int(1 / threshold) + 1
    sketch = mentions.agg(
        F.expr(f"approx_top_k(entity, {most}, {tracked})").alias("top"), F.count("*").alias("total")
    )
    found = sketch.select(F.explode("top").alias("top"), "total")
    return found.where(F.col("top.count") >= F.col("total") * F.lit(threshold)).select(
        F.col("top.item").alias("entity"), F.col("top.count").alias("est_n")
    )
