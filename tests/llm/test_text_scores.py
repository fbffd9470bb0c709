"""Quality, toxicity, personal data and licence scans on small texts made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from textgraph.llm import licenses, pii, quality, toxicity
from textgraph.llm.training import held_out, labelled_sample

DOCS = "doc_id long, text string, score string, found string"


def _prose(rng: random.Random, words: int = 60) -> str:
    parts = "the river slowly turned past old stone houses where people often met and talked".split()
    return " ".join(rng.choice(parts) for _ in range(words)) + "."


def _junk(rng: random.Random, words: int = 60) -> str:
    return " ".join(f"{rng.choice('abcdef') * 3}%%% ### $$$" for _ in range(words // 3))


@pytest.fixture(scope="module")
def odd_docs(spark):
    rng = random.Random(1)
    rows = [(1, None), (2, ""), (3, "  \n\t "), (4, _prose(rng, 100_000)), (5, _prose(rng)), (6, "x" * 200_000)]
    rows += [(7, rows[4][1])]
    return spark.createDataFrame([(i, t, "own", "own") for i, t in rows], DOCS)


def test_quality_separates_held_out_prose_from_junk(spark, odd_docs):
    rng = random.Random(2)
    model = quality.fit_quality([_prose(rng) for _ in range(80)], [_junk(rng) for _ in range(80)])
    assert (model.score([_prose(rng) for _ in range(20)]) > 0.7).all()
    assert (model.score([_junk(rng) for _ in range(20)]) < 0.3).all()
    rows = odd_docs.select("doc_id", quality.quality_score(model, F.col("text")).alias("s")).collect()
    scores = {r.doc_id: r.s for r in rows}
    assert len(scores) == 7 and all(0 <= s <= 1 for s in scores.values())
    assert scores[5] == scores[7] and scores[1] == scores[2]


def test_segments_hold_the_whole_text():
    text = "\n".join("é" * n for n in (0, 3, 700, 40, 1, 90))
    parts = quality.segments(text)
    assert b"".join(parts) == text.encode() and max(map(len, parts)) <= quality.SEGMENT_MOST


def test_models_without_both_classes_are_neutral(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.train_quality(odd_docs, labels).score(["a"]) == [0.5]
    assert toxicity.train_toxicity(odd_docs, labels).score("idiot") < 0.5
    assert odd_docs.limit(0).select(quality.quality_score(quality.QualityModel(), F.col("text"))).count() == 0


def test_samples_leave_out_held_out_rows(spark):
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    sample = labelled_sample(docs, labels, "toxic", 30)
    kept = {int(t) for texts in sample.values() for t in texts}
    out = {r.doc_id for r in docs.where(held_out(F.col("doc_id"))).collect()}
    assert len(sample[0]) == len(sample[1]) == 30 and out and not kept & out


def test_toxic_stems_are_learned_and_copies_are_not():
    rng = random.Random(3)
    clean = [_prose(rng) for _ in range(200)]
    toxic = [_prose(rng, 30) + f" {rng.choice(['grumpling', 'grumplers'])} " + _prose(rng, 30) for _ in range(60)]
    copied = ["unusual marmalade " + toxic[0]] * 30
    lexicon = toxicity.learn_lexicon(toxic + copied, clean)
    assert list(lexicon) == ["grumpl"]
    model = toxicity.fit_toxicity(toxic, clean)
    assert model.score("you grumpling") > 0.5 > model.score(_prose(rng))


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("what an IDIOT!", True),
        ("1d10t", True),
        ("\u0456d\u0456ot", True),  # Cyrillic letters in a Latin word
        ("put it in the trash can", False),
        ("trash", True),
        ("put it in the trash \n  can", False),
        ("trash can trash trash can", True),
        ("1d10t!!! 100!!", True),
        ("bidiot 2024 0.5", False),
        ("", False),
        (None, False),
    ],
)
def test_folding_and_exception_phrases(text, found):
    assert (toxicity.ToxicityModel({"idiot": 1.0, "trash": 1.0}).weight(text) > 0) is found


def test_long_runs_and_very_many_exceptions_take_linear_time():
    model = toxicity.ToxicityModel({"idiot": 1.0, "trash": 1.0})
    assert model.weight("!" * 1_000_000 + " 0" + "@$" * 500_000) == 0
    assert model.weight("trash can " * 100_000) == 0
    assert toxicity.fold("b4d!! !4ever 100!!! 2nd $$$").split() == ["bad", "i4ever".replace("4", "a"), "100", "2nd"]


# addresses and numbers below are made up for the test
def test_regular_spans_by_hand():
    text = "é me@x.org, +1 (499) 555-6503; 10.0.0.255 10.0.0.256; 4111 1111 1111 1111, 4111111111111112"
    spans = pii.pattern_spans(text)
    assert [(pii.KINDS[s.kind], text[s.start : s.end]) for s in spans] == [
        ("email", "me@x.org"),
        ("ip", "10.0.0.255"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (499) 555-6503"),
    ]
    assert pii.pattern_spans("a@b.c.@d.e") == [pii.Span(0, 0, 5), pii.Span(0, 5, 10)]
    assert pii.pattern_spans("a" * 300_000 + "1" * 300_000 + "+" * 1000) == []


def test_tagger_finds_disguised_spans_and_keeps_regular_ones(spark):
    rng = random.Random(4)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    texts = [
        f"{_prose(rng, 12)} {piece} {_prose(rng, 12)}"
        for _ in range(150)
        for piece in (f"joe.{number(2)}@mail{number(1)}.org", f"+1 ({number(3)}) {number(3)}-{number(4)}")
    ]
    docs = spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(texts)], DOCS)
    tagger = pii.train_tagger(docs)
    hidden = ["write to ann.17 [at] mail3 [dot] org today", "call (312) 555-0175 today", "see page 12 (or 13)", None]
    found = pii.find_spans(tagger, hidden)
    assert [len(spans) for _, spans in found] == [1, 1, 0, 0]
    said = ["Ask anna at example dot org today", "We had a look at polka dot dresses.", " at " * 30_000]
    found = [[t[s.start : s.end] for s in spans] for t, (_, spans) in zip(said, pii.find_spans(tagger, said))]
    assert found == [["anna at example dot org"], [], []]
    rows = pii.personal_data(tagger, docs).collect()
    assert len(rows) == len(texts) and all(r.n_email + r.n_phone == 1 for r in rows)
    assert all(r.spans for r in rows)
    assert pii.redact("to a@b.c now", [pii.Span(0, 3, 8)]) == "to [EMAIL] now"


def test_reconciling_unites_pieces_and_resolves_conflicts():
    text = "call 312 555 0175 44 now"
    pieces = [pii.Span(3, 5, 12), pii.Span(3, 9, 17), pii.Span(1, 9, 12)]
    assert pii.reconcile(text, [], pieces) == [pii.Span(3, 5, 17)]
    assert pii.reconcile(text, [pii.Span(0, 5, 8)], pieces) == [pii.Span(0, 5, 8)]


def test_the_choice_among_conflicts_covers_most():
    rng = random.Random(6)
    for _ in range(200):
        spans = [pii.Span(rng.randrange(4), a, a + rng.randint(1, 9)) for a in rng.choices(range(30), k=rng.randint(0, 8))]
        best = 0
        for mask in range(1 << len(spans)):
            some = sorted((s for i, s in enumerate(spans) if mask >> i & 1), key=lambda s: s.start)
            if all(a.end <= b.start for a, b in zip(some, some[1:])):
                best = max(best, sum(s.end - s.start for s in some))
        chosen = sorted(pii._most_covering(spans), key=lambda s: s.start)
        assert all(a.end <= b.start for a, b in zip(chosen, chosen[1:]))
        assert sum(s.end - s.start for s in chosen) == best


def test_a_text_of_very_many_spans_is_reconciled():
    # Numbers made up for the test: every second one is regular, the others are disguised.
    one = "+1 (312) 555-0175 or (312) 555-0175 "
    text = one * 60_000
    fixed = pii.pattern_spans(text)
    found = [pii.Span(3, i * len(one) + 21, (i + 1) * len(one) - 1) for i in range(60_000)]
    assert len(pii.reconcile(text, fixed, fixed + found)) == 120_000


def test_license_passages_against_all_pairs(spark, odd_docs):
    rng = random.Random(5)
    index = licenses.LicenseIndex()
    for name, body in index.templates:
        text = f"{_prose(rng)}\n{body.upper()}\n{_prose(rng)}"
        best = index.scan(text)
        assert [m.license for m in best] == [name] and best[0].dice > 0.95
        assert text[best[0].start : best[0].end].split()[0].strip('"') == body.upper().split()[0]
    assert index.scan("the license of the software and the warranty") == []
    rows = licenses.scan_licenses(odd_docs).collect()
    assert len(rows) == 7 and all(r.licenses == [] for r in rows)


def _best_coefficients(index, text):
    """The highest coefficient of any passage for every licence, by trying them all."""
    words, best = licenses._words(text), {}
    for start in range(len(words) - 1):
        seen: set = set()
        for pair in zip(words[start:], words[start + 1 :]):
            seen.add(pair)
            for (name, _), pairs in zip(index.templates, index.pairs):
                shared = 2 * len(seen & pairs) / (len(seen) + len(pairs))
                best[name] = max(best.get(name, 0), shared)
    return {name: dice for name, dice in best.items() if dice >= index.least}


def test_interrupted_licenses_are_found_as_by_trying_every_passage():
    rng = random.Random(12)
    body = "permission is granted to use copy and share this work free of charge if this notice stays in every copy"
    index = licenses.LicenseIndex([("short", "under the own license"), ("long", body + " and no warranty is given at all")])
    outcomes = set()
    for _ in range(250):
        words = index.templates[rng.randrange(2)][1].split()
        for _ in range(rng.randint(0, 2)):
            at = rng.randint(0, len(words))
            filling = rng.choice([["so"] * rng.randint(0, 40), _prose(rng, rng.randint(0, 20)).split()])
            words[at:at] = filling
        text = " ".join(words)
        want = _best_coefficients(index, text)
        found = {m.license: m.dice for m in index.scan(text)}
        # of several passages the one that shares the most pairs is reported, not the densest
        assert found.keys() == want.keys() and all(index.least - 1e-9 <= found[n] <= want[n] + 1e-9 for n in found), text
        outcomes.add(bool(found))
    assert outcomes == {True, False}


def test_license_places_after_letters_that_grow_in_lower_case():
    notice = "Released under the MIT License"
    text = f"İstanbul İzmir İznik. {notice}"
    assert [(m.license, text[m.start : m.end]) for m in licenses.LicenseIndex().scan(text)] == [("MIT", notice)]


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("Released under the MIT License. See the file under the docs folder.", ["MIT"]),
        (
            "Released under the MIT License. Licensed under the Apache License, Version 2.0.",
            ["MIT", "Apache-2.0"],
        ),
        ("Released under the MIT License. Released under the MIT License.", ["MIT", "MIT"]),
    ],
)
def test_short_notices_in_other_prose(text, names):
    assert [m.license for m in licenses.LicenseIndex().scan(text)] == names
