"""The five stages on a small made-up corpus with one planted case for each."""

from __future__ import annotations

import random

import corpus_pipeline

SYLLABLES = ["ba", "ce", "di", "fo", "gu", "ha", "le", "mi", "no", "pu", "ra"]
WORDS = [a + b for a in SYLLABLES for b in SYLLABLES]


def _prose(rng, n=60):
    return " ".join(rng.choices(WORDS, k=n))


def _corpus(spark, folder):
    rng = random.Random(1)
    good = [_prose(rng) for _ in range(160)]
    junk = [" ".join(rng.choices(["$$ click >> here", "%%% win ###", "buy!!! now@@"], k=40)) for _ in range(80)]
    toxic = [f"{_prose(rng, 30)} {rng.choice(['grumpling', 'grumplers'])} {_prose(rng, 30)}" for _ in range(60)]
    rows = [(i, text, quality, bad) for i, (text, quality, bad) in enumerate(
        [(t, 1, 0) for t in good] + [(t, 0, 0) for t in junk] + [(t, 1, 1) for t in toxic]
    )]
    labels = [(i, quality, bad) for i, _, quality, bad in rows]
    docs = [(i, text, "en", "own", len(text)) for i, text, _, _ in rows]
    base = _prose(rng, 300)
    docs += [(1000, base, "en", "a", 0), (1001, base + " end", "en", "b", 0)]
    docs += [(1002, f"{_prose(rng, 40)} write to ann.lee@mail.example.com {_prose(rng, 40)}", None, None, None)]
    docs += [(1003, None, None, None, None), (1004, "", "en", "c", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return good, junk, toxic


def test_every_stage_takes_effect(spark, tmp_path):
    folder = str(tmp_path)
    good, junk, toxic = _corpus(spark, folder)
    stages, docs, kept = dict(corpus_pipeline.STAGES), spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    for name in ("quality", "toxicity", "near duplicates", "personal data"):
        out = tmp_path / name.replace(" ", "_")
        stages[name](spark, docs, folder).write.parquet(str(out))
        docs = spark.read.parquet(str(out))
        assert docs.columns == columns
        kept[name] = {r.doc_id: r for r in docs.collect()}
    first_junk, first_toxic = len(good), len(good) + len(junk)
    ids = set(kept["quality"])
    assert not ids & set(range(first_junk, first_toxic)) and set(range(first_junk)) <= ids and {1000, 1001, 1002} <= ids
    ids = set(kept["toxicity"])
    assert not ids & set(range(first_toxic, first_toxic + len(toxic))) and set(range(first_junk)) <= ids
    assert kept["near duplicates"].keys() == ids - {1001} - ({1004} if {1003, 1004} <= ids else set())
    clean = kept["personal data"]
    assert clean.keys() == kept["near duplicates"].keys()
    assert " write to [EMAIL] " in clean[1002].text and clean[1002].n_chars == len(clean[1002].text)
    assert clean[0].text == good[0]


def test_packing_holds_every_kept_document_and_an_empty_table_gives_nothing(spark, tmp_path):
    _corpus(spark, str(tmp_path / "full"))
    docs = spark.read.parquet(str(tmp_path / "full" / "documents.parquet")).where("doc_id < 50 OR doc_id = 1002")
    packed = corpus_pipeline.pack_documents(spark, docs, str(tmp_path / "full"))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {*range(50), 1002}
    for name in ("documents", "labels"):
        table = spark.read.parquet(str(tmp_path / "full" / f"{name}.parquet"))
        table.limit(0).write.parquet(str(tmp_path / "empty" / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).count() == 0
