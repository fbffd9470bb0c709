"""Secrets by exact pattern and by ownership. All credentials here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from textgraph.llm.secrets import KINDS, find_secrets

PATTERNS = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 0, 20),
    "hex": (r"[0-9a-f]+", 0, 0, 24),
}


def _expected(text: str) -> list[tuple[int, int, int]]:
    found = []
    for kind, (pattern, flags, part, least) in PATTERNS.items():
        matches = re.finditer(pattern, text, flags)
        found += [(m.start(), KINDS.index(kind), m.end()) for m in matches if len(m[part]) >= least]
    return sorted(found)


def _text(spans) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def test_exact_patterns_on_random_texts(spark):
    rng = random.Random(5)
    pieces = ["password", "API_KEY", "ſecret", "token", '"', "'", " ", " = ", ":", "AKIA", "ABCD1234" * 2, "é😀", "\n"]
    pieces += ["0123456789abcdef", "abcde", "f", "x", "x.y=", "secret: ", "hunter22"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 30))) for _ in range(3000)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in find_secrets(docs, F.lit("own/project")).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        want = _expected(text or "")
        assert rows[i].base_sha256 == hashlib.sha256(_text(want).encode()).hexdigest(), text
        assert [rows[i].n_assign, rows[i].n_access, rows[i].n_hex] == [sum(s[1] == k for s in want) for k in range(3)]
        assert set(_text(want).split(",")) <= {*rows[i].spans.split(","), ""}


def test_owners_tell_live_credentials_from_copied_examples(spark):
    copied, live, build = "sampleKey0123456789abcXYZ", "ownKey9876543210zyxABCDEF", "BuildOfMonday20260105release"
    rows = [(1, f"use {copied} here", "ann/one"), (2, f"use {copied} here", "bob/two"), (3, f"use {copied}", "cid/three")]
    rows += [(4, f"key {live}", "dan/one"), (5, f"key {live}", "dan/two"), (6, f"key {live}", "dan/three")]
    rows += [(7, f"password={copied}", "dan/one"), (8, f"{build} {build}", None), (None, "token: abcdef", "x"), (None, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("secret", F.lit(1))
    got = {r.doc_id: (r.spans, r.n_live, r.n_copied) for r in find_secrets(docs, F.col("source")).where("doc_id > 0").collect()}
    assert got == {
        1: ("", 0, 0),
        2: ("", 0, 0),
        3: ("", 0, 0),
        4: ("mixed:4:29", 1, 0),
        5: ("mixed:4:29", 1, 0),
        6: ("mixed:4:29", 1, 0),
        7: ("assign:0:34", 0, 1),
        8: ("mixed:0:28,mixed:29:57", 2, 0),
    }
    unnamed = find_secrets(docs, F.col("source")).where("doc_id IS NULL").collect()
    assert sorted(r.spans for r in unnamed) == ["", "assign:0:13"]
    assert find_secrets(docs.limit(0), F.col("source")).count() == 0


def test_long_texts_without_secrets_take_linear_time(spark):
    texts = ["password " * 200_000, "a" * 23 + "g" * 10 + "AKIA" * 300_000, "abcdef0 " * 200_000, "password" + " " * 1_000_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.spans for r in find_secrets(docs, F.lit("x")).collect()}
    assert rows == {0: "", 1: "access:33:1200033", 2: "", 3: ""}
