"""Tokenising against the tokenizers library, and packing against brute force."""

from __future__ import annotations

import os
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from textgraph.llm import bpe, packing
from textgraph.llm.jobs import word_tokenizer_file


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(word_tokenizer_file())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@pytest.fixture(scope="module")
def encoder():
    with open(word_tokenizer_file(), encoding="utf-8") as f:
        return bpe.WordEncoder(f.read())


def test_random_texts_match_the_library(encoder, library):
    rng = random.Random(1)
    chars = "aAbBeést'’ \n\t0٣½ΣσςİıßẞÅǺ<|>_-.!😀中\x00\x1c\x85\u200b\u3000ﬁthingTHE"
    texts = ["", "I'LL've don't", "a<|endoftext|>b", "x" * 5000, "ab" * 3000, "Σίσυφος ΣΑΣ"]
    texts += ["".join(rng.choice(chars) for _ in range(rng.randint(1, 40))) for _ in range(3000)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == ids
        assert encoder.decode(encoder.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_whole_table_matches_the_library(spark, library):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    shared = bpe.load_encoder(spark, word_tokenizer_file())
    rows = docs.select("text", bpe.token_ids(shared, F.col("text")).alias("ids")).collect()
    assert all(r.ids == library.encode(r.text or "", add_special_tokens=False).ids for r in rows)
    digests = bpe.round_trip_digests(shared, docs.withColumn("n_tokens", F.lit("own")))
    assert digests.count() == len(rows)


def test_bounds_are_the_best_of_all():
    rng = random.Random(2)
    for _ in range(30):
        lengths = {rng.randint(1, 30): rng.randint(1, 9) for _ in range(rng.randint(1, 8))}
        buckets = rng.randint(1, 4)
        padding = lambda bounds: sum(
            n * (min(b for b in bounds if b >= size) - size) for size, n in lengths.items()
        )
        top = max(lengths)
        rest = [x for x in lengths if x != top]
        least = min(
            padding([*some, top]) for k in range(min(buckets, len(lengths))) for some in combinations(rest, k)
        )
        bounds = packing.bucket_bounds(lengths, buckets)
        assert len(bounds) <= buckets and bounds[-1] == top and padding(bounds) == least


def test_every_token_has_one_place(spark):
    rng = random.Random(3)
    sizes = {i: rng.choice([0, 1, 7, 40, 41, 100, 1000, 4096]) for i in range(300)}
    docs = spark.createDataFrame([(i, n, "own") for i, n in sizes.items()] + [(300, None, "own")], "doc_id long, n long, batch string")
    rows = packing.pack(docs, F.col("n"), longest=1024, buckets=4, batch_tokens=4096).collect()
    got: dict[int, list] = {}
    for r in rows:
        got.setdefault(r.doc_id, []).append((r.start, r.start + r.n_tokens))
    for i, n in [*sizes.items(), (300, 0)]:
        spans = sorted(got[i])
        assert spans[0][0] == 0 and spans[-1][1] == n
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    placed = [r for r in rows if r.n_tokens]
    assert len({(r.batch, r.slot) for r in placed}) == len(placed)
    assert all(r.n_tokens <= r.bucket and (r.slot + 1) * r.bucket <= 4096 for r in placed)
    assert all(r.batch is None for r in rows if not r.n_tokens)
    assert packing.pack(docs.limit(0), F.col("n")).count() == 0
