"""Byte-pair encoding with forced boundaries.

A pair of neighbouring byte symbols that occurs inside no vocabulary token can never be
merged, nor can any merge span it. Such pairs are certain cuts: a word is split there,
each fragment is encoded on its own, and the ids are concatenated. Texts repeat most of
their white-space separated chunks, so the ids of a chunk come from a bounded cache.

The encoder follows the tokenizer file's own pipeline: NFC, lower case, the split pattern,
byte symbols, an end-of-word mark on the last symbol of each word. Decoding joins token
strings with spaces, as for any tokenizer file without a decoder.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CACHE_ENTRIES = 600_000
LONG_FRAGMENT = 64
PAIR = 1 << 32
_SEPARATORS = regex.compile("[\x1c-\x1f]")


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


class WordEncoder:
    """Encodes and decodes texts with a word-level BPE vocabulary.

    Built once from the tokenizer file's text; picklable, so Spark can broadcast it. The
    cache is not pickled: each Python worker fills its own, up to ``CACHE_ENTRIES``.
    A pair of neighbouring token ids ``a, b`` is kept as the number ``a * PAIR + b``.
    """

    def __init__(self, config: str):
        spec = json.loads(config)
        model = spec["model"]
        end = model["end_of_word_suffix"] or ""
        vocab: dict[str, int] = model["vocab"]
        self.tokens = {i: t for t, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens.update({i: t for t, i in self.special.items()})
        self.pattern = next(
            p["pattern"]["Regex"]
            for p in spec["pre_tokenizer"]["pretokenizers"]
            if p["type"] == "Split"
        )
        symbols = _byte_symbols()
        self.inner = [vocab[c] for c in symbols]
        self.final = [vocab[c + end] for c in symbols]
        pairs = [m if isinstance(m, list) else m.split(" ", 1) for m in model["merges"]]
        self.ranks = {vocab[x] * PAIR + vocab[y]: i for i, (x, y) in enumerate(pairs)}
        self.merged = [vocab[x + y] for x, y in pairs]
        self.joined: set[int] = set()
        for token in vocab:
            body = token.removesuffix(end)
            ids = [vocab[c] for c in [*body[:-1], body[-1:] + token[len(body) :]]]
            self.joined.update(x * PAIR + y for x, y in zip(ids, ids[1:]))
        self._start()

    def _start(self) -> None:
        self.chunks: dict[str, bytes] = {}
        self.split = regex.compile(self.pattern)
        self.marks = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("chunks", "split", "marks")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def _merge(self, ids: list[int], pairs: list[int]) -> list[int]:
        """Apply the merges of one fragment, lowest rank first, leftmost first."""
        if len(ids) > LONG_FRAGMENT:
            return self._merge_long(ids, pairs)
        rank, never = self.ranks.get, len(self.merged)
        ranks = [rank(p, never) for p in pairs]
        while ranks and (least := min(ranks)) < never:
            i = ranks.index(least)
            ids[i] = new = self.merged[least]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank(ids[i - 1] * PAIR + new, never)
            if i < len(ranks):
                ranks[i] = rank(new * PAIR + ids[i + 1], never)
        return ids

    def _merge_long(self, ids: list[int], pairs: list[int]) -> list[int]:
        """The same merges with a queue, so that a run of a million letters stays fast."""
        rank, n = self.ranks.get, len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(r, i, p) for i, p in enumerate(pairs) if (r := rank(p)) is not None]
        heapq.heapify(queue)
        while queue:
            r, i, pair = heapq.heappop(queue)
            j = after[i]
            if ids[i] < 0 or j >= n or ids[i] * PAIR + ids[j] != pair:
                continue
            ids[i], ids[j] = self.merged[r], -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
            for x, y in ((before[i], i), (i, k)):
                if x >= 0 and y < n:
                    pair = ids[x] * PAIR + ids[y]
                    if (r := rank(pair)) is not None:
                        heapq.heappush(queue, (r, x, pair))
        return [i for i in ids if i >= 0]

    def encode_word(self, word: str) -> list[int]:
        """The ids of one word, cut at forced boundaries."""
        data = word.encode()
        ids = [self.inner[b] for b in data]
        ids[-1] = self.final[data[-1]]
        pairs = [x * PAIR + y for x, y in zip(ids, ids[1:])]
        if self.joined.issuperset(pairs):
            return self._merge(ids, pairs)
        cuts = [i for i, pair in enumerate(pairs, 1) if pair not in self.joined]
        out: list[int] = []
        for i, j in zip([0, *cuts], [*cuts, len(ids)]):
            out += self._merge(ids[i:j], pairs[i : j - 1])
        return out

    def _encode_chunk(self, chunk: str) -> bytes:
        ids: list[int] = []
        for word in self.split.findall(chunk):
            ids += self.encode_word(word)
        return array("I", ids).tobytes()

    def _encode_plain(self, text: str) -> bytes:
        if not text.isascii():
            # one-to-one lower case: a capital sigma has no special form at a word's end
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        # these separators are white space to str.split but not to the split pattern
        chunks = [text] if _SEPARATORS.search(text) else text.split()
        known = self.chunks
        try:
            return b"".join([known[c] for c in chunks])
        except KeyError:
            if len(known) >= CACHE_ENTRIES:
                known.clear()
            out = []
            for c in chunks:
                ids = known.get(c)
                if ids is None:
                    ids = self._encode_chunk(c)
                    if len(c) < LONG_FRAGMENT:
                        known[c] = ids
                out.append(ids)
            return b"".join(out)

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text; null and empty texts have none."""
        out, start = [], 0
        for mark in self.marks.finditer(text or "") if "<" in (text or "") else ():
            out.append(self._encode_plain(text[start : mark.start()]))
            out.append(array("I", [self.special[mark[0]]]).tobytes())
            start = mark.end()
        out.append(self._encode_plain((text or "")[start:]))
        return np.frombuffer(b"".join(out), dtype=np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


def load_encoder(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Read a tokenizer file on the driver and broadcast its encoder (a few megabytes)."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(WordEncoder(f.read()))


def token_count(encoder: Broadcast, text: Column) -> Column:
    """Number of tokens of each text."""

    @F.arrow_udf(T.LongType())
    def count(texts: pa.Array) -> pa.Array:
        encode = encoder.value.encode
        return pa.array([len(encode(t)) for t in texts.to_pylist()], pa.int64())

    return count(text)


def token_ids(encoder: Broadcast, text: Column) -> Column:
    """The token ids of each text, as an array of integers."""

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def ids(texts: pa.Array) -> pa.Array:
        encode = encoder.value.encode
        rows = [encode(t).astype(np.int32) for t in texts.to_pylist()]
        return pa.array(rows, pa.list_(pa.int32()))

    return ids(text)


def round_trip_digests(encoder: Broadcast, docs: DataFrame) -> DataFrame:
    """Encode and decode every text; return token counts and digests of both results.

    ``docs`` has ``doc_id`` and ``text``; further columns are ignored. A null text counts
    as empty: no tokens, and the digests of no bytes. Long texts are encoded whole.
    """
    digest = T.StructType(
        [
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids_sha256", T.StringType()),
            T.StructField("decoded_sha256", T.StringType()),
        ]
    )

    @F.arrow_udf(digest)
    def digests(texts: pa.Array) -> pa.Array:
        e, rows = encoder.value, []
        for t in texts.to_pylist():
            ids = e.encode(t)
            rows.append(
                {
                    "n_tokens": len(ids),
                    "ids_sha256": hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                    "decoded_sha256": hashlib.sha256(e.decode(ids).encode()).hexdigest(),
                }
            )
        return pa.array(
            rows,
            pa.struct(
                [
                    ("n_tokens", pa.int64()),
                    ("ids_sha256", pa.string()),
                    ("decoded_sha256", pa.string()),
                ]
            ),
        )

    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")
