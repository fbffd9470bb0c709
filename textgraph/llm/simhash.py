"""Near-duplicate texts by SimHash with deletion-variant signatures.

Two 64-bit fingerprints that differ in at most four bits, cut into three segments, differ
by at most one bit in one of them. Every fingerprint is indexed under each of its segments
with one bit deleted, 64 keys in all, so that such a pair meets under a common key. An
equality shuffle on the keys brings candidates together, and the whole fingerprints are
compared.

Equal fingerprints are merged first, and within a key only the links that hold its groups
together are passed on, never all pairs. A key with more than ``BLOCK`` fingerprints is
split into blocks, and each pair of blocks is compared in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textgraph.llm.components import connected_components
from textgraph.sources.sinks import materialize

SHINGLE_WORDS = 4
MOST_BITS = 4
SEGMENTS = ((0, 22), (22, 21), (43, 21))
BLOCK = 16_384
SMALL = 24
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a whole text, over its word shingles with repeats.

    Words are what stands between ASCII white space, A to Z lower-cased. Shorter texts are
    one shingle; texts without words have fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    starts = starts[: len(last)].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(last), _SHINGLES_AT_ONCE):
        spans = zip(starts[i : i + _SHINGLES_AT_ONCE], last[i : i + _SHINGLES_AT_ONCE])
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    bits = np.packbits(counts * 2 > len(last))
    return int.from_bytes(bits.tobytes(), "big")


def text_fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text as a signed 64-bit integer."""

    @F.arrow_udf(T.LongType())
    def prints(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t, shingle_words) for t in texts.to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64), pa.int64())

    return prints(text)


def index_keys(prints: DataFrame) -> DataFrame:
    """One row per fingerprint ``fp`` and deletion variant: ``(key, fp)``.

    A key holds the segment, the deleted bit's place and the segment's other bits.
    """
    keys = []
    for i, (start, width) in enumerate(SEGMENTS):
        part = F.shiftrightunsigned("fp", start).bitwiseAND(F.lit((1 << width) - 1))
        for bit in range(width):
            rest = part.bitwiseAND(F.lit(((1 << width) - 1) ^ (1 << bit)))
            keys.append(F.lit((i * 32 + bit) << 22).bitwiseOR(rest).cast("int"))
    return prints.select(F.explode(F.array(*keys)).alias("key"), "fp")


def _near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= MOST_BITS


def _forest(prints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect exactly what lies within reach, one less than each group's size.

    A found fingerprint leaves the ones still looked for, so a dense group costs one
    pass over it and not one per pair.
    """
    links, rest = [], prints
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            near = _near(rest, one)
            if near.any():
                found, rest = rest[near], rest[~near]
                links.append((np.full(len(found), one), found))
                queue.extend(found)
    return links


def _link_batch(keys: np.ndarray, prints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links inside every run of equal keys."""
    links = []
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    small = np.repeat(sizes <= SMALL, sizes)
    for step in range(1, min(SMALL, int(sizes.max(initial=0)))):
        at = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:])
        if not len(at):
            break
        at = at[_near(prints[at], prints[at + step])]
        links.append((prints[at], prints[at + step]))
    for start, size in zip(starts[sizes > SMALL], sizes[sizes > SMALL]):
        links += _forest(prints[start : start + size])
    return links


_FOUND = "key int, block int, src long, dst long"
_NAMES = ["key", "block", "src", "dst"]


def _found(links: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Distinct links as rows without key or block."""
    src = np.concatenate([a for a, _ in links] or [np.zeros(0, np.uint64)])
    dst = np.concatenate([b for _, b in links] or [np.zeros(0, np.uint64)])
    pairs = np.unique(np.stack([np.minimum(src, dst), np.maximum(src, dst)]), axis=1)
    none = pa.nulls(pairs.shape[1], pa.int32())
    columns = [pa.array(p.view(np.int64)) for p in np.ascontiguousarray(pairs)]
    return pa.RecordBatch.from_arrays([none, none, *columns], _NAMES)


def _block(key: int, number: int, prints: np.ndarray) -> pa.RecordBatch:
    """The members of one block of a crowded key, to be compared with its other blocks."""
    n = len(prints)
    columns = [
        pa.array(np.full(n, key, np.int32)),
        pa.array(np.full(n, number, np.int32)),
        pa.array(prints.view(np.int64)),
        pa.nulls(n, pa.int64()),
    ]
    return pa.RecordBatch.from_arrays(columns, _NAMES)


def _link_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link fingerprints within each key of a partition sorted by key.

    Holds one batch and at most ``BLOCK`` rows of a key that runs on into the next batch.
    The blocks of such a key are linked inside, and passed on for the rest of the work.
    """
    keys, prints, blocks = np.zeros(0, np.int32), np.zeros(0, np.uint64), 0
    for batch in chain(batches, [None]):
        if batch is not None:
            keys = np.concatenate([keys, batch["key"].to_numpy()])
            prints = np.concatenate([prints, batch["fp"].to_numpy().view(np.uint64)])
        if not len(keys):
            continue
        whole = len(keys) if batch is None else int(np.searchsorted(keys, keys[-1]))
        if whole and blocks:  # the rest of a crowded key is its last block
            end = int(np.searchsorted(keys, keys[0], "right"))
            yield _block(int(keys[0]), blocks, prints[:end])
            yield _found(_forest(prints[:end]))
            keys, prints, whole, blocks = keys[end:], prints[end:], whole - end, 0
        if whole:
            yield _found(_link_batch(keys[:whole], prints[:whole]))
            keys, prints = keys[whole:], prints[whole:]
        while len(keys) > BLOCK:
            yield _block(int(keys[0]), blocks, prints[:BLOCK])
            yield _found(_forest(prints[:BLOCK]))
            keys, prints, blocks = keys[BLOCK:], prints[BLOCK:], blocks + 1


def _link_blocks(group: pa.Table) -> pa.Table:
    """Links within two blocks of one crowded key."""
    prints = group["src"].to_numpy().view(np.uint64)
    return pa.Table.from_batches([_found(_forest(prints))])


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``(src, dst)`` that join all distinct fingerprints ``fp`` within reach.

    The links span the same groups as all pairs at up to ``MOST_BITS`` differing bits.
    """
    keyed = index_keys(prints).repartition("key").sortWithinPartitions("key")
    found = materialize(keyed.mapInArrow(_link_sorted, _FOUND))
    crowded = found.where("block IS NOT NULL")
    blocks = crowded.groupBy("key").agg(F.max("block").alias("last"))
    pairs = crowded.join(blocks, "key").select(
        "key",
        "src",
        "dst",
        F.col("block").alias("own"),
        F.explode(F.sequence(F.lit(0), "last")).alias("other"),
    )
    across = (
        pairs.where("own <> other")
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .groupBy("key", "low", "high")
        .applyInArrow(_link_blocks, _FOUND)
    )
    return found.where("block IS NULL").select("src", "dst").union(across.select("src", "dst"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group near-duplicate texts: ``(doc_id, fp, component_id)``, one row per document.

    ``docs`` has unique ``doc_id`` and ``text``; further columns are ignored. A document's
    component is the smallest ``doc_id`` reachable over fingerprints that differ in at most
    ``MOST_BITS`` bits, its own if there is none. Null texts count as empty, and texts
    without words have fingerprint 0.
    """
    prints = materialize(
        docs.select("doc_id", text_fingerprint(F.col("text"), shingle_words).alias("fp"))
    )
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    groups = connected_components(fingerprint_links(distinct.select("fp")))
    member = distinct.join(groups.withColumnRenamed("id", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    )
    lowest = member.groupBy("component").agg(F.min("first").alias("component_id"))
    named = member.join(lowest, "component").select("fp", "component_id")
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")
