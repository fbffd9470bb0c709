"""Secrets in texts: passwords and keys, told from examples by who else has them.

Exact patterns find assigned passwords, access keys and long hexadecimal strings. Other long
strings of mixed letters and digits could be keys too, or just names of files and builds. The
whole corpus decides: a credential from a manual or a template stands in the repositories of many
owners, a live one only with its own. Each candidate is therefore known by a hash of its secret
part, and the distinct repositories and owners of every hash are counted. Mixed strings count as
secrets only where they belong to few owners, and all finds are marked as live or copied.

Texts are read once. What is kept of them between the steps are positions and hashes, never the
secrets themselves.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textgraph.sources.sinks import store

KINDS = ("assign", "access", "hex", "mixed")
FIXED_KINDS = KINDS[:3]
#: A secret that this many owners have is a copied example.
COPIED_OWNERS = 3
#: A hash with more than one in so many finds is common, so there are fewer common hashes than this.
COMMON_SHARE = 1_000

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_MIXED = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}")
_PARTS = (re.compile("[0-9]"), re.compile("[a-z]"), re.compile("[A-Z]"))
_FOUND = "array<struct<start: int, kind: int, end: int, secret: bigint>>"
_ARROW_FOUND = pa.list_(
    pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("secret", pa.int64())])
)


def _candidates(text: str) -> Iterator[tuple[int, int, int, str]]:
    """``(start, kind, end, secret part)`` of every find; positions are code points."""
    covered = []
    for m in _ASSIGN.finditer(text):
        if len(m[1]) >= 6:
            covered.append(m.span())
            yield m.start(), 0, m.end(), m[1]
    for m in _ACCESS.finditer(text):
        if len(m[0]) >= 20:
            covered.append(m.span())
            yield m.start(), 1, m.end(), m[0]
    for m in _HEX.finditer(text):
        covered.append(m.span())
        yield m.start(), 2, m.end(), m[0]
    covered.sort()
    place, reached = 0, 0
    for m in _MIXED.finditer(text):
        while place < len(covered) and covered[place][0] < m.end():
            reached = max(reached, covered[place][1])
            place += 1
        if reached <= m.start() and all(p.search(m[0]) for p in _PARTS):
            yield m.start(), 3, m.end(), m[0]


def _hashed(secret: str) -> int:
    return int.from_bytes(hashlib.blake2b(secret.encode(), digest_size=8).digest(), "little", signed=True)


def candidates(text: Column) -> Column:
    """All finds of a text in order, with a hash of each one's secret part."""

    @F.arrow_udf(_FOUND)
    def found(texts: pa.Array) -> pa.Array:
        rows = [
            [
                {"start": start, "kind": kind, "end": end, "secret": _hashed(secret)}
                for start, kind, end, secret in sorted(_candidates(t or ""))
            ]
            for t in texts.to_pylist()
        ]
        return pa.array(rows, _ARROW_FOUND)

    return found(text)


def ownership(finds: DataFrame) -> DataFrame:
    """Who has each secret: ``(secret, n_finds, n_repositories, n_owners, copied)``.

    ``finds`` has ``secret`` and ``repository``. The owner is the part of the repository's name
    before its first slash. Finds without a repository share one unknown owner.
    """
    repository = F.coalesce("repository", F.lit(""))
    per_repository = finds.groupBy("secret", repository.alias("repository")).agg(F.count("*").alias("n"))
    owner = F.substring_index("repository", "/", 1)
    return (
        per_repository.groupBy("secret", owner.alias("owner"))
        .agg(F.sum("n").alias("n"), F.count("*").alias("repositories"))
        .groupBy("secret")
        .agg(
            F.sum("n").alias("n_finds"),
            F.sum("repositories").alias("n_repositories"),
            F.count("*").alias("n_owners"),
        )
        .withColumn("copied", F.col("n_owners") >= COPIED_OWNERS)
    )


def with_ownership(finds: DataFrame) -> DataFrame:
    """``finds`` with the ownership of their secrets.

    Common secrets, of which there are fewer than ``COMMON_SHARE``, are looked up in a broadcast
    table, so the join by secret never gathers many rows of one.
    """
    owned = store(ownership(finds), "secret_owners")
    total = owned.agg(F.sum("n_finds")).scalar()
    common = F.broadcast(owned.where(F.col("n_finds") * COMMON_SHARE > total))
    return finds.join(common, "secret").unionByName(
        finds.join(common.select("secret"), "secret", "left_anti").join(owned, "secret")
    )


def find_secrets(docs: DataFrame, repository: Column) -> DataFrame:
    """Secrets of every document, one row each.

    ``docs`` has ``doc_id`` and ``text``; ``repository`` names where a document comes from, as
    ``owner/name`` or just a name. Returns the number of finds by exact pattern (``n_assign``,
    ``n_access``, ``n_hex``), a digest of their positions, the positions of all secrets as
    ``kind:start:end``, and how many of these are live (``n_live``) and copied examples
    (``n_copied``).

    A null or empty text has none. Every row is kept, also with a null or repeated ``doc_id``, but
    copies of a document in the repositories of several owners make its secrets copied ones.
    """
    read = docs.select("doc_id", repository.cast("string").alias("repository"), candidates(F.col("text")).alias("found"))
    read = store(read.withColumn("row", F.monotonically_increasing_id()), "secrets")
    finds = with_ownership(read.select("row", "repository", F.explode("found").alias("f")).select("row", "repository", "f.*"))
    kept = finds.where((F.col("kind") < len(FIXED_KINDS)) | ~F.col("copied"))
    spans = kept.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "end", "copied"))).alias("spans")
    )
    none = F.array().cast("array<struct<start: int, kind: int, end: int, copied: boolean>>")
    with_spans = read.where(F.size("found") > 0).select("doc_id", "row").join(spans, "row", "left")
    rows = with_spans.select("doc_id", F.coalesce("spans", none).alias("spans")).unionByName(
        read.where(F.size("found") == 0).select("doc_id", none.alias("spans"))
    )
    fixed = F.filter("spans", lambda s: s["kind"] < len(FIXED_KINDS))

    def count(condition: Callable[[Column], Column]) -> Column:
        return F.size(F.filter("spans", lambda s: condition(s))).cast("bigint")

    def of_kind(kind: int) -> Column:
        return count(lambda s: s["kind"] == kind)

    return rows.select(
        "doc_id",
        *[of_kind(k).alias(f"n_{name}") for k, name in enumerate(FIXED_KINDS)],
        F.sha2(_joined(fixed), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
        count(lambda s: ~s["copied"]).alias("n_live"),
        count(lambda s: s["copied"]).alias("n_copied"),
    )


def _joined(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])

    def text(s: Column) -> Column:
        return F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])

    return F.array_join(F.transform(spans, text), ",")
