"""Batches of similar length for training, with as little padding as possible.

Texts are cut into pieces of at most ``LONGEST`` tokens. From the histogram of all piece
lengths, dynamic programming chooses the bucket boundaries that minimise the total padding.
Inside a bucket, pieces in a repeatable random order fill batches up to the token budget.

Only the histogram, at most ``LONGEST`` rows, reaches the driver. Places inside a bucket come
from numbering hashed blocks of pieces and adding the sizes of the blocks before, so no task
orders a whole bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textgraph.sources.sinks import materialize

LONGEST = 2_048
BUCKETS = 12
BATCH_TOKENS = 65_536
BLOCK = 50_000


def bucket_bounds(lengths: dict[int, int], buckets: int = BUCKETS) -> list[int]:
    """Upper bounds of at most ``buckets`` length ranges with the least padding in total.

    ``lengths`` counts the pieces of each length. The last bound is the greatest length.
    """
    sizes = sorted(n for n, count in lengths.items() if n > 0 and count > 0)
    if not sizes:
        return []
    upper = np.array([0, *sizes], float)
    counts = np.cumsum([0, *(lengths[n] for n in sizes)]).astype(float)
    tokens = np.cumsum([0, *(n * lengths[n] for n in sizes)]).astype(float)
    # cost[i, j]: padding of one bucket for the sizes after i up to j
    cost = upper[None] * (counts[None] - counts[:, None]) - (tokens[None] - tokens[:, None])
    cost[np.tril_indices(len(upper))] = np.inf
    least, cuts = np.where(np.arange(len(upper)) > 0, np.inf, 0.0), []
    for _ in range(min(buckets, len(sizes))):
        paths = least[:, None] + cost
        cuts.append(paths.argmin(0))
        least = paths.min(0)
    bounds, at = [], len(upper) - 1
    for cut in reversed(cuts):
        bounds.append(int(upper[at]))
        at = cut[at]
    return bounds[::-1]


def pieces(docs: DataFrame, n_tokens: Column, longest: int = LONGEST) -> DataFrame:
    """Token ranges of at most ``longest``: ``(doc_id, piece, start, n_tokens)``."""
    return (
        docs.select("doc_id", n_tokens.alias("total"))
        .withColumn("last", F.greatest(F.ceil(F.col("total") / longest) - 1, F.lit(0)).cast("int"))
        .select("doc_id", "total", F.explode(F.sequence(F.lit(0), "last")).alias("piece"))
        .withColumn("start", F.col("piece").cast("long") * longest)
        .select("doc_id", "piece", "start", F.least(F.col("total") - F.col("start"), F.lit(longest)).alias("n_tokens"))
    )


def pack(
    docs: DataFrame,
    n_tokens: Column,
    longest: int = LONGEST,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """Deal all pieces of all documents to batches.

    ``docs`` has unique ``doc_id``; ``n_tokens`` gives each text's length. Returns ``(doc_id,
    piece, start, n_tokens, bucket, batch, slot)``: the piece's token range, the length it is
    padded to, and its place. A batch is named by bucket and number and holds at most
    ``batch_tokens`` with padding. Documents without tokens keep one row outside all batches.
    """
    cut = materialize(pieces(docs, F.coalesce(n_tokens, F.lit(0)), longest))
    histogram = {r["n_tokens"]: r["count"] for r in cut.groupBy("n_tokens").count().collect()}
    bucket = F.lit(None).cast("int")
    for bound in reversed(bucket_bounds(histogram, buckets)):
        bucket = F.when(F.col("n_tokens") <= bound, bound).otherwise(bucket)
    blocks = max(1, sum(histogram.values()) // BLOCK)
    mixed = F.xxhash64("doc_id", "piece")
    dealt = cut.withColumn("bucket", F.when(F.col("n_tokens") > 0, bucket)).withColumn(
        "block", F.pmod(mixed, F.lit(blocks))
    )
    own = Window.partitionBy("bucket", "block").orderBy(mixed, "doc_id", "piece")
    earlier = Window.partitionBy("bucket").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy("bucket", "block").agg(F.count("*").alias("n"))
        .select("bucket", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    )
    same = F.col("d.bucket").eqNullSafe(F.col("o.bucket")) & (F.col("d.block") == F.col("o.block"))
    place = F.col("offset") + F.col("own") - 1
    room = F.greatest(F.floor(F.lit(batch_tokens) / F.col("d.bucket")), F.lit(1))
    return (
        dealt.withColumn("own", F.row_number().over(own)).alias("d")
        .join(offsets.alias("o"), same)
        .select(
            "doc_id",
            "piece",
            "start",
            "n_tokens",
            "d.bucket",
            F.concat_ws("-", "d.bucket", F.floor(place / room)).alias("batch"),
            (place % room).cast("int").alias("slot"),
        )
        .withColumn("batch", F.when(F.col("bucket").isNotNull(), F.col("batch")))
    )
