"""Nearest neighbours by an adaptive scan of vector dimensions.

Vectors are dealt to the list of their nearest cluster centre, and a query probes the lists
nearest to it. Inside a list the vectors are rotated, which spreads each distance evenly over
the dimensions, and read in blocks of columns. After each block a test compares the partial
distance with the best results so far: a candidate whose full distance is almost surely too
large is abandoned. Survivors are measured exactly on the original vectors.

The centres are fitted on a bounded sample, and the number of probed lists is the one that
finds ``RECALL`` of the true neighbours in it. A query whose lists hold too few vectors probes
further ones until it has enough candidates. Every vector is indexed. Lists and their queries are
split into tiles, so no task holds more than a tile however large a list is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textgraph.llm.vectors import cluster_centres, hashed_share, matrix, squared_distances, usable
from textgraph.operators.ordering import top_k

SAMPLE = 20_000
MOST_LISTS = 2_048
RECALL = 0.98
COLUMN_BLOCK = 16
DOUBT = 2.1
TILE_VECTORS, TILE_QUERIES = 8_192, 1_024
_FOUND = "query_id long, vec_id long, score double"


def lists_to_probe(sample: np.ndarray, centres: np.ndarray, k: int) -> int:
    """How many nearest lists hold ``RECALL`` of the sample's own nearest neighbours."""
    queries = sample[:: max(1, len(sample) // 256)]
    apart = squared_distances(queries, sample)
    near = np.argsort(apart, axis=1)[:, 1 : k + 1]
    owner = squared_distances(sample, centres).argmin(1)
    order = squared_distances(queries, centres).argsort(1).argsort(1)
    places = np.take_along_axis(order, owner[near], 1)
    return int(np.quantile(places, RECALL)) + 1 if places.size else 1


def scan(query: np.ndarray, turned: np.ndarray, k: int, first: np.ndarray) -> np.ndarray:
    """Candidates that may be among the ``k`` nearest of ``query``, by partial distances.

    ``first`` holds true squared distances of the leading rows, from which the first bound
    comes. A candidate is abandoned when its partial distance, scaled up to all dimensions,
    exceeds the bound by more than chance allows.
    """
    dims = turned.shape[1]
    if len(turned) <= k or len(first) < k:
        return np.arange(len(turned))
    # rotated copies of one vector differ by rounding, so a bound of zero needs some room
    bound = np.partition(first, k - 1)[k - 1] * (1 + 1e-9) + 1e-12 * (query @ query)
    alive, partial = np.arange(len(turned)), np.zeros(len(turned))
    for start in range(0, dims, COLUMN_BLOCK):
        end = min(dims, start + COLUMN_BLOCK)
        partial = partial + ((turned[alive, start:end] - query[start:end]) ** 2).sum(1)
        doubt = (1 + DOUBT / np.sqrt(end)) ** 2 if end < dims else 1 + 1e-6
        stay = partial * dims / end <= bound * doubt
        alive, partial = alive[stay], partial[stay]
    return alive


def _tile_search(rotation: np.ndarray, k: int):
    names = ["query_id", "vec_id", "score"]

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[], [], []]
        if len(queries) and len(vectors):
            ids, rows = vectors["vec_id"].to_numpy(), matrix(vectors["embedding"])
            turned = rows @ rotation
            for query_id, query in zip(queries["query_id"].to_numpy(), matrix(queries["query"])):
                lead = np.flatnonzero(ids[: 8 * k] != query_id)
                first = ((rows[lead] - query) ** 2).sum(1)
                alive = scan(query @ rotation, turned, k, first)
                # the best of the leading rows stay, so chance never leaves fewer than k
                alive = np.union1d(alive[ids[alive] != query_id], lead[first.argsort()[:k]])
                score = np.sqrt(((rows[alive] - query) ** 2).sum(1))
                best = np.lexsort((ids[alive], score))[:k]
                found[0].append(np.full(len(best), query_id))
                found[1].append(ids[alive][best])
                found[2].append(score[best])
        kinds = (pa.int64(), pa.int64(), pa.float64())
        columns = [pa.array(np.concatenate(c) if c else [], t) for c, t in zip(found, kinds)]
        return pa.table(columns, names=names)

    return search


def _nearest_lists(
    centres: np.ndarray, count: int, embedding: Column, sizes: np.ndarray | None = None, least: int = 0
) -> Column:
    """The ``count`` nearest lists, and further ones until they hold ``least`` vectors by ``sizes``."""

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def nearest(rows: pa.Array) -> pa.Array:
        if not len(rows):
            return pa.array([], pa.list_(pa.int32()))
        order = np.argsort(squared_distances(matrix(rows), centres), axis=1, kind="stable")
        counts = np.full(len(order), count)
        if sizes is not None:
            counts = np.maximum(counts, (sizes[order].cumsum(1) < least).sum(1) + 1)
        return pa.array([o[:n] for o, n in zip(order.astype(np.int32), counts)], pa.list_(pa.int32()))

    return nearest(embedding)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest other vectors of every query: ``(query_id, rank, vec_id, score)``.

    ``vectors`` has unique ``vec_id`` and ``embedding``; ``is_query`` marks the queries among
    its rows. The score is the Euclidean distance; ties go to the smaller ``vec_id``. Vectors
    that are null, zero, or hold null or non-finite components take no part. Only vectors of
    equal length are compared; each length is searched by itself. A query with fewer than ``k``
    candidates gets all of them.
    """
    rows = vectors.withColumn("_query", F.coalesce(is_query, F.lit(False))).select(
        "vec_id", "embedding", "_query"
    ).where(usable(F.col("embedding")))
    found = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lengths = rows.groupBy(F.size("embedding").alias("dims")).agg(F.count("*").alias("n"), F.max("_query").alias("asked"))
    for r in lengths.where("asked").collect():
        found = found.unionByName(_neighbours(rows.where(F.size("embedding") == r["dims"]), r["dims"], r["n"], k))
    return found


def _neighbours(rows: DataFrame, dims: int, total: int, k: int) -> DataFrame:
    """``nearest_neighbours`` of usable vectors of one length, ``total`` in number."""
    sample = matrix(hashed_share(rows, total, SAMPLE).select("embedding").toArrow()["embedding"])
    if not len(sample):
        sample = np.zeros((1, dims))
    centres = cluster_centres(sample, min(MOST_LISTS, max(1, round(total ** 0.5 / 2))))
    probes = lists_to_probe(sample, centres, k)
    rotation = np.linalg.qr(np.random.default_rng(11).normal(size=(dims,) * 2))[0]

    dealt = rows.withColumn("list", F.element_at(_nearest_lists(centres, 1, F.col("embedding")), 1))
    sizes = np.zeros(len(centres), np.int64)
    for r in dealt.groupBy("list").agg(F.count("*").alias("n")).collect():  # MOST_LISTS rows at most
        sizes[r["list"]] = r["n"]
    # a query is in a list itself, so k others need one vector more
    probing = rows.where("_query").withColumn(
        "list", F.explode(_nearest_lists(centres, probes, F.col("embedding"), sizes, k + 1))
    )
    parts = (
        dealt.groupBy("list").agg(F.ceil(F.count("*") / TILE_VECTORS).cast("int").alias("parts"))
        .join(
            probing.groupBy("list").agg(
                F.ceil(F.count("*") / TILE_QUERIES).cast("int").alias("query_parts")
            ),
            "list",
        )
    )
    parts = F.broadcast(parts)  # one row per list, MOST_LISTS at most
    hashed = F.xxhash64("vec_id")
    vector_tiles = dealt.join(parts, "list").select(
        "list",
        F.pmod(hashed, F.col("parts")).alias("part"),
        F.explode(F.sequence(F.lit(0), F.col("query_parts") - 1)).alias("query_part"),
        "vec_id",
        "embedding",
    )
    query_tiles = probing.join(parts, "list").select(
        "list",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts").cast("long") - 1)).alias("part"),
        F.pmod(hashed, F.col("query_parts")).cast("int").alias("query_part"),
        F.col("vec_id").alias("query_id"),
        F.col("embedding").alias("query"),
    )
    tile = ["list", "part", "query_part"]
    found = (
        query_tiles.groupBy(*tile)
        .cogroup(vector_tiles.groupBy(*tile))
        .applyInArrow(_tile_search(rotation, k), _FOUND)
    )
    best = top_k(found, ["query_id"], [F.col("score"), F.col("vec_id")], k)
    return best.select("query_id", "rank", "vec_id", "score")
