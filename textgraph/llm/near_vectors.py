"""Near-duplicate vectors through a robust-pruned neighbour graph.

Vectors of one label are linked to near ones inside small overlapping clusters, leaving out links
that a shorter detour replaces (robust pruning). The link lists of a vector from its clusters are
united into one flat graph. Every vector is then searched for: a greedy walk starts from the
nearest medoids, and once it gets there, opens up to everything within range. What the searches
reach forms groups. A sample of vectors audits the recall, and too low a recall widens the search.
Inside the groups all links are verified with exact cosines, and only verified ones count.

Identical vectors are merged first. Inside a dense group links are counted, and only those that
hold the group together are passed on. Labels with more than ``SHARD`` distinct vectors are dealt
to shards around cluster centres. These overlap so far that both ends of every link meet in the
home shard of each. A shard with more than ``TILE`` members is searched in tiles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textgraph.llm.components import connected_components
from textgraph.llm.vectors import cluster_centres, hashed_share, matrix, squared_distances, usable
from textgraph.sources.sinks import materialize

LEAST_COSINE = 0.98
SHARD = 8_192
TILE = 16_384
MOST_CENTRES = 32_768
SAMPLE = 40_000
CLUSTER, CANDIDATES, LAYER, DEGREE, DETOUR, MOST_LINKS = 256, 16, 8, 12, 1.2, 48
ENTRIES, BEAM, WIDEST_BEAM, STEPS, AT_ONCE = 3, 8, 128, 40, 1_024
AUDITED, LEAST_RECALL = 128, 0.99


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _thinned(apart: np.ndarray) -> np.ndarray:
    """Candidates for every row: the nearest of all columns, of every eighth, and so on.

    In a dense group the nearest are all alike; the thinner layers hold what lies beyond it.
    """
    chosen, every, width = [], 1, CANDIDATES
    while every == 1 or apart.shape[1] > width * every:
        layer = apart[:, ::every]
        count = min(width, layer.shape[1])
        chosen.append(np.argpartition(layer, count - 1, axis=1)[:, :count] * every)
        every, width = every * LAYER, CANDIDATES // 2
    return np.hstack(chosen)


def pruned_links(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between unit vectors, ``DEGREE`` at most from each: rows and their targets.

    From a vector's candidates the nearest is linked, then those drop out that are closer to it
    than to the vector, allowing a detour of ``DETOUR``; and so on.
    """
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for start in range(0, len(points) if len(points) > 1 else 0, 256):
        own = np.arange(start, min(len(points), start + 256))
        apart = 2 - 2 * points[own] @ points.T
        apart[np.arange(len(own)), own] = np.inf
        near = _thinned(apart)
        to_own = np.take_along_axis(apart, near, 1)
        order = to_own.argsort(1)
        near, to_own = np.take_along_axis(near, order, 1), np.take_along_axis(to_own, order, 1)
        between = 2 - 2 * points[near] @ points[near].transpose(0, 2, 1)
        left, row = np.isfinite(to_own), np.arange(len(own))
        for _ in range(DEGREE):
            pick, more = left.argmax(1), left.any(1)
            if not more.any():
                break
            found.append((own[more], near[row, pick][more]))
            left &= DETOUR**2 * between[row, pick] > to_own
            left[row, pick] = False
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(side) for side in zip(*found))


def flat_graph(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Adjacency lists of unit vectors, padded with -1, and the medoids of their clusters.

    Small clusters overlap: every vector is linked inside those of its two nearest centres. Its
    lists are united, and links lead back as well.
    """
    rng = np.random.default_rng(5)
    count = max(1, round(len(points) / CLUSTER))
    centres = cluster_centres(points[rng.permutation(len(points))[: 16 * count]], count, 3)
    apart = squared_distances(points, centres)
    nearest = apart.argsort(1)[:, :2]
    links: list[tuple[np.ndarray, np.ndarray]] = []
    for cluster in range(len(centres)):
        members = np.flatnonzero((nearest == cluster).any(1))
        rows, targets = pruned_links(points[members])
        links.append((members[rows], members[targets]))
    rows, targets = (np.concatenate(side) for side in zip(*links))
    # own links come before links back, which a much-linked vector can't all keep
    rows, targets = np.concatenate([rows, targets]), np.concatenate([targets, rows])
    _, first = np.unique(rows * len(points) + targets, return_index=True)
    first = first[np.lexsort((first, rows[first]))]
    rows, targets = rows[first], targets[first]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    kept = place < MOST_LINKS
    lists = np.full((len(points), min(MOST_LINKS, place.max(initial=0) + 1)), -1)
    lists[rows[kept], place[kept]] = targets[kept]
    return lists, np.unique(apart.argmin(0))


def search_graph(points: np.ndarray, links: np.ndarray, medoids: np.ndarray, reach: float, beam_width: int) -> np.ndarray:
    """Pairs of rows within squared distance ``reach`` met when searching for every row.

    Each search starts at the nearest medoids and walks on to the neighbours of the best vector it
    knows. It ends when all in its beam have been visited. The range then opens through the links of
    everything that lies within it.
    """
    pairs = []
    for start in range(0, len(points), AT_ONCE):
        own = np.arange(start, min(len(points), start + AT_ONCE))
        row, target = np.arange(len(own)), points[own]
        beam = np.full((len(own), beam_width), -1)
        apart = np.full((len(own), beam_width), np.inf)
        to_medoids = 2 - 2 * target @ points[medoids].T
        entries = to_medoids.argsort(1)[:, : min(ENTRIES, beam_width)]
        beam[:, : entries.shape[1]] = medoids[entries]
        apart[:, : entries.shape[1]] = np.take_along_axis(to_medoids, entries, 1)
        closed = np.zeros(beam.shape, bool)
        for _ in range(STEPS):
            waiting = np.where(closed, np.inf, apart)
            pick = waiting.argmin(1)
            idle = np.isinf(waiting[row, pick])
            if idle.all():
                break
            closed[row, pick] = True
            nearby = np.where(idle[:, None], -1, links[beam[row, pick]])
            known = (nearby[:, :, None] == beam[:, None, :]).any(2) | (nearby < 0)
            distance = 2 - 2 * (points[nearby] @ target[:, :, None])[:, :, 0]
            distance[known] = np.inf
            beam = np.hstack([beam, nearby])
            apart = np.hstack([apart, distance])
            closed = np.hstack([closed, np.zeros(nearby.shape, bool)])
            best = np.argpartition(apart, beam_width - 1, axis=1)[:, :beam_width]
            beam, apart, closed = (np.take_along_axis(x, best, 1) for x in (beam, apart, closed))
        at, place = np.nonzero(apart <= reach)
        pairs.append(np.stack([own[at], beam[at, place]]))
    at, place = np.nonzero(links >= 0)
    other = links[at, place]
    near = np.einsum("nd,nd->n", points[at], points[other]) >= 1 - reach / 2
    return np.hstack([*pairs, np.stack([at[near], other[near]])])


def _lowest(n: int, pairs: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the smallest row that ``pairs`` connect it with."""
    lowest = np.arange(n)
    while True:
        new = lowest.copy()
        np.minimum.at(new, pairs[0], lowest[pairs[1]])
        np.minimum.at(new, pairs[1], lowest[pairs[0]])
        new = new[new]
        if (new == lowest).all():
            return lowest
        lowest = new


def missed_links(points: np.ndarray, lowest: np.ndarray) -> tuple[np.ndarray, float]:
    """Links of some rows that lead out of their group, and the share of links that don't."""
    some = np.random.default_rng(6).permutation(len(points))[:AUDITED]
    linked = points[some] @ points.T >= LEAST_COSINE
    at, other = np.nonzero(linked & (lowest[some][:, None] != lowest))
    return np.stack([some[at], other]), 1 - len(at) / max(1, linked.sum() - len(some))


def near_groups(points: np.ndarray) -> list[np.ndarray]:
    """Rows that searches of the graph connect, in groups of two or more.

    A sample of rows is compared with all others to audit the recall. As long as it is too low, the
    search is repeated with a wider beam. Links that the audit itself finds are used as well.
    """
    links, medoids = flat_graph(points)
    pairs, width = np.zeros((2, 0), np.int64), BEAM
    while True:
        found = search_graph(points, links, medoids, 2.25 * (2 - 2 * LEAST_COSINE), width)
        pairs = np.hstack([pairs, found])
        lowest = _lowest(len(points), pairs)
        missed, recall = missed_links(points, lowest)
        if recall >= LEAST_RECALL or width >= WIDEST_BEAM:
            break
        pairs, width = np.hstack([pairs, missed]), 4 * width
    if missed.size:
        lowest = _lowest(len(points), np.hstack([pairs, missed]))
    order = lowest.argsort(kind="stable")
    cuts = np.flatnonzero(np.diff(lowest[order])) + 1
    return [g for g in np.split(order, cuts) if len(g) > 1]


def _verify(members: pa.Table) -> pa.Table:
    """Search one tile's graph, verify what it finds, and return link counts and connecting links."""
    ids, points = members["vec_id"].to_numpy(), _unit(matrix(members["embedding"]))
    home, part = members["home"].to_numpy(zero_copy_only=False), members["part"].to_numpy()
    copies, across = members["copies"].to_numpy(), len(np.unique(part)) > 1
    counts = np.zeros(len(ids), np.int64)
    ends: list[tuple[int, int]] = []
    for group in near_groups(points):
        mine = points[group]
        for start in range(0, len(group), AT_ONCE):
            some = group[start : start + AT_ONCE]
            linked = points[some] @ mine.T >= LEAST_COSINE
            linked[np.arange(len(some)), np.arange(start, start + len(some))] = False
            if across:
                linked &= part[some][:, None] != part[group][None]
            counts[some] = linked @ copies[group]
        rest = np.arange(len(group))
        while len(rest) > 1:
            queue, rest = [rest[0]], rest[1:]
            while queue and len(rest):
                one = queue.pop()
                near = mine[rest] @ mine[one] >= LEAST_COSINE
                found, rest = rest[near], rest[~near]
                ends += [(ids[group[one]], ids[group[x]]) for x in found]
                queue.extend(found)
    src, dst = np.array(ends, np.int64).reshape(-1, 2).T
    own = home & (counts > 0)
    none = lambda n: pa.nulls(n, pa.int64())
    return pa.table(
        [
            pa.concat_arrays([pa.array(ids[own]), pa.array(src)]),
            pa.concat_arrays([pa.array(counts[own]), none(len(src))]),
            pa.concat_arrays([none(int(own.sum())), pa.array(dst)]),
        ],
        names=["vec_id", "links", "other"],
    )


def _shards(centres: dict[int, np.ndarray], margin: float, label: Column, embedding: Column) -> Column:
    """The shard of the nearest centre, then all shards whose border is within ``margin``."""

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def shards(labels: pa.Array, rows: pa.Array) -> pa.Array:
        out = []
        for one, row in zip(labels.to_pylist(), rows.to_pylist()):
            own = centres.get(one)
            if own is None:
                out.append([0])
                continue
            point = _unit(np.array([row], float))[0]
            apart = ((own - point) ** 2).sum(1)
            home = int(apart.argmin())
            border = 2 * np.linalg.norm(own - own[home], axis=1)
            near = np.flatnonzero(apart - apart[home] <= margin * border)
            out.append([home, *(int(x) for x in near if x != home)])
        return pa.array(out, pa.list_(pa.int32()))

    return shards(label, embedding)


def _centres(distinct: DataFrame) -> dict[int, np.ndarray]:
    """Cluster centres of the labels that need more than one shard, from a bounded sample."""
    large = distinct.groupBy("label").agg(F.count("*").alias("n")).where(F.col("n") > SHARD)
    rows = large.orderBy(F.desc("n"), "label").limit(MOST_CENTRES // 2).collect()
    total = sum(r["n"] for r in rows)
    if not total:
        return {}
    labels = F.broadcast(distinct.sparkSession.createDataFrame(rows, "label string, n long"))
    sample = hashed_share(distinct.join(labels, "label"), total, SAMPLE).select("label", "embedding")
    table = sample.toArrow()
    owner = table["label"].to_numpy()
    per_centre = max(SHARD, total / MOST_CENTRES * 2)
    return {
        r["label"]: cluster_centres(
            _unit(matrix(table["embedding"].filter(pa.array(owner == r["label"])))), int(np.ceil(r["n"] / per_centre))
        )
        for r in rows
        if (owner == r["label"]).any()
    }


def _linked(distinct: DataFrame, centres: dict[int, np.ndarray], margin: float) -> DataFrame:
    """``(vec_id, links, other)``: link counts, and links that connect the groups."""
    shards = _shards(centres, margin, F.col("label"), F.col("embedding"))
    members = distinct.select("*", F.posexplode(shards).alias("place", "shard"))
    sizes = members.groupBy("label", "shard").agg(
        F.ceil(F.count("*") / (TILE // 2)).cast("int").alias("half_tiles"),
        (F.count("*") <= TILE).alias("single"),
    )
    parts = F.when(F.col("single"), 1).otherwise(F.col("half_tiles"))
    tiles = (
        members.join(sizes, ["label", "shard"])
        .withColumn("part", F.pmod(F.xxhash64("vec_id"), parts).cast("int"))
        .withColumn("other_part", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select(
            "label",
            "shard",
            F.least("part", "other_part").alias("low"),
            F.greatest("part", "other_part").alias("high"),
            "vec_id",
            "embedding",
            "copies",
            "part",
            (F.col("place") == 0).alias("home"),
        )
    )
    tile = ["label", "shard", "low", "high"]
    return materialize(tiles.groupBy(*tile).applyInArrow(_verify, "vec_id long, links long, other long"))


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``LEAST_COSINE``.

    ``vectors`` has unique ``vec_id``, ``embedding`` and integer ``label``; further columns are
    ignored. Returns ``(vec_id, n_links, component_id, kept)`` for every row. Only vectors of equal
    length meet. Vectors without label, null, zero, or with null or non-finite components link with
    nothing and are kept.
    """
    rows = vectors.select("vec_id", "embedding", "label")
    # vectors of one label and length are compared, so both make up the label from here on
    label = F.concat_ws(":", "label", F.size("embedding"))
    fit = (
        rows.where(usable(F.col("embedding")) & F.col("label").isNotNull())
        .withColumn("label", label)
        .select(
            "*",
            F.xxhash64("label", "embedding").alias("k1"),
            F.xxhash64(F.lit(1), "embedding", "label").alias("k2"),
        )
    )
    first = fit.groupBy("k1", "k2").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    distinct = materialize(
        first.join(fit.drop("k1", "k2"), F.col("first") == F.col("vec_id")).drop("first", "k1", "k2")
    )
    # no link crosses a border from further away; the rest is room for rounding
    margin = float(np.sqrt(2 - 2 * LEAST_COSINE)) + 1e-9
    found = _linked(distinct, _centres(distinct), margin)
    counts = found.where("links IS NOT NULL").groupBy("vec_id").agg(F.sum("links").alias("links"))
    links = found.where("other IS NOT NULL").select(F.col("vec_id").alias("src"), F.col("other").alias("dst"))
    groups = connected_components(links)
    named = (
        first.join(counts.withColumnRenamed("vec_id", "first"), "first", "left")
        .join(groups.withColumnRenamed("id", "first"), "first", "left")
        .select(
            "k1",
            "k2",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component_id"),
        )
    )
    linked = fit.join(named, ["k1", "k2"]).select("vec_id", "n_links", "component_id")
    alone = rows.join(fit.select("vec_id"), "vec_id", "left_anti").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
