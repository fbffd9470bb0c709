"""Hard negatives for contrastive training: rows of another label that score almost as high.

For every anchor the best rows of its own label are its positives. Rows of other labels whose
score lies just below that of a positive are its hard negatives. Scores are inner products of
vectors rounded down to a grid, so they are whole numbers and ties are exact.

Anchors are clustered by direction. The angle between a candidate and a cluster's centre, less
the widest angle of the cluster's members, bounds the candidate's score with any of them. Each
cluster sorts its candidates by that bound once, and every member walks the shared list until no
later candidate can matter to it. Candidates that can't matter to any member never enter the list.

Lists and clusters are split into tiles, so no task holds more than a tile. Only the clusters'
centres, widths and least useful scores are sent to executors: one row for each centre, of which
there are ``MOST_CLUSTERS`` at most for each vector length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textgraph.llm.vectors import cluster_centres, hashed_share, matrix
from textgraph.operators.ordering import top_k
from textgraph.sources.sinks import store

GRID = 256
POSITIVES, NEGATIVES, LEAST_PERCENT = 5, 5, 80
SAMPLE = 20_000
MEMBERS, MOST_CLUSTERS = 256, 1_024
TILE_CANDIDATES, TILE_ANCHORS = 32_768, 1_024
STEP = 512
#: Squared length on the grid up to which every score is exact in double precision.
_LONGEST = 2.0**53
_ANY = 2**62
_SLACK = 1e-7
_LIST = "array<struct<cluster: int, bound: double>>"
_FOUND = "anchor_id bigint, most bigint, vec_id bigint, score bigint"


def prepare(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Usable rows on the grid: ``(vec_id, label, x, dims, length, anchor)``."""
    entry = F.col("embedding")
    broken = F.exists(entry, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    scaled = F.transform(entry, lambda c: F.floor(c.cast("double") * GRID).cast("double"))
    squares = F.aggregate(scaled, F.lit(0.0), lambda total, c: total + c * c)
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(~broken, F.lit(False))
    return (
        vectors.withColumn("_anchor", F.coalesce(is_anchor, F.lit(False)))
        .where(usable)
        .select("vec_id", F.col("label").cast("bigint").alias("label"), scaled.alias("x"), squares.alias("squares"), "_anchor")
        .where(F.col("squares") < _LONGEST)
        .select(
            "vec_id",
            "label",
            F.transform("x", lambda c: c.cast("int")).alias("x"),
            F.size("x").alias("dims"),
            F.sqrt("squares").alias("length"),
            F.col("_anchor").alias("anchor"),
        )
    )


def _angles(x: np.ndarray, length: np.ndarray, centres: np.ndarray) -> np.ndarray:
    cosine = x @ centres.T / np.where(length > 0, length, 1)[:, None]
    return np.arccos(np.clip(cosine, -1, 1))


def _directions(anchors: DataFrame) -> dict[int, np.ndarray]:
    """Unit centres of the anchors' clusters by vector length, from a bounded sample."""
    total = anchors.count()
    sample = hashed_share(anchors.where("length > 0"), total, SAMPLE).select("dims", "x").toArrow()
    lengths, centres = sample["dims"].to_numpy(), {}
    for dims in np.unique(lengths).tolist():
        x = matrix(sample["x"].filter(pa.array(lengths == dims)))
        count = round(total * len(x) / len(sample) / MEMBERS)
        found = cluster_centres(x / np.linalg.norm(x, axis=1, keepdims=True), min(MOST_CLUSTERS, max(1, count)))
        size = np.linalg.norm(found, axis=1, keepdims=True)
        centres[dims] = found / np.where(size > 0, size, 1)
    return centres


def _by_length(x: pa.Array, length: pa.Array):
    """Row places, vectors and lengths of each vector length in a batch."""
    dims = np.array([len(v) for v in x], np.int64)
    for d in np.unique(dims).tolist():
        chosen = np.flatnonzero(dims == d)
        yield d, chosen, matrix(x.take(pa.array(chosen))), length.to_numpy()[chosen]


def _joined_cluster(centres: dict[int, np.ndarray]):
    """The cluster that an anchor joins and its angle to the centre.

    Lengths without centres form one cluster whose angle tells nothing.
    """

    @F.arrow_udf("struct<cluster: int, angle: double>")
    def joined(x: pa.Array, length: pa.Array) -> pa.Array:
        cluster, angle = np.zeros(len(x), np.int32), np.full(len(x), np.pi)
        for dims, chosen, rows, sizes in _by_length(x, length):
            if dims in centres:
                apart = _angles(rows, sizes, centres[dims])
                cluster[chosen] = apart.argmin(1)
                angle[chosen] = np.where(sizes > 0, apart.min(1), 0)
        return pa.StructArray.from_arrays([pa.array(cluster), pa.array(angle)], ["cluster", "angle"])

    return joined("x", "length")


def _lists(centres: dict[int, np.ndarray], clusters: dict[int, np.ndarray]):
    """The clusters to whose members a candidate may matter, with the bound on its score.

    ``clusters`` has rows ``(cluster, widest angle, least useful score for a unit anchor)``.
    """

    @F.arrow_udf(_LIST)
    def lists(x: pa.Array, length: pa.Array) -> pa.Array:
        out: list[list[dict]] = [[] for _ in range(len(x))]
        for dims, chosen, rows, sizes in _by_length(x, length):
            if dims not in clusters:
                continue
            number, widest, useful = clusters[dims].T
            if dims in centres:
                apart = _angles(rows, sizes, centres[dims][number.astype(int)]) - widest
            else:
                apart = np.zeros((len(rows), len(number)))
            bound = sizes[:, None] * (np.cos(np.clip(apart - _SLACK, 0, np.pi)) + _SLACK)
            for row, place in zip(*np.nonzero(bound >= useful)):
                out[chosen[row]].append({"cluster": int(number[place]), "bound": float(bound[row, place])})
        return pa.array(out, pa.list_(pa.struct([("cluster", pa.int32()), ("bound", pa.float64())])))

    return lists("x", "length")


class Walk:
    """Anchors of one cluster walking a list that is sorted by falling bound.

    A wish is an anchor (its place in ``owner``) and a range of scores from ``least`` to
    ``most``; it keeps its ``k`` highest-scoring candidates, ties by smaller id.
    """

    def __init__(self, x, labels, ids, owner, least, most, k: int, same_label: bool):
        self.x, self.labels, self.ids, self.k, self.same_label = x, labels, ids, k, same_label
        self.lengths = np.linalg.norm(x, axis=1)
        self.owner, self.least, self.most = owner, least.astype(np.float64), most.astype(np.float64)
        self.last_id = np.full(len(owner), np.iinfo(np.int64).max)
        self.kept = [(np.zeros(0, np.int64), np.zeros(0)) for _ in owner]
        self.steps = 0

    def read(self, x: np.ndarray, labels: np.ndarray, ids: np.ndarray, bound: np.ndarray) -> None:
        open_wishes = np.arange(len(self.owner))
        for start in range(0, len(x), STEP):
            # whoever can't gain from this bound can't gain from any later one
            reach = self.lengths[self.owner[open_wishes]] * bound[start]
            open_wishes = open_wishes[reach + _SLACK >= self.least[open_wishes]]
            if not len(open_wishes):
                return
            self.steps += 1
            part = slice(start, start + STEP)
            self._meet(open_wishes, x[part], labels[part], ids[part])

    def _meet(self, wishes: np.ndarray, x: np.ndarray, labels: np.ndarray, ids: np.ndarray) -> None:
        anchors, place = np.unique(self.owner[wishes], return_inverse=True)
        allowed = (self.labels[anchors][:, None] == labels) == self.same_label
        allowed &= self.ids[anchors][:, None] != ids
        scores = np.where(allowed, self.x[anchors] @ x.T, np.nan)[place]
        least, last = self.least[wishes][:, None], self.last_id[wishes][:, None]
        gains = (scores <= self.most[wishes][:, None]) & ((scores > least) | ((scores == least) & (ids < last)))
        for row in np.flatnonzero(gains.any(1)):
            wish, new = wishes[row], gains[row]
            found = np.append(self.kept[wish][0], ids[new]), np.append(self.kept[wish][1], scores[row, new])
            best = np.lexsort((found[0], -found[1]))[: self.k]
            self.kept[wish] = found[0][best], found[1][best]
            if len(best) == self.k:
                self.last_id[wish], self.least[wish] = self.kept[wish][0][-1], self.kept[wish][1][-1]


def _tile_walk(k: int, same_label: bool):
    def walk(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        columns: list[list] = [[], [], [], []]
        if len(anchors) and len(candidates):
            wishes = anchors["wishes"].combine_chunks()
            each = wishes.value_lengths().to_numpy()
            flat, ids = wishes.flatten(), anchors["vec_id"].to_numpy()
            owner, most = np.repeat(np.arange(len(ids)), each), flat.field("most").to_numpy()
            walking = Walk(
                matrix(anchors["x"]), anchors["label"].to_numpy(), ids, owner,
                flat.field("least").to_numpy(), most, k, same_label,
            )
            bound, others = candidates["bound"].to_numpy(), candidates["vec_id"].to_numpy()
            order = np.lexsort((others, -bound))
            walking.read(
                matrix(candidates["x"])[order], candidates["label"].to_numpy()[order], others[order], bound[order]
            )
            for wish, (found, scores) in enumerate(walking.kept):
                columns[0].append(np.full(len(found), ids[owner[wish]]))
                columns[1].append(np.full(len(found), most[wish]))
                columns[2].append(found)
                columns[3].append(scores.astype(np.int64))
        names = ["anchor_id", "most", "vec_id", "score"]
        return pa.table([pa.array(np.concatenate(c) if c else [], pa.int64()) for c in columns], names=names)

    return walk


def best_in_ranges(
    rows: DataFrame, wishing: DataFrame, centres: dict[int, np.ndarray], k: int, same_label: bool
) -> DataFrame:
    """For every wish of every anchor its ``k`` best rows: ``(anchor_id, most, rank, vec_id, score)``.

    ``wishing`` has the anchors with their ``cluster``, its ``angle`` and ``wishes``, an array of
    score ranges ``(least, most)``. Only rows of the same label count, or only rows of others.
    """
    least = F.array_min(F.transform("wishes", lambda w: w["least"]))
    useful = F.when(F.col("length") > 0, least / F.col("length")).otherwise(F.lit(float("-inf")))
    clusters: dict[int, list] = {}
    per_cluster = wishing.groupBy("dims", "cluster").agg(
        F.max("angle").alias("widest"), F.min(useful).alias("useful"), F.count("*").alias("n")
    )
    sizes = per_cluster.collect()  # one row for each centre
    for r in sizes:
        clusters.setdefault(r["dims"], []).append((r["cluster"], r["widest"], r["useful"]))
    lists = _lists(centres, {d: np.array(c, np.float64) for d, c in clusters.items()})
    listed = rows.select("vec_id", "label", "x", "dims", F.explode(lists).alias("list")).select(
        "vec_id", "label", "x", "dims", "list.*"
    )
    longest = rows.groupBy("dims").agg(F.ceil(F.count("*") / TILE_CANDIDATES).cast("int").alias("parts"))
    pieces = per_cluster.select("dims", "cluster", F.ceil(F.col("n") / TILE_ANCHORS).cast("int").alias("pieces"))
    grid = F.broadcast(pieces.join(longest, "dims"))  # one row for each centre
    hashed, tile = F.xxhash64("vec_id"), ["dims", "cluster", "part", "piece"]

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    candidates = (
        listed.join(grid, ["dims", "cluster"])
        .withColumn("part", F.pmod(hashed, F.col("parts")).cast("int"))
        .select("dims", "cluster", "part", every("pieces").alias("piece"), "vec_id", "label", "x", "bound")
    )
    anchors = (
        wishing.join(grid, ["dims", "cluster"])
        .withColumn("piece", F.pmod(hashed, F.col("pieces")).cast("int"))
        .select("dims", "cluster", every("parts").alias("part"), "piece", "vec_id", "label", "x", "wishes")
    )
    found = (
        anchors.groupBy(*tile).cogroup(candidates.groupBy(*tile)).applyInArrow(_tile_walk(k, same_label), _FOUND)
    )
    return top_k(found, ["anchor_id", "most"], [F.col("score").desc(), F.col("vec_id")], k)


def _first_wishes(anchors: DataFrame, rows: DataFrame, total: int, k: int) -> DataFrame:
    """Each anchor with the score that its ``k`` th best row of a bounded sample reaches."""
    sample = hashed_share(rows, total, SAMPLE).select("vec_id", "label", "dims", "x").toArrow()
    lengths, known = sample["dims"].to_numpy(), {}
    for dims in np.unique(lengths).tolist():
        part = sample.filter(pa.array(lengths == dims))
        known[dims] = part["vec_id"].to_numpy(), part["label"].to_numpy(), matrix(part["x"])

    @F.arrow_udf("bigint")
    def reached(ids: pa.Array, labels: pa.Array, x: pa.Array, length: pa.Array) -> pa.Array:
        least = np.full(len(x), -_ANY)
        for dims, chosen, rows, _ in _by_length(x, length):
            if dims in known:
                others, kinds, points = known[dims]
                own_ids, own_labels = ids.to_numpy()[chosen], labels.to_numpy()[chosen]
                for place, own, label, row in zip(chosen, own_ids, own_labels, rows):
                    scores = points[(kinds == label) & (others != own)] @ row
                    if len(scores) >= k:
                        least[place] = np.partition(scores, -k)[-k]
        return pa.array(least, pa.int64())

    wish = F.struct(reached("vec_id", "label", "x", "length").alias("least"), F.lit(_ANY).alias("most"))
    return anchors.withColumn("wishes", F.array(wish))


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
) -> DataFrame:
    """The hardest negatives for every anchor and each of its positives.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; further columns are ignored, and
    ``is_anchor`` marks the anchors among its rows. A score is the inner product of two vectors on
    a grid of 1/256. An anchor's positives are its ``positives`` best other rows of the same label.
    Negatives have another label and between ``least_percent`` per cent and all of the positive's
    score; the best ``negatives`` return, numbered from 1, ties by smaller ``vec_id``:
    ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Rows without an id or label take no part, nor do null vectors, those with a null or non-finite
    component, and those over 370,000 long, whose scores wouldn't be exact. Only vectors of equal
    length meet. Positives with a negative score have no negatives. A repeated row counts each time
    as a candidate; of anchors with one id, the one with the smallest label and vector counts.
    """
    rows = store(prepare(vectors, is_anchor), "hard_negatives")
    anchors = rows.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "x", "dims", "length")).alias("own"))
    anchors = store(anchors.select("vec_id", "own.*"), "anchors")
    centres = _directions(anchors)
    anchors = anchors.withColumn("place", _joined_cluster(centres)).select(
        "vec_id", "label", "x", "dims", "length", "place.*"
    )
    first = _first_wishes(anchors, rows, rows.count(), positives)
    near = store(
        best_in_ranges(rows, first, centres, positives, True).select(
            "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
        ),
        "positives",
    )
    # the least whole score that reaches the share: the share rounded up
    least = F.expr(f"positive_score - {100 - least_percent} * positive_score div 100")
    wishes = near.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_set(F.struct(least.alias("least"), F.col("positive_score").alias("most"))).alias("wishes")
    )
    far = best_in_ranges(rows, anchors.join(wishes, "vec_id"), centres, negatives, False)
    return near.join(
        far.select(
            "anchor_id",
            F.col("most").alias("positive_score"),
            "rank",
            F.col("vec_id").alias("negative_id"),
            F.col("score").alias("negative_score"),
        ),
        ["anchor_id", "positive_score"],
    ).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
