"""Whitening of embedding vectors: decorrelated components of unit variance.

Vectors are rounded down to a grid of 1/256, so that sums over them are exact, and each distinct
vector counts once. Executors add up the centred products of every pair of dimensions; only these
sums reach the driver, whose number depends on the dimensions alone. There a pivoted Cholesky
factorisation turns the scatter into a triangular factor, and one-sided Jacobi rotations make the
factor's columns orthogonal. Their squared lengths are then the eigenvalues, and the columns at
unit length are the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textgraph.llm.vectors import matrix
from textgraph.sources.sinks import store

COMPONENTS = 4
GRID = 256
_LARGEST = 2**31 - 1
_MOST_SWEEPS = 40
_EPS = np.finfo(np.float64).eps
_RESULT = (
    "array<struct<component: int, n: bigint, deviation: bigint, whitened: double, "
    "explained: double, identity_error: double>>"
)


class Whitening(NamedTuple):
    """What is learned from the vectors of one length."""

    n: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    total: float

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.components / np.sqrt(self.eigenvalues)


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """A factor ``l`` with ``l @ l.T`` equal to ``a``, with as many columns as ``a`` has rank.

    Up to the order of its rows the factor is lower triangular.
    """
    size = len(a)
    factor, rest, free = np.zeros((size, size)), np.diag(a).astype(np.float64), np.ones(size, bool)
    least = size * _EPS * rest.max(initial=0.0)
    for step in range(size):
        pivot = int(np.where(free, rest, -np.inf).argmax())
        if rest[pivot] <= least:
            return factor[:, :step]
        known = factor[free, :step] @ factor[pivot, :step]
        factor[free, step] = (a[free, pivot] - known) / np.sqrt(rest[pivot])
        rest = rest - factor[:, step] ** 2
        free[pivot] = False
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` with its columns rotated against each other until all are orthogonal.

    Every step rotates disjoint pairs of columns, so that half of all columns turn at once.
    """
    columns = factor.T.copy()
    if len(columns) % 2:
        columns = np.vstack([columns, np.zeros(columns.shape[1])])
    count = len(columns)
    order = np.arange(count)
    for _ in range(_MOST_SWEEPS):
        turned = False
        for _ in range(count - 1):
            p, q = order[: count // 2], order[: count // 2 - 1 : -1]
            a, b = columns[p], columns[q]
            aa, bb, ab = (a * a).sum(1), (b * b).sum(1), (a * b).sum(1)
            slanted = np.abs(ab) > _EPS * np.sqrt(a.shape[1]) * np.sqrt(aa * bb)
            if slanted.any():
                turned = True
                p, q, a, b = p[slanted], q[slanted], a[slanted], b[slanted]
                ratio = (bb - aa)[slanted] / (2 * ab[slanted])
                tangent = np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio))
                cosine = (1 / np.hypot(1, tangent))[:, None]
                sine = cosine * tangent[:, None]
                columns[p], columns[q] = cosine * a - sine * b, sine * a + cosine * b
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if not turned:
            break
    return columns.T


def eigen(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positive eigenvalues of a scatter matrix, largest first, and their unit eigenvectors."""
    columns = orthogonal_columns(pivoted_cholesky(scatter))
    values = (columns**2).sum(0)
    order = [i for i in np.argsort(-values, kind="stable") if values[i] > 0]
    return values[order], columns[:, order] / np.sqrt(values[order])


def _whole(embedding: Column) -> Column:
    """True for vectors without null or non-finite entries."""
    broken = F.exists(embedding, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce(~broken, F.lit(False))


def on_grid(embedding: Column) -> Column:
    """Entries rounded down to whole multiples of 1/``GRID``, as those multiples."""
    scaled = F.transform(embedding, lambda c: F.floor(c.cast("double") * GRID))
    return F.transform(scaled, lambda c: F.greatest(F.least(c, F.lit(_LARGEST)), F.lit(-_LARGEST)).cast("int"))


def _sums(fit: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[int, np.ndarray]:
    """For each vector length, ``measure`` of all vectors of that length, added up.

    ``measure`` turns a block of vectors into a row of sums. Each task sends one row of sums.
    """
    arrow = pa.int64() if kind == "bigint" else pa.float64()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths = batch["dims"].to_numpy()
            for dims in np.unique(lengths).tolist():
                rows = matrix(batch["x"].filter(pa.array(lengths == dims)), np.int64)
                part = measure(rows)
                totals[dims] = totals[dims] + part if dims in totals else part
        for dims, total in totals.items():
            places = [np.full(len(total), dims), np.arange(len(total))]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(p, pa.int64()) for p in places), pa.array(total, arrow)], ["dims", "place", "value"]
            )

    parts = fit.mapInArrow(add, f"dims bigint, place bigint, value {kind}")
    found = parts.groupBy("dims", "place").agg(F.sum("value").alias("value")).toArrow()
    lengths, places, values = (found[c].to_numpy() for c in ("dims", "place", "value"))
    return {
        dims: values[lengths == dims][np.argsort(places[lengths == dims])]
        for dims in np.unique(lengths).tolist()
    }


def fit_whitening(fit: DataFrame, most: int = COMPONENTS) -> dict[int, Whitening]:
    """The first ``most`` components of the rows of ``fit``, by vector length.

    ``fit`` has distinct whole-number vectors ``x`` and their length ``dims``. A length whose
    vectors are all equal has no component.
    """
    sums = _sums(fit, lambda x: np.append(x.sum(0), len(x)), "bigint")

    def products(x: np.ndarray) -> np.ndarray:
        total = sums[x.shape[1]]
        centred = x - total[:-1] / total[-1]
        return (centred.T @ centred)[np.triu_indices(x.shape[1])]

    models = {}
    for dims, upper in _sums(fit, products, "double").items():
        scatter = np.zeros((dims, dims))
        scatter[np.triu_indices(dims)] = upper
        scatter = scatter + np.triu(scatter, 1).T
        values, components = eigen(scatter)
        n = int(sums[dims][-1])
        models[dims] = Whitening(
            n, sums[dims][:-1], values[:most] / n, components[:, :most], float(np.trace(scatter)) / n
        )
    return models


def identity_errors(fit: DataFrame, models: dict[int, Whitening]) -> dict[int, float]:
    """How far the measured covariance of the whitened vectors is from the identity, at most."""

    def products(x: np.ndarray) -> np.ndarray:
        white = models[x.shape[1]].project(x)
        return np.concatenate([white.sum(0), (white.T @ white).ravel()])

    errors = {}
    for dims, total in _sums(fit, products, "double").items():
        n, k = models[dims].n, len(models[dims].eigenvalues)
        mean = total[:k] / n
        covariance = total[k:].reshape(k, k) / n - np.outer(mean, mean)
        errors[dims] = float(np.abs(covariance - np.eye(k)).max(initial=0.0))
    return errors


def _deviations(model: Whitening, x: np.ndarray) -> list[int | None]:
    """Sum over dimensions of ``(n * x - sum)`` squared; null where a bigint can't hold it."""
    reach = model.n * int(np.abs(x).max(initial=0)) + int(np.abs(model.sums).max(initial=0))
    kind = np.int64 if reach**2 * max(1, x.shape[1]) < 2**63 else object
    apart = x.astype(kind) * model.n - model.sums.astype(kind)
    return [int(d) if d < 2**63 else None for d in (apart * apart).sum(1)]


def whiten(vectors: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """Every vector's place along the first ``most`` components, one row for each component.

    ``vectors`` has ``vec_id`` and ``embedding``; further columns are ignored. Returns
    ``(vec_id, component, n, deviation, whitened, explained, identity_error)``: the number of
    distinct vectors, the exact squared distance from their mean times ``n`` squared, the
    whitened coordinate, the component's share of the variance, and the largest error of the
    whitened covariance.

    Null vectors and those with a null or non-finite entry are left out. Repeated vectors count
    once in the fit, and each gets its rows. Vectors of different lengths are whitened apart.
    Where fewer components have any variance, fewer rows return: none if all vectors are equal.
    Entries beyond 2^31 grid steps count as that.
    """
    rows = vectors.where(_whole(F.col("embedding"))).select("vec_id", on_grid(F.col("embedding")).alias("x"))
    fit = store(rows.where(F.size("x") > 0).select("x").distinct().withColumn("dims", F.size("x").cast("long")), "whitening")
    models = fit_whitening(fit, most)
    errors = identity_errors(fit, models)

    @F.arrow_udf(_RESULT)
    def coordinates(column: pa.Array) -> pa.Array:
        lengths = np.array([len(x) for x in column])
        out: list[list[dict]] = [[] for _ in lengths]
        for dims in set(lengths.tolist()) & set(models):
            model, chosen = models[dims], np.flatnonzero(lengths == dims)
            x = matrix(column.take(pa.array(chosen)), np.int64)
            explained = (model.eigenvalues / model.total).tolist() if model.total > 0 else []
            for place, deviation, white in zip(chosen, _deviations(model, x), model.project(x).tolist()):
                out[place] = [
                    {
                        "component": i + 1,
                        "n": model.n,
                        "deviation": deviation,
                        "whitened": w,
                        "explained": e,
                        "identity_error": errors[dims],
                    }
                    for i, (w, e) in enumerate(zip(white, explained))
                ]
        return pa.array(out, pa.list_(_ARROW_RESULT))

    return rows.select("vec_id", F.explode(coordinates(F.col("x"))).alias("found")).select("vec_id", "found.*")


_ARROW_RESULT = pa.struct(
    [
        ("component", pa.int32()),
        ("n", pa.int64()),
        ("deviation", pa.int64()),
        ("whitened", pa.float64()),
        ("explained", pa.float64()),
        ("identity_error", pa.float64()),
    ]
)
