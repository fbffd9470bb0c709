"""Shared steps for embedding vectors: which ones count, samples, and cluster centres."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SLICES = 1_000_000


def usable(embedding: Column) -> Column:
    """True for vectors with finite components only that aren't all zero."""
    broken = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    filled = F.exists(embedding, lambda x: x != 0)
    return F.coalesce((F.size(embedding) > 0) & ~broken & filled, F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array, dtype: type = np.float64) -> np.ndarray:
    """A list column whose lists are equally long and free of nulls, as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(dtype)
    return flat.reshape(len(column), -1)


def hashed_share(rows: DataFrame, total: int, most: int) -> DataFrame:
    """About ``most`` of ``total`` rows, chosen by a hash of ``vec_id``."""
    if total <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(_SLICES)) < int(_SLICES * most / total))


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    d = (a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * a @ b.T
    return np.maximum(d, 0)


def cluster_centres(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """K-means centres of a sample; fewer than ``count`` if the sample has fewer points."""
    points = np.unique(points, axis=0)
    rng = np.random.default_rng(7)
    centres = points[rng.permutation(len(points))[:count]]
    for _ in range(rounds):
        nearest = squared_distances(points, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=len(centres))
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres
