"""Bounded training samples and small models shared by the text classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOLDS = 5
LONGEST_TRAINING_TEXT = 50_000
_SLICES = 1_000_000


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents that no classifier learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def labelled_sample(
    docs: DataFrame, labels: DataFrame, target: str, per_class: int
) -> dict[int, list[str]]:
    """Up to ``per_class`` training texts of each class, in a repeatable random order.

    The rows are chosen among the labels alone, so documents are only joined with a small
    table. Held-out rows, null labels and texts over ``LONGEST_TRAINING_TEXT`` characters
    are left out. This bound is for learning only: every document is scored whole.
    """
    known = labels.where(F.col(target).isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", target)
    likely = F.lit(False)
    for row in known.groupBy(target).count().collect():
        # half as many again as needed, so that the ordering below sees a bounded number of rows
        share = int(_SLICES * min(1.0, 1.5 * per_class / row["count"])) + 1
        slice_ = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(_SLICES))
        likely = likely | ((F.col(target) == row[target]) & (slice_ < share))
    order = Window.partitionBy(target).orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        known.where(likely)
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= per_class)
    )
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .where(F.length("text") <= LONGEST_TRAINING_TEXT)
        .select(target, "place", "text")
        .collect()
    )
    rows.sort(key=lambda r: (r["place"], r["text"]))
    return {c: [r["text"] for r in rows if r[target] == c] for c in (0, 1)}


@dataclass(frozen=True)
class QuadraticLogit:
    """Logistic regression on standardised features, their squares and products."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @staticmethod
    def _expand(x: np.ndarray) -> np.ndarray:
        products = [x[:, i] * x[:, j] for i in range(x.shape[1]) for j in range(i, x.shape[1])]
        return np.column_stack([np.ones(len(x)), x, *products])

    def predict(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.mean) / self.scale, -4, 4)
        return 1 / (1 + np.exp(-np.clip(self._expand(x) @ self.weights, -30, 30)))

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> QuadraticLogit:
        mean, scale = features.mean(0), features.std(0) + 1e-9
        z = cls._expand(np.clip((features - mean) / scale, -4, 4))
        w = np.zeros(z.shape[1])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
            hessian = (z * (p * (1 - p))[:, None]).T @ z + ridge * np.eye(len(w))
            w = w + np.linalg.solve(hessian, z.T @ (labels - p) - ridge * w)
        return cls(mean, scale, w)
