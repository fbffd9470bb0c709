"""Document quality by compression with two dictionaries.

One zstandard dictionary is built from good and one from bad labelled texts. Text that
resembles the good ones compresses smaller with the first dictionary, junk with the
second. Texts are cut at line ends into short segments, so that every part of a long text
is measured against the dictionaries and not against the text before it. The normalised
size differences, with the compressed share of the text (repetition compresses far below
prose with either dictionary), become a probability through a calibration fitted on
labelled texts that built neither dictionary.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textgraph.llm.training import QuadraticLogit, labelled_sample

SEGMENT_LEAST, SEGMENT_MOST = 64, 512
DICTIONARY_BYTES = 32_768
TRAINING_TEXTS = 2_000
KEEP_FROM = 0.3


def segments(text: str | None) -> list[bytes]:
    """Whole lines joined up to ``SEGMENT_LEAST`` bytes, long ones cut at ``SEGMENT_MOST``."""
    out, start, data = [], 0, (text or "").encode()
    while start < len(data):
        end = data.find(b"\n", start + SEGMENT_LEAST - 1, start + SEGMENT_MOST)
        end = end + 1 if end >= 0 else start + SEGMENT_MOST
        out.append(data[start:end])
        start = end
    return out or [b""]


def _dictionary(texts: list[str]) -> bytes:
    pieces = [s for t in texts for s in segments(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: take it as it is
        return b"".join(pieces)[-DICTIONARY_BYTES:]


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and their calibration; without one every text scores 0.5."""

    good: bytes = b""
    bad: bytes = b""
    calibration: QuadraticLogit | None = None

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        return [
            zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d))
            for d in (self.good, self.bad)
        ]

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_compressors"}

    def features(self, text: str | None) -> tuple[float, ...]:
        parts = segments(text)
        size = np.array([len(p) for p in parts], float) + 1
        good, bad = (np.array([len(c.compress(p)) for p in parts]) for c in self._compressors)
        apart, both = good - bad, good + bad
        return (
            apart.sum() / both.sum(),
            (apart / both).max(),
            (apart / both * size).sum() / size.sum(),
            good.sum() / (size.sum() + 8),
            (good / (size + 8)).min(),
            np.log(size.sum()),
        )

    def score(self, texts: list[str | None]) -> np.ndarray:
        if self.calibration is None or not texts:
            return np.full(len(texts), 0.5)
        return self.calibration.predict(np.array([self.features(t) for t in texts]))


def fit_quality(good: list[str], bad: list[str]) -> QualityModel:
    """Build the dictionaries from every other text and calibrate on the rest."""
    if min(len(good), len(bad)) < 2:
        return QualityModel()
    model = QualityModel(_dictionary(good[::2]), _dictionary(bad[::2]))
    rest = [*good[1::2], *bad[1::2]]
    labels = np.repeat([1.0, 0.0], [len(good[1::2]), len(bad[1::2])])
    features = np.array([model.features(t) for t in rest])
    return QualityModel(model.good, model.bad, QuadraticLogit.fit(features, labels))


def train_quality(docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_TEXTS) -> QualityModel:
    """Learn from at most ``per_class`` labelled texts of each class (1 is good)."""
    sample = labelled_sample(docs, labels, "quality", per_class)
    return fit_quality(sample[1], sample[0])


def quality_score(model: QualityModel, text: Column) -> Column:
    """Probability that each text is good, from 0 to 1.

    Null and empty texts are measured as one empty segment and score like the shortest
    texts. Equal texts have equal scores.
    """

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts.to_pylist()), pa.float64())

    return score(text)
