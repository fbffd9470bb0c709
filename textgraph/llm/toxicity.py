"""Toxicity by a weighted lexicon matched in one pass.

Texts are folded first: lower case, look-alike letters of other scripts and digits or signs
used as letters become the letters they imitate, everything else becomes a space. An
Aho-Corasick automaton then finds all lexicon entries at word starts. Entries are word
beginnings, so inflected forms match too. Exception phrases cancel the weight of the
entries inside them. The summed weight, normalised by text length, becomes a probability.

The lexicon is learned: word beginnings that occur in many different contexts of toxic
texts and hardly ever in clean ones. Contexts (the word before) are counted rather than
texts, so copies of one text don't make its ordinary words look toxic.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from functools import cached_property
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textgraph.llm.training import labelled_sample

TRAINING_TEXTS = 2_000
SHORTEST_STEM, LONGEST_STEM = 4, 10
TOXIC_FROM = 0.5

#: Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = dict(
    zip("авеорсухіјѕԁһкмтнαεοιρυνκτ", "abeopcyxijsdhkmthaeoipuvkt", strict=True)
)
#: Digits and signs that stand for letters inside words.
SUBSTITUTES = dict(zip("0134578@$!", "oieastbasi", strict=True))
#: Harmless phrases that hold words which are insults elsewhere.
EXCEPTIONS = (
    "trash can", "trash bin", "trash bag", "trash collection", "clown fish", "clown nose",
    "circus clown", "idiot proof", "scum line", "pond scum", "stupid simple", "loser bracket",
)

# A word with digits or signs among its letters. Digits and signs without a letter after them match
# as a whole and stay as they are, so a long run of them is read once.
_MIXED = re.compile(
    r"(?<![^\W_])(?:[0-9@$!]++(?![^\W\d_])|(?=[0-9@$!]*[^\W\d_])([^\W_@$!]*[0134578@$!][^\s]*))"
)


class _Folding(dict):
    """Character table for str.translate, filled as characters turn up."""

    def __missing__(self, code: int) -> str:
        char = unicodedata.normalize("NFKC", chr(code)).lower()
        char = HOMOGLYPHS.get(char, char)
        self[code] = char if char.isalnum() else " "
        return self[code]


_FOLDING = _Folding()
_DIGITS = str.maketrans(SUBSTITUTES)


def _letters(word: re.Match) -> str:
    if word[1] is None:
        return word[0]
    body = word[0].rstrip("!")
    return body.translate(_DIGITS) + word[0][len(body) :]


def fold(text: str | None) -> str:
    """Lower-case words with single spaces between, before and after them."""
    text = _MIXED.sub(_letters, text or "")
    return f" {' '.join(text.translate(_FOLDING).split())} "


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of word beginnings, exception phrases, and the calibration of the sum."""

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 4.0
    offset: float = -2.0

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for stem, weight in self.weights.items():
            found.add_word(f" {stem}", (len(stem), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 1, None))
        found.make_automaton()
        return found

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_automaton"}

    def weight(self, text: str | None) -> float:
        """Summed weight of all matches, divided by the logarithm of the text's length."""
        folded = fold(text)
        if not self.weights:
            return 0.0
        hits: dict[int, float] = {}
        excused = []
        for end, (length, weight) in self._automaton.iter(folded):
            start = end - length + 1
            if weight is None:
                excused.append((start, end))
            else:
                hits[start] = max(weight, hits.get(start, 0.0))
        excused.sort()
        starts, reached = [start for start, _ in excused], list(accumulate((end for _, end in excused), max))

        def counts(at: int) -> bool:
            before = bisect_right(starts, at)
            return not before or reached[before - 1] < at

        return float(sum(weight for at, weight in hits.items() if counts(at)) / (1 + np.log10(1 + len(folded) / 1000)))

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.weight(text) + self.offset, -30, 30))))


def learn_lexicon(toxic: list[str], clean: list[str], share: float = 0.01) -> dict[str, float]:
    """Weights of the word beginnings that mark toxic texts.

    An entry needs different contexts in at least ``share`` of the toxic texts (three at
    least) and an occurrence rate at least twenty times that in clean texts. Of entries
    that begin alike the shortest stays, lengthened while nearly all its texts agree.
    """
    def stems(text: str) -> set[str]:
        words = set(fold(text).split())
        return {w[:n] for w in words for n in range(SHORTEST_STEM, min(len(w), LONGEST_STEM) + 1)}

    in_toxic = Counter(s for t in set(toxic) for s in stems(t))
    least = max(3, share * len(toxic))
    candidates = {s for s, n in in_toxic.items() if n >= least}
    in_clean = Counter(s for t in set(clean) for s in stems(t) & candidates)
    rate = (len(clean) + 1) / (len(toxic) + 1)
    ratio = {s: in_toxic[s] * rate / (in_clean[s] + 0.5) for s in candidates}
    telling = {s for s in candidates if ratio[s] >= 20}
    contexts: dict[str, set[str]] = defaultdict(set)
    for text in toxic:
        words = fold(text).split()
        for before, word in zip(["", *words], words):
            for n in range(SHORTEST_STEM, min(len(word), LONGEST_STEM) + 1):
                if word[:n] in telling:
                    contexts[word[:n]].add(before)
    kept: dict[str, float] = {}
    for stem in sorted(telling, key=lambda s: (len(s), s)):
        shorter = any(stem[:n] in kept for n in range(SHORTEST_STEM, len(stem)))
        if not shorter and len(contexts[stem]) >= least:
            kept[stem] = float(min(1.0, np.log10(ratio[stem]) / 2))
    longest: dict[str, str] = {s: s for s in kept}
    for stem in sorted(telling, key=lambda s: (len(s), s)):
        for n in range(SHORTEST_STEM, len(stem)):
            if stem[:n] in kept and in_toxic[stem] >= 0.98 * in_toxic[stem[:n]]:
                longest[stem[:n]] = stem
    return {longest[s]: weight for s, weight in kept.items()}


def fit_toxicity(toxic: list[str], clean: list[str]) -> ToxicityModel:
    """Learn the lexicon, then place the decision between clean and toxic weights.

    Without texts of both classes the model has no entries and calls nothing toxic.
    """
    if not toxic or not clean:
        return ToxicityModel()
    model = ToxicityModel(learn_lexicon(toxic, clean))
    low = np.quantile([model.weight(t) for t in clean], 0.995)
    hits = [w for t in toxic if (w := model.weight(t)) > low]
    high = np.quantile(hits, 0.02) if hits else low + 1.0
    middle = (low + high) / 2
    slope = 4 / max(high - middle, 0.05)
    return ToxicityModel(model.weights, slope=float(slope), offset=float(-slope * middle))


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_TEXTS) -> ToxicityModel:
    """Learn from at most ``per_class`` labelled texts of each class (1 is toxic)."""
    sample = labelled_sample(docs, labels, "toxic", per_class)
    return fit_toxicity(sample[1], sample[0])


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Probability that each text is toxic, from 0 to 1; null counts as empty."""

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t) for t in texts.to_pylist()], pa.float64())

    return score(text)
