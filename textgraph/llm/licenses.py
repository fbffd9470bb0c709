"""Licence scans: passages compared with licence templates by Dice coefficient.

Texts and templates are normalised to lower-case words. An inverted index from word pair to
template marks where a text shares pairs with a template; marks close together form a run. A run
that shares too few pairs can't reach the least coefficient, which rules most templates out. In
the others parts are tried from every place where shared pairs or the template's own words begin,
up to the size at which the coefficient can't be reached any more, so words around a notice don't
hide it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textgraph.llm.license_texts import TEMPLATES

LEAST_DICE = 0.8
_WORD = re.compile(r"[^\W_]+")


class Match(NamedTuple):
    """A licence passage by code points, the end exclusive."""

    license: str
    dice: float
    start: int
    end: int


def _words(text: str) -> list[str]:
    """Lower-cased after the split: lower case can be longer, and would then split a word."""
    return [w.lower() for w in _WORD.findall(text)]


class LicenseIndex:
    """Word pairs of all templates, by pair."""

    def __init__(self, templates: Sequence[tuple[str, str]] = TEMPLATES, least: float = LEAST_DICE):
        self.templates, self.least = tuple(templates), least

    def __getstate__(self) -> dict:
        return {"templates": self.templates, "least": self.least}

    @cached_property
    def pairs(self) -> list[set[tuple[str, str]]]:
        words = [_words(text) for _, text in self.templates]
        return [set(zip(w, w[1:])) for w in words]

    @cached_property
    def openings(self) -> list[tuple[str, ...]]:
        return [tuple(_words(text)[:2]) for _, text in self.templates]

    @cached_property
    def by_pair(self) -> dict[tuple[str, str], list[int]]:
        index = defaultdict(list)
        for n, pairs in enumerate(self.pairs):
            for pair in pairs:
                index[pair].append(n)
        return dict(index)

    @cached_property
    def words(self) -> set[str]:
        return {w for pair in self.by_pair for w in pair}

    def _passages(self, words: list[str], marks: list[int]) -> list[tuple[int, float, int, int, int]]:
        """Passages as (shared pairs, Dice coefficient, template, first word, end word)."""
        places = defaultdict(list)
        for i in marks:
            for n in self.by_pair.get((words[i], words[i + 1]), ()):
                places[n].append(i)
        found = []
        for n, own in places.items():
            # a passage has at least the pairs it shares
            least = self.least * len(self.pairs[n]) / (2 - self.least) - 1e-9
            if len(own) < least:
                continue
            start = 0
            for i in range(1, len(own) + 1):
                if i < len(own) and not self._parted(words, n, own[i - 1], own[i]):
                    continue
                run = own[start:i]
                start = i
                if len(run) >= least and len({(words[x], words[x + 1]) for x in run}) >= least:
                    found += self._parts(words, n, run[0], run[-1])
        return found

    def _longest(self, n: int) -> int:
        """The number of different pairs up to which a passage can still reach the coefficient."""
        return int(len(self.pairs[n]) * (2 - self.least) / self.least + 1e-9)

    def _parted(self, words: list[str], n: int, one: int, other: int) -> bool:
        """True if so many pairs lie between two shared ones that no passage holds both."""
        most = self._longest(n)
        return other - one > most and len(set(zip(words[one + 1 : other], words[one + 2 : other + 1]))) > most

    def _parts(self, words: list[str], n: int, first: int, last: int) -> list[tuple[int, float, int, int, int]]:
        """The best passage from each beginning between the pairs at ``first`` and ``last``.

        A pair whose predecessor is shared too is no beginning, as the longer passage is at least
        as good, unless the template opens with it: there a second copy may follow the first.
        """
        pairs, found = self.pairs[n], []
        most = self._longest(n)
        following: dict[tuple[str, str], int] = {}  # the next place of each pair, the nearest last
        for i in range(last, first - 1, -1):
            pair = words[i], words[i + 1]
            following.pop(pair, None)
            following[pair] = i
            inside = i > first and (words[i - 1], words[i]) in pairs
            if pair not in pairs or (inside and pair != self.openings[n]):
                continue
            shared, best = 0, (0.0, 0, 0)
            for size, other in enumerate(islice(reversed(following), most), 1):
                if other in pairs:
                    shared += 1
                    best = max(best, (2 * shared / (size + len(pairs)), shared, following[other] + 2))
            if best[0] >= self.least - 1e-12:
                found.append((best[1], best[0], n, i, best[2]))
        return found

    def scan(self, text: str | None) -> list[Match]:
        """Licence passages of a whole text, in text order.

        Where passages overlap, the one that shares the most pairs with its template stays, so a
        short notice inside a longer one doesn't replace it.
        """
        words, known = _words(text or ""), self.words
        hits = [i for i, w in enumerate(words) if w in known]
        marks = [i for i, j in zip(hits, hits[1:]) if j == i + 1]
        found = self._passages(words, marks)
        if not found:
            return []
        taken: list[tuple[int, int, int, float]] = []
        for _, dice, n, first, end in sorted(found, key=lambda x: (-x[0], -x[1], *x[2:])):
            place = bisect_left(taken, (first,))
            free = place == 0 or taken[place - 1][1] <= first
            if free and (place == len(taken) or end <= taken[place][0]):
                taken.insert(place, (first, end, n, dice))
        spans = [m.span() for m in _WORD.finditer(text)]
        return [
            Match(self.templates[n][0], dice, spans[first][0], spans[end - 1][1])
            for first, end, n, dice in taken
        ]


def scan_licenses(docs: DataFrame, index: LicenseIndex | None = None) -> DataFrame:
    """Licences of every document: ``(doc_id, licenses, passages)``.

    ``docs`` has ``doc_id`` and ``text``; further columns are ignored. ``licenses`` lists the
    distinct names in order; ``passages`` holds name, coefficient and place of each passage.
    Documents without any, also null texts, have empty lists.
    """
    finder = index or LicenseIndex()
    kinds = [("license", pa.string()), ("dice", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]
    passages = T._parse_datatype_string("array<struct<license:string,dice:double,start:bigint,end:bigint>>")

    @F.arrow_udf(passages)
    def scan(texts: pa.Array) -> pa.Array:
        found = [[m._asdict() for m in finder.scan(t)] for t in texts.to_pylist()]
        return pa.array(found, pa.list_(pa.struct(kinds)))

    found = docs.select("doc_id", scan("text").alias("passages"))
    return found.select("doc_id", F.array_distinct("passages.license").alias("licenses"), "passages")
