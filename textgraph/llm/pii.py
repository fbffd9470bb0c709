"""Personal data in texts: email addresses, IP addresses, card and phone numbers.

Exact patterns find the regular forms. A character-level bidirectional LSTM with CRF
transitions (``tagger``) adds disguised ones, such as ``name [at] host [dot] org``, ``name at
host dot org`` or a phone number without its plus. It learns from the spans that the patterns
find in a sample of texts, from disguised copies of the same spans, and from prose that looks
alike, such as ``look at polka dot dresses``.

The tagger reads overlapping windows. What they find in one text is reconciled over the whole
text: pieces of one kind that overlap are united, and of conflicting spans the longest set wins.
Every span it may add holds a digit, an ``@``, an opening bracket or the word ``at``, so it
doesn't read windows without any.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textgraph.llm.tagger import Tagger

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 64, 32
TRAINING_TEXTS, EXAMPLES_PER_TEXT, SAID_EXAMPLES = 10_000, 24, 3_000
HIDDEN, TRAINING_STEPS = 16, 500
_MARKS = re.compile(r"[0-9@\[(]")
_SAID_AT = re.compile(r"\s[aA][tT]\s")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Common last parts of host names. Addresses in words are taught with these and the sample's own.
ENDINGS = ("com", "org", "net", "edu", "gov", "info", "io", "ai", "de", "fr", "es", "it", "nl", "uk", "eu", "ch")
#: The shape of an address in words. Whether one is meant is up to the tagger.
_SAID_EMAIL = re.compile(
    r"[a-z0-9._%+-]+(?:\sdot\s[a-z0-9._%+-]+)*\sat\s(?:[a-z0-9-]+\sdot\s)+[a-z]{2,}", re.IGNORECASE
)
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_AT = re.compile(r"@|\bat\b", re.IGNORECASE)
_WORD = re.compile(r"[A-Za-z]{2,}")
_CLASSED = " \n.@+-()_%:/,='\"[]"
_CLASSES = np.zeros(128, np.int64)
_CLASSES[[ord(c) for c in "abcdefghijklmnopqrstuvwxyz"]] = range(1, 27)
_CLASSES[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = range(1, 27)
_CLASSES[[ord(c) for c in "0123456789"]] = 27
_CLASSES[[ord(c) for c in _CLASSED]] = range(28, 28 + len(_CLASSED))
_SIGN_WORD = re.compile(r"\b(?:(at)|dot)\b", re.IGNORECASE)
N_CLASSES, N_LABELS = 30 + len(_CLASSED), 1 + 2 * len(KINDS)


class Span(NamedTuple):
    """A kind (its place in ``KINDS``) and code point positions, the end exclusive."""

    kind: int
    start: int
    end: int


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * d, 10)) for d in values[1::2]]) % 10 == 0


def _is_ip(parts: list[str]) -> bool:
    return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts)


def pattern_spans(text: str) -> list[Span]:
    """All regular spans: leftmost and not overlapping within a kind, by kind, then start.

    Every pattern is read in time proportional to the text, also on runs of a million digits.
    """
    found, floor = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > floor and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append(Span(0, start, m.end()))
            floor = m.end()
    found += [Span(1, *m.span()) for m in _IP.finditer(text) if _is_ip(m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(Span(2, *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append(Span(3, *m.span()))
    return found


def _plausible(kind: int, piece: str) -> bool:
    """Whether what the tagger found can be of its kind at all."""
    groups = [g for g in _NOT_DIGIT.split(piece) if g]
    digits = "".join(groups)
    if kind == 0:
        if not any(c in piece for c in "@[("):
            return bool(_SAID_EMAIL.fullmatch(piece))
        return bool(_AT.search(piece)) and ("." in piece or "dot" in piece.lower())
    if kind == 1:
        return _is_ip(groups) and len(_NOT_DIGIT.sub("", piece)) >= 4
    if kind == 2:
        return 13 <= len(digits) <= 19 and _luhn(digits)
    return 9 <= len(digits) <= 15 and 2 <= len(groups) <= 6 and not any(c.isalpha() for c in piece)


def character_classes(text: str) -> np.ndarray:
    """The tagger's input: letters without case, digits as one, the words ``at`` and ``dot`` apart."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    classes = np.where(codes < 128, _CLASSES[np.minimum(codes, 127)], 0)
    for m in _SIGN_WORD.finditer(text):
        classes[m.start() : m.end()] = N_CLASSES - 1 if m[1] else N_CLASSES - 2
    return classes


def _disguise(kind: int, piece: str, way: int) -> str:
    """A form of a span that the patterns don't match."""
    if kind == 0:
        at, dot = ((" [at] ", " [dot] "), ("[at]", "[dot]"), (" (at) ", "."), (" @ ", "."))[way % 4]
        local, _, host = piece.rpartition("@")
        return local + at + host.replace(".", dot)
    if kind == 1:
        return piece.replace(".", ("[.]", " . ", "(.)")[way % 3])
    if kind == 2:
        digits = _NOT_DIGIT.sub("", piece)
        return (".", "/", "  ")[way % 3].join(digits[i : i + 4] for i in range(0, len(digits), 4))
    rest = piece.lstrip("+")
    return rest.partition(" ")[2] or rest if way % 2 else rest


def training_examples(text: str) -> list[tuple[str, bytes]]:
    """Up to ``EXAMPLES_PER_TEXT`` lines of ``WINDOW`` characters, each with its labels.

    Each span gives a line as it is and a disguised one. Digits outside spans, the word ``at``
    and plain text give lines without labels.
    """
    rng, examples = np.random.default_rng(zlib.crc32(text.encode("utf-8", "replace"))), []

    def add(before: str, kind: int | None, piece: str, after: str) -> None:
        room = int(rng.integers(4, WINDOW - 8))
        before = (" " * WINDOW + before)[-room:]
        tags = np.zeros(WINDOW, np.uint8)
        if kind is not None:
            tags[room : room + len(piece)] = 2 * kind + 2
            tags[room] = 2 * kind + 1
        examples.append(((before + piece + after + " " * WINDOW)[:WINDOW], tags.tobytes()))

    spans = sorted(pattern_spans(text), key=lambda s: s.start) if _MARKS.search(text) else []
    clear, taken = _blank(text, spans), 0
    for n, (kind, start, end) in enumerate(spans):
        if len(examples) >= EXAMPLES_PER_TEXT // 2:
            break
        if start < taken:
            continue
        following = spans[n + 1].start if n + 1 < len(spans) else len(text)
        before, after = text[max(taken, start - WINDOW) : start], text[end : min(following, end + WINDOW)]
        piece, taken = text[start:end], end
        add(before, kind, piece, after)
        add(before, kind, _disguise(kind, piece, int(rng.integers(12))), after)
    marks = [m.start() for m in islice(_MARKS.finditer(clear), 4)]
    marks += [m.start() for m in islice(_SAID_AT.finditer(clear), 3)]
    for at in [*marks, int(rng.integers(max(1, len(clear))))]:
        add(clear[max(0, at - WINDOW) : at], None, clear[at : at + WINDOW], "")
    return examples[:EXAMPLES_PER_TEXT]


def said_examples(examples: list[tuple[str, bytes]]) -> list[tuple[str, bytes]]:
    """Lines with email addresses in words, and as many with prose of the same shape.

    Both are made of words from ``examples``. Some addresses have brackets. Otherwise only the
    ending tells ``anna at example dot org`` from ``look at polka dot dresses``.
    """
    rng, words, endings = np.random.default_rng(2), set(), set(ENDINGS)
    for line, tags in examples:
        if not any(tags):
            words.update(_WORD.findall(line))
        endings.update(m[0].rpartition(".")[2] for m in _DOMAIN.finditer(line) if tags[m.start()] == 2)
    endings = sorted(e for e in endings if e.isalpha())
    words = sorted(words - set(endings))
    if not words:
        return []
    some = lambda of, n=1: " ".join(of[i] for i in rng.integers(len(of), size=n))
    # two words run together, or a few letters: the sample's words alone would be learnt by heart
    letters = lambda: "".join(chr(97 + i) for i in rng.integers(26, size=rng.integers(3, 9)))
    coined = lambda: (some(words) + some(words), letters(), some(words))[int(rng.integers(3))]
    lines = []
    for n in range(SAID_EXAMPLES):
        before = some(words, 12)[-int(rng.integers(1, WINDOW - 20)) :] + " "
        name = " dot ".join(coined() for _ in range(1 + (rng.random() < 0.3)))
        host = " dot ".join(coined() for _ in range(1 + (rng.random() < 0.2)))
        piece = f"{name} at {host} dot {coined() if n % 2 else some(endings)}"
        if n % 8 == 0:
            opening, closing = ("[]", "()")[n % 16 // 8]
            piece = _SIGN_WORD.sub(lambda m: f"{opening}{m[0]}{closing}", piece)
        tags = np.zeros(WINDOW + len(before) + len(piece), np.uint8)
        if n % 2 == 0:
            tags[len(before) : len(before) + len(piece)] = 2
            tags[len(before)] = 1
        lines.append(((before + piece + " " + some(words, 12) + " " * WINDOW)[:WINDOW], tags[:WINDOW].tobytes()))
    return lines


def _blank(text: str, spans: list[Span]) -> str:
    out, at = [], 0
    for s in sorted(spans, key=lambda s: s.start):
        if s.start >= at:
            out.append(text[at : s.start])
            at = s.end
    return "".join([*out, text[at:]])


def train_tagger(docs: DataFrame) -> Tagger | None:
    """Fit the tagger on examples from about ``TRAINING_TEXTS`` documents; None without any.

    The examples are cut out where the texts are, so that only short lines reach the driver.
    This bound is for learning only: every document is searched whole.
    """
    share = 1_000_000 * TRAINING_TEXTS // max(TRAINING_TEXTS, docs.count())
    sample = docs.where(
        (F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share) & F.col("text").rlike("[0-9@]")
    )
    kind = T._parse_datatype_string("array<struct<line: string, tags: binary>>")
    arrow = pa.list_(pa.struct([("line", pa.string()), ("tags", pa.binary())]))
    cut = lambda texts: [[{"line": i, "tags": t} for i, t in training_examples(text)] for text in texts]
    examples = sample.select(F.explode(_text_column(kind, arrow, cut)(F.col("text"))).alias("e"))
    rows = sorted((r["line"], bytes(r["tags"])) for r in examples.select("e.*").collect())
    if not any(any(tags) for _, tags in rows):
        return None
    # as many of the found examples as of those in words, so that neither crowds the other out
    said = said_examples(rows)
    rows = rows * max(1, len(said) // len(rows)) + said
    windows = np.stack([character_classes(line) for line, _ in rows])
    labels = np.stack([np.frombuffer(tags, np.uint8) for _, tags in rows]).astype(np.int64)
    return Tagger(N_CLASSES, N_LABELS, HIDDEN).fit(windows, labels, steps=TRAINING_STEPS)


def _window_spans(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """What the tagger finds in every text, window by window."""
    found: list[list[Span]] = [[] for _ in texts]
    rows, places = [], []

    def read() -> None:
        tags = tagger.decode(np.stack(rows))
        for n in np.flatnonzero(tags.any(1)):
            text, offset = places[n]
            line, start = tags[n].tolist(), None
            for i, tag in enumerate([*line, 0]):
                if start is not None and tag != 2 * kind + 2:
                    found[text].append(Span(kind, offset + start, offset + i))
                    start = None
                if tag and start is None:
                    kind, start = (tag - 1) // 2, i
        rows.clear()
        places.clear()

    for n, text in enumerate(texts):
        marks = {m.start() // STRIDE for clue in (_MARKS, _SAID_AT) for m in clue.finditer(text)}
        if not marks:
            continue
        for block in sorted(marks | {b - 1 for b in marks if b}):
            line = text[block * STRIDE : block * STRIDE + WINDOW]
            classes = np.full(WINDOW, _CLASSES[32])
            classes[: len(line)] = character_classes(line)
            rows.append(classes)
            places.append((n, block * STRIDE))
            if len(rows) == 4096:
                read()
    if rows:
        read()
    return found


def reconcile(text: str, fixed: list[Span], found: list[Span]) -> list[Span]:
    """``fixed`` and the best of ``found`` that overlap neither them nor each other.

    Overlapping finds of one kind are pieces of one span. Among conflicts the choice covers
    the most characters over the whole text.
    """
    united: list[Span] = []
    for span in sorted(set(found)):
        if united and united[-1].kind == span.kind and span.start < united[-1].end:
            span = Span(span.kind, united[-1].start, max(span.end, united.pop().end))
        united.append(span)
    starts, ends = _cover(fixed)
    trimmed = []
    for kind, start, end in united:
        piece = text[start:end]
        start, end = start + len(piece) - len(piece.lstrip()), end - len(piece) + len(piece.rstrip())
        if kind == 0:
            start, end = _whole_words(text, start, end)
        following = bisect_right(ends, start)
        clear = following == len(ends) or end <= starts[following]
        if clear and _plausible(kind, text[start:end]):
            trimmed.append(Span(kind, start, end))
    return sorted([*fixed, *_most_covering(trimmed)])


def _whole_words(text: str, start: int, end: int) -> tuple[int, int]:
    """An address widened to the words that its ends cut, by up to a window on either side."""
    first, last = max(0, start - WINDOW), min(len(text), end + WINDOW)
    while start > first and text[start] in _LOCAL and text[start - 1] in _LOCAL:
        start -= 1
    while end < last and text[end - 1].isalnum() and text[end].isalnum():
        end += 1
    return start, end


def _cover(spans: list[Span]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that ``spans`` cover together, in order."""
    starts: list[int] = []
    ends: list[int] = []
    for _, start, end in sorted(spans, key=lambda s: s.start):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def _most_covering(spans: list[Span]) -> list[Span]:
    """Spans that don't overlap and cover the most characters."""
    spans = sorted(spans, key=lambda s: s.end)
    ends = [s.end for s in spans]
    covered, before = [0], []
    for n, span in enumerate(spans):
        free = bisect_right(ends, span.start, 0, n)
        gain = covered[free] + span.end - span.start
        before.append(free if gain > covered[-1] else None)
        covered.append(max(covered[-1], gain))
    chosen, n = [], len(spans)
    while n:
        free = before[n - 1]
        if free is None:
            n -= 1
        else:
            chosen.append(spans[n - 1])
            n = free
    return chosen


def find_spans(tagger: Tagger | None, texts: list[str | None]) -> list[tuple[list[Span], list[Span]]]:
    """For every text its regular spans, and all spans; both by kind, then start."""
    whole = [t or "" for t in texts]
    fixed = [pattern_spans(t) if _MARKS.search(t) else [] for t in whole]
    more = _window_spans(tagger, whole) if tagger else [[] for _ in whole]
    return [(f, reconcile(t, f, m) if m else f) for t, f, m in zip(whole, fixed, more)]


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{start}:{end}" for k, start, end in spans)


def _text_column(kind: T.DataType, arrow: pa.DataType, make: Callable) -> Callable[[Column], Column]:
    @F.arrow_udf(kind)
    def column(texts: pa.Array) -> pa.Array:
        return pa.array(make(texts.to_pylist()), arrow)

    return column


def personal_data(tagger: Tagger | None, docs: DataFrame) -> DataFrame:
    """Spans of every document.

    ``docs`` has ``doc_id`` and ``text``; further columns are ignored. Returns the number of
    regular spans by kind (``n_email`` and so on), a digest of them, and all spans as
    ``kind:start:end``. A null text has none.
    """
    counts = [f"n_{k}" for k in KINDS]
    kind = ", ".join(f"{c}: bigint" for c in counts)
    arrow = pa.struct([*((c, pa.int64()) for c in counts), ("base_sha256", pa.string()), ("spans", pa.string())])

    def rows(texts: list[str | None]) -> list[dict]:
        return [
            {c: sum(s.kind == k for s in fixed) for k, c in enumerate(counts)}
            | {"base_sha256": hashlib.sha256(_joined(fixed).encode()).hexdigest(), "spans": _joined(spans)}
            for fixed, spans in find_spans(tagger, texts)
        ]

    struct = T._parse_datatype_string(f"struct<{kind}, base_sha256: string, spans: string>")
    found = _text_column(struct, arrow, rows)(F.col("text"))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in square brackets."""
    out, at = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.end > at:
            if span.start >= at:
                out += [text[at : span.start], f"[{KINDS[span.kind].upper()}]"]
            at = span.end
    return "".join([*out, text[at:]])


def redacted(tagger: Tagger | None, text: Column) -> Column:
    """Each text with its personal data replaced; null stays null."""

    def rows(texts: list[str | None]) -> list[str | None]:
        spans = find_spans(tagger, texts)
        return [t if t is None else redact(t, s) for t, (_, s) in zip(texts, spans)]

    return _text_column(T.StringType(), pa.string(), rows)(text)
