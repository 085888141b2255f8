"""Secrets in texts: strict patterns, and stretches of random characters beside them.

Long strings without spaces are candidates.  Over each run of one character class a
window slides, and the Shannon entropy of its characters is kept up to date from the
character that enters and the one that leaves.  Windows as mixed as random ones mark
a secret, unless the string has a well-known harmless form.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
#: A name and its value; the value is the second group.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
NAMES = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Strings that may hold a key; every key of the other kinds lies in one.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{20,}+")
#: Runs of each character class, the window's length, and the bits a character from which it counts as random.
CLASSES = (
    (re.compile(r"[0-9A-Fa-f]{24,}"), 24, 2.9),
    (re.compile(r"[A-Za-z0-9+/_=-]{20,}"), 20, 3.65),
)
#: Harmless strings: identifiers (8-4-4-4-12 hex digits), words and numbers joined by marks, and rows of the alphabet.
ALLOWED = re.compile(
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}|(?:(?:[A-Za-z]++|[0-9]++)(?:[+/_.=-]++|$))+"
    r"|.*(?:0123456789|abcdefghij|ABCDEFGHIJ).*")
#: Names of checksums, which may stand before one.
CHECKSUM = re.compile(r"(?i)(?:md5|sha-?\d{1,3}|commit|checksum|digest|revision)\W{0,3}$")

#: What one more of a character adds to the sum of n * log2(n) over a window's counts.
GAIN = [(n + 1) * log2(n + 1) - (n and n * log2(n)) for n in range(64)]


def merged(stretches: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The stretches in order, overlapping ones made one."""
    found: list[tuple[int, int]] = []
    for begin, end in sorted(stretches):
        if found and begin < found[-1][1]:
            begin, last = found.pop()
            end = max(end, last)
        found.append((begin, end))
    return found


def random_stretches(text: str, width: int, bits: float) -> Iterator[tuple[int, int]]:
    """The windows of ``width`` characters of ``text`` with at least ``bits`` of entropy a character."""
    counts = dict.fromkeys(text, 0)
    most, load = width * (log2(width) - bits), 0.0
    for end, char in enumerate(text, 1):
        load += GAIN[counts[char]]
        counts[char] += 1
        if end > width:
            left = text[end - width - 1]
            counts[left] -= 1
            load -= GAIN[counts[left]]
        if end >= width and load <= most:
            yield end - width, end


def secret_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all secrets in ``text``, in order."""
    spans = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    runs = list(CANDIDATE.finditer(text))
    for run in runs:
        for kind, pattern in ((1, ACCESS), (2, HEX)):
            spans += [(run.start() + m.start(), kind, run.start() + m.end()) for m in pattern.finditer(run[0])]
    strict = merged((start, end) for start, _, end in spans)
    for run in runs:
        if ALLOWED.fullmatch(run[0]) or CHECKSUM.search(text, max(0, run.start() - 16), run.start()):
            continue
        windows = ((begin + part.start(), end + part.start()) for pattern, width, bits in CLASSES
                   for part in pattern.finditer(run[0]) for begin, end in random_stretches(part[0], width, bits))
        for begin, end in merged(windows):
            begin, end = begin + run.start(), end + run.start()
            before = bisect_left(strict, (end,)) - 1  # the last strict span that begins before this one ends
            if before < 0 or strict[before][1] <= begin:
                spans.append((begin, 3, end))
    return sorted(spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, spans``: the secrets of every text as an array of ``start, kind, end`` in code points.

    ``kind`` is a place in ``KINDS``.  Spans of the strict patterns always stay; random
    stretches that overlap another span are left out.  A null text is empty; repeated
    rows are searched each for itself.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int32()) for name in ("start", "kind", "end")]))
        for batch in batches:
            spans = [[dict(zip(("start", "kind", "end"), span)) for span in secret_spans(text.as_py() or "")]
                     for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        search, "doc_id long, spans array<struct<start:int,kind:int,end:int>>")


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the numbers of strict spans by kind, their digest, and all spans as text."""

    def number(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    strict = F.filter("spans", lambda s: s["kind"] < KINDS.index("random"))
    return find_secrets(docs).select(
        "doc_id", *[number(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS[:3])],
        F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
