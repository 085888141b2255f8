"""Stretches of a text that repeat themselves over and over, found with string synchronising sets.

At every scale, twice the one before, a hash of the words' windows picks places in such
a way that equal surroundings have their places picked alike.  Inside a periodic run each
picked place therefore comes back one period later, and successive places with equal
surroundings propose that distance as a period.  Small periods are looked for directly;
windows within such highly periodic regions can't be told apart and pick no places.
Every proposal is extended word by word, so hashes only decide where to look.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least this many words, and this many periods.
SHORTEST = 24
REPEATS = 3
#: The first scale; shorter periods than twice this are looked for directly.
FIRST_SCALE = 8
NEVER = np.uint64((1 << 64) - 1)


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of each pair of hashes."""
    mixed = a * np.uint64(0x9E3779B97F4A7C15) + b * np.uint64(0xC2B2AE3D27D4EB4F) + np.uint64(1)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(31))


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """For how many words ``a`` and ``b`` begin alike."""
    at, step, size = 0, 64, min(len(a), len(b))
    while at < size:
        end = min(at + step, size)
        differ = a[at:end] != b[at:end]
        if differ.any():
            return at + int(differ.argmax())
        at, step = end, 2 * step
    return size


def picked_places(windows: np.ndarray, scale: int) -> np.ndarray:
    """Places whose own window, or the one ``scale`` later, has the least hash of all between them."""
    least, span = windows, 1
    while span < scale:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:-1], least[1:])
    size = len(least)
    return np.flatnonzero(((least == windows[:size]) | (least == windows[scale:scale + size])) & (least != NEVER))


def periodic_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in ``words``, numbers that stand for words.

    A run keeps its smallest period over 24 words and three periods or more, and no
    neighbouring word extends it.
    """
    count = len(words)
    periods: dict[tuple[int, int], int] = {}  # (start, end) -> the smallest period

    def add(start: int, end: int, period: int) -> None:
        if end - start >= max(FIRST_SCALE, REPEATS * period):
            periods[start, end] = min(period, periods.get((start, end), period))

    for period in range(1, min(2 * FIRST_SCALE, count // REPEATS + 1)):
        breaks = np.flatnonzero(words[period:] != words[:-period])
        edges = np.concatenate([[-1], breaks, [count - period]])
        for at in np.flatnonzero(np.diff(edges) > max(FIRST_SCALE, REPEATS * period) - period):
            add(int(edges[at]) + 1, int(edges[at + 1]) + period, period)

    scale, names = 1, _joined(words.astype(np.uint64), np.zeros(count, dtype=np.uint64))
    while 2 * REPEATS * scale <= count:
        if scale >= FIRST_SCALE:
            windows = names.copy()
            dull = np.zeros(count + 1, dtype=np.int64)
            for (start, end), period in periods.items():
                if REPEATS * period <= scale <= end - start:
                    dull[start] += 1
                    dull[end - scale + 1] -= 1
            windows[np.cumsum(dull)[:len(windows)] > 0] = NEVER
            places = picked_places(windows, scale)
            proposed = []
            for reach in (3, 4):  # surroundings of 3 scales for periods of 2 to 3, of 4 for those up to 4
                at = places[places <= count - reach * scale]
                around = names[at]
                for step in range(1, reach):
                    around = _joined(around, names[at + step * scale])
                order = np.argsort(around, kind="stable")
                apart = np.diff(at[order])
                equal = (around[order][1:] == around[order][:-1]) & (apart >= 2 * scale) & (apart <= 4 * scale)
                proposed += zip(apart[equal].tolist(), at[order][:-1][equal].tolist())
            last, done = 0, 0
            for period, place in sorted(proposed):
                if period == last and place < done:
                    continue
                last, done = period, place + _common(words[place:], words[place + period:])
                start = place - _common(words[:place][::-1], words[:place + period][::-1])
                add(start, done + period, period)
        names = _joined(names[:-scale], names[scale:])
        scale *= 2
    return sorted((start, end - start, period) for (start, end), period in periods.items() if end - start >= SHORTEST)


def collapse_runs(text: str | None) -> tuple[list[tuple[int, int, int]], str]:
    """The runs of ``text`` and its words, joined by spaces, with only the first period of every run."""
    words = (text or "").encode("utf-8").split()
    if len(words) < SHORTEST:
        return [], b" ".join(words).decode("utf-8")
    known: dict[bytes, int] = {}
    runs = periodic_runs(np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words)))
    if runs:
        dropped = np.zeros(len(words) + 1, dtype=np.int64)
        for start, length, period in runs:
            dropped[start + period] += 1
            dropped[start + length] -= 1
        words = [word for word, n in zip(words, np.cumsum(dropped).tolist()) if not n]
    return runs, b" ".join(words).decode("utf-8")


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed``: every text's runs (``start, length, period`` in words) and the text without the repeats.

    Words are parted by ASCII white space.  A null or blank text has no runs and an empty
    ``collapsed``; repeated rows are searched each for itself.
    """
    names = ("start", "length", "period")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in names]))
        for batch in batches:
            found = [collapse_runs(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([[dict(zip(names, run)) for run in runs] for runs, _ in found], kind),
                 pa.array([text for _, text in found], pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        search, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with the most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first one counts, and of those the one with the smaller period.
    """
    ahead = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return find_periodic_runs(docs).withColumn("_best", ahead).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "_best.*",
        F.floor(1000 * F.col("_best.length") / F.col("_best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
