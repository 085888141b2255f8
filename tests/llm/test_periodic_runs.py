"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np

from roomair.llm.periodic_runs import collapse_runs, periodic_runs, run_report
from roomair.session import share_package


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((a, b - a, p) for (a, b), p in found.items())


def repetitive(pick: random.Random) -> list[int]:
    """A text with runs at several places, some of them within others."""
    size = pick.randint(24, 400)
    words = [pick.randrange(pick.choice([1, 2, 3, 50])) for _ in range(size)]
    for _ in range(pick.randint(0, 5)):
        start = pick.randrange(size)
        period = pick.randint(1, max(1, (size - start) // 3))
        part = words[start:start + period]
        if pick.random() < 0.4:
            inner = pick.randint(1, len(part))
            part = [part[i % inner] for i in range(len(part))]
            part[-1] = pick.choice([part[-1], 99])
        for i in range(start, min(size, start + int(period * pick.choice([2.9, 3, 3.1, 5])))):
            words[i] = part[(i - start) % len(part)]
    return words


def test_runs_equal_the_plain_search():
    pick = random.Random(4)
    found = 0
    for _ in range(800):
        words = repetitive(pick)
        want = plain_runs(words)
        assert periodic_runs(np.array(words)) == want, words
        found += len(want)
    fibonacci = [[0], [0, 1]]
    while len(fibonacci[-1]) < 2000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    assert periodic_runs(np.array(fibonacci[-1])) == plain_runs(fibonacci[-1])
    assert found > 500


def test_long_texts():
    block = np.random.default_rng(1).integers(0, 5000, 70_000)
    words = np.concatenate([[-1], np.tile(block, 4)[:230_000], [-2]])
    assert periodic_runs(words) == [(1, 230_000, 70_000)]


def test_report(spark):
    share_package(spark)
    pick = random.Random(8)
    texts = [" ".join(f"w{n}" for n in repetitive(pick)) for _ in range(60)]
    texts += [None, "", " \n\t", "one", "a " * 5000, "x\ty\nz " * 8 + "end"]
    docs = spark.createDataFrame([(i, t, "c") for i, t in enumerate(texts)] + [(0, texts[0], "c"), (None, "a", "c")],
                                 "doc_id long, text string, runs string")
    rows = run_report(docs).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        text = "a" if row.doc_id is None else texts[row.doc_id]
        words = (text or "").split()
        runs = plain_runs(words) if len(words) >= 24 else []
        assert row.n_runs == len(runs)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        assert (row.start, row.length, row.period) == best
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        lines = "".join(f"{a},{n},{p}\n" for a, n, p in runs)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        kept = [w for i, w in enumerate(words) if not any(a + p <= i < a + n for a, n, p in runs)]
        assert row.collapsed_sha256 == hashlib.sha256(" ".join(kept).encode()).hexdigest()
    assert run_report(docs.where("false")).count() == 0


def test_collapsed_text():
    assert collapse_runs("please " + "open the window " * 9) == ([(1, 27, 3)], "please open the window")
