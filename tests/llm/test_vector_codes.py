"""Vector compression against a plain version."""

from __future__ import annotations

import random

import numpy as np
import pytest

from roomair.llm import vector_codes
from roomair.session import share_package

SCHEMA = "vec_id long, embedding array<float>, label int, code string, width int, vector string"


def test_search_finds_the_nearest_entry():
    pick = np.random.default_rng(1)
    for reach in (2, 5, 1000):
        points, entries = pick.integers(-reach, reach, (500, 3)), pick.integers(-reach, reach, (16, 3))
        apart = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
        best, distance = vector_codes.nearest_entries(points, entries)
        assert best.tolist() == apart.argmin(axis=1).tolist()
        assert distance.tolist() == apart.min(axis=1).tolist()


def plain_codes(rows: list[tuple[int, list[float]]], rounds: int = 6):
    """Codes, errors and entries in plain Python."""
    vectors = [(i, [int(np.floor(4096 * float(np.float32(x)))) for x in v]) for i, v in sorted(rows)]
    size = len(vectors[0][1]) // 8
    codes, errors, books = [""] * len(vectors), [0] * len(vectors), []
    for part in range(8):
        points = [v[part * size:(part + 1) * size] for _, v in vectors]
        entries = [list(p) for p in points[:16]]

        def nearest(p):
            return min((sum((a - b) ** 2 for a, b in zip(p, e)), k) for k, e in enumerate(entries))

        for _ in range(rounds):
            own = [nearest(p)[1] for p in points]
            for k in range(len(entries)):
                mine = [p for p, o in zip(points, own) if o == k]
                if mine:
                    entries[k] = [sum(c) // len(mine) for c in zip(*mine)]
        for row, p in enumerate(points):
            distance, k = nearest(p)
            codes[row] += f"{k:02x}"
            errors[row] += distance
        books.append(entries)
    return {i: (c, e) for (i, _), c, e in zip(vectors, codes, errors)}, books


def test_codes_equal_the_plain_version(spark):
    share_package(spark)
    pick = random.Random(2)
    rows = [(i, [pick.choice([-0.5, 0.1, 0.25, pick.random()]) for _ in range(16)]) for i in range(300)]
    rows[30:40] = [(i, rows[3][1]) for i in range(30, 40)]
    labels = {i: None if i % 3 == 0 else i % 4 for i, _ in rows}
    odd = [(900, None), (901, [None] + [0.0] * 15), (902, [float("nan")] * 16), (903, [float("inf")] + [0.0] * 15)]
    table = [(i, v, labels.get(i), "x", 1, "y") for i, v in [*rows, *odd, (904, [1.0] * 4)]]
    coded, books = vector_codes.compress_vectors(spark.createDataFrame(table, SCHEMA).repartition(5))
    got = {r.vec_id: r for r in vector_codes.with_label_errors(coded).collect()}
    want, entries = plain_codes(rows)
    assert got.pop(904).code is None
    assert {i: (r.code, r.error) for i, r in got.items()} == want
    assert [b.tolist() for b in books] == entries
    sums = {}
    for i, (_, error) in want.items():
        sums[labels[i]] = sums.get(labels[i], 0) + error
    assert all(r.label_error == sums[labels[i]] for i, r in got.items())
    first = vector_codes.decode_vector(got[0].code, books)
    assert np.abs(first - rows[0][1]).max() < 1


def test_few_or_no_vectors(spark):
    share_package(spark)
    few = spark.createDataFrame([(1, [0.5] * 9, 1, "", 0, ""), (1, [0.5] * 9, 1, "", 0, ""), (None, [9e30] * 9, None, "", 0, "")], SCHEMA)
    coded, books = vector_codes.compress_vectors(few)
    assert sorted(r.error for r in coded.collect()) == [0, 0, 0]
    assert [b.shape for b in books] == [(3, 2)] + [(3, 1)] * 7
    coded, books = vector_codes.compress_vectors(few.where("false"))
    assert vector_codes.with_label_errors(coded).count() == 0 and books == []


@pytest.mark.parametrize("size", [1, 2])
def test_equal_vectors_share_the_first_entry(size):
    entries = np.full((16, size), 7)
    best, distance = vector_codes.nearest_entries(np.zeros((4, size), dtype=np.int64), entries)
    assert best.tolist() == [0] * 4 and distance.tolist() == [49 * size] * 4
