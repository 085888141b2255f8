"""Occupied periods: the price of the states against that of a search over fine levels."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np

from roomair.operators.airing import co2_moments
from roomair.plans import airing


def _price(co2, used):
    states = [co2[used], co2[~used]]
    return sum(((s - s.mean()) ** 2).sum() for s in states if len(s)) + 4 * co2.var() * (np.diff(used) != 0).sum()


def _least_price(co2):
    """The cheapest two-state way over a grid of levels, one reading after the other."""
    grid = np.unique(np.concatenate([np.quantile(co2, np.linspace(0, 1, 60)), np.linspace(co2.min(), co2.max(), 40)]))
    low, high = np.array(list(itertools.combinations(grid, 2))).T
    calm, used, change = np.zeros(len(low)), np.zeros(len(low)), 4 * co2.var()
    for x in co2:
        calm, used = np.minimum(calm, used + change) + (x - low) ** 2, np.minimum(used, calm + change) + (x - high) ** 2
    return min(np.minimum(calm, used).min(), len(co2) * co2.var())


def test_periods_have_nearly_the_least_price(spark, sf_small, odd_dir):
    for d in (sf_small, odd_dir):
        rooms = {}
        for r in co2_moments(airing.stored(spark, d)).collect():
            rooms.setdefault(r.classroom_number, []).append((r.timestamp, r.co2))
        periods = {}
        for r in airing.occupied_periods(spark, d).collect():
            periods.setdefault(r.classroom_number, []).append((r.started, r.ended))
        assert periods
        for room, rows in rooms.items():
            times, co2 = (np.array(c) for c in zip(*sorted(rows)))
            used, runs = np.zeros(len(times), dtype=bool), sorted(periods.get(room, []))
            for a, b in runs:
                assert a in times and b in times
                used |= (times >= a) & (times <= b)
            assert (np.diff(np.concatenate([[0], used.astype(int), [0]])) == 1).sum() == len(runs)
            assert not used.any() or co2[used].mean() > co2[~used].mean()
            assert _price(co2, used) <= 1.01 * _least_price(co2)


def test_a_period_across_midnight_and_a_steady_room(spark):
    from roomair.operators.occupancy import occupied_periods
    start = dt.datetime(2024, 1, 8, 20, 0)
    rows = [("party", start + dt.timedelta(minutes=10 * m), 1500.0 if 10 <= m < 40 else 420.0 + m % 3) for m in range(200)]
    rows += [("steady", start + dt.timedelta(minutes=m), 500.0) for m in range(50)] + [("once", start, 900.0)]
    moments = spark.createDataFrame(rows, "classroom_number string, timestamp timestamp_ntz, co2 double")
    got = occupied_periods(moments, lambda df: df.checkpoint()).collect()
    assert [tuple(r) for r in got] == [("party", start + dt.timedelta(minutes=100), start + dt.timedelta(minutes=390))]
