"""Openings, air exchange, weekly profiles and unusual days against SQL, plain versions and rooms made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from roomair.operators import airing as ops
from roomair.operators import room_patterns
from roomair.plans import airing
from tests.helpers import duck_rows, rows_of, table_rows

START = dt.datetime(2024, 1, 8, 23, 0)


@pytest.mark.parametrize("name", sorted(airing.SQL_CHECKED))
def test_matches_sql(spark, sf_mid, odd_dir, name):
    job, sql = airing.SQL_CHECKED[name]
    for d in (sf_mid, odd_dir):
        want = duck_rows(d, sql, ["stored_readings", "prediction_log", "prediction_clears", "advice_clicks"], places=5)
        assert rows_of(job(spark, d), places=5) == want and want


def _readings(spark, rows):
    return spark.createDataFrame([(i, START + dt.timedelta(minutes=m), v, 0.0, 0.0, room) for i, (room, m, v) in enumerate(rows)],
                                 "reading_id long, timestamp timestamp_ntz, co2_values double, temperature double, "
                                 "humidity double, classroom_number string")


def test_opening_across_midnight_and_its_air_exchange(spark):
    """Two rooms with known rates: steady, then an exponential decay that begins before midnight."""
    rows = []
    for room, rate in (("slow", 4.0), ("fast", 9.0)):
        for m in range(120):
            aired = max(0, min(m, 80) - 45) / 60
            rows.append((room, m, 420 + 1500 * math.exp(-rate * aired)))
    rows += [("slow", 3, None), ("slow", 4, float("nan")), ("still", 0, 2000.0), ("still", 30, 500.0)]
    moments = ops.co2_moments(_readings(spark, rows + rows[:50]))
    openings = ops.window_openings(moments)
    got = {r.classroom_number: r for r in openings.collect()}
    assert set(got) == {"slow", "fast"}  # 30 minutes between two readings are too long to tell
    assert got["slow"].started.date() < got["slow"].ended.date()
    rates = {r.classroom_number: r for r in ops.air_exchange_rates(ops.opening_curves(moments, openings)).collect()}
    assert rates["fast"].n_openings == 1 and rates["fast"].air_changes_per_hour > 1.5 * rates["slow"].air_changes_per_hour


def test_air_exchange_rate_is_the_best_fit(spark, sf_mid):
    moments = ops.co2_moments(airing.stored(spark, sf_mid))
    curves = {}
    for r in ops.opening_curves(moments, ops.window_openings(moments)).collect():
        curves.setdefault(r.classroom_number, []).append((np.array(r.hours), np.array(r.excess)))

    def error(openings, rate):
        total = 0.0
        for hours, excess in openings:
            decay = np.exp(-rate * hours)
            total += ((excess - decay * (decay @ excess) / (decay @ decay)) ** 2).sum()
        return total

    got = airing.air_exchange_rate(spark, sf_mid).collect()
    assert {r.classroom_number for r in got} == set(curves)
    for r in got:
        openings = curves[r.classroom_number]
        least = min(error(openings, rate) for rate in np.linspace(0, 60, 3001))
        assert r.n_openings == len(openings)
        assert error(openings, r.air_changes_per_hour) <= 1.0001 * least + 1


@pytest.mark.parametrize("first, last", [(None, None), (dt.date(2024, 3, 29), dt.date(2024, 4, 1))])
def test_room_profiles_within_the_rank_error(spark, sf_mid, first, last):
    groups = {}
    for r in table_rows(sf_mid, "stored_readings"):
        day, v = r["timestamp"].date(), r["co2_values"]
        if v is not None and not math.isnan(v) and (first is None or first <= day <= last):
            groups.setdefault((r["classroom_number"], day.weekday(), r["timestamp"].hour), []).append(v)
    got = airing.room_profiles(spark, sf_mid, first, last).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[r.classroom_number, r.day_of_week, r.hour])
        n = len(values)
        assert r.n_values == n
        for name, q in room_patterns.QUANTILES.items():
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert ranks and min(abs(rank - q * n) for rank in ranks) <= 1 + 0.01 * n
