"""Reports on the rooms' current state against plain Python over the same rows."""

from __future__ import annotations

import collections
import datetime as dt
import statistics
from zoneinfo import ZoneInfo

import pytest

from roomair.plans import advice, live, monitoring
from tests.helpers import table_rows

AT = dt.datetime(2024, 4, 2, 9, 25, tzinfo=dt.timezone.utc)


def utc(t: dt.datetime) -> dt.datetime:
    return t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t


@pytest.fixture(scope="module", params=["sf_mid", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_followup_rate(spark, folder):
    clicks = collections.defaultdict(list)
    for c in table_rows(folder, "advice_clicks"):
        if c["room"] is not None:
            clicks[c["room"].strip().upper()].append(utc(c["clicked_ts"]))
    want = collections.defaultdict(lambda: [0, 0])
    for p in advice.active_prediction(spark, folder).where("open_class = 1").toArrow().to_pylist():
        start, end = utc(p["active_from"]), utc(p["active_until"])
        row = want[p["room"], start.astimezone(ZoneInfo("Europe/Berlin")).date()]
        row[0] += 1
        row[1] += any(start <= c < end for c in clicks[p["room"].strip().upper()])
    got = {(r.room, r.day): [r.n_advice, r.n_followed] for r in advice.advice_followup_rate(spark, folder).collect()}
    assert got == want and any(n for _, n in got.values())


def test_stale_devices(spark, folder):
    last: dict = {}
    for r in live.ingest_uplinks(spark, folder).select("dev_eui", "event_ts").toArrow().to_pylist():
        if utc(r["event_ts"]) <= AT:
            last[r["dev_eui"]] = max(last.get(r["dev_eui"], utc(r["event_ts"])), utc(r["event_ts"]))
    want = {d["dev_eui"] for d in table_rows(folder, "devices") if d["room"] is not None
            and last.get(d["dev_eui"], utc(d["installed_ts"])) < AT - dt.timedelta(minutes=10)}
    assert {r.dev_eui for r in monitoring.stale_devices(spark, folder).collect()} == want


def test_room_overview(spark, folder):
    current = {p["room"]: p for p in advice.active_prediction(spark, folder).toArrow().to_pylist()
               if utc(p["active_from"]) <= AT < utc(p["active_until"]) and p["open_class"] is not None}
    rows = advice.room_overview(spark, folder).collect()
    assert len({r.room for r in rows}) == len(rows)
    for r in rows:
        assert r.co2_position == ("above" if r.co2 is None or r.co2 > 1000 else "within" if r.co2 >= 800 else "below")
        assert (r.advice is not None) == (r.room in current)
        if r.room in current:
            assert r.created_hhmm == utc(current[r.room]["active_from"]).astimezone(ZoneInfo("Europe/Berlin")).strftime("%H:%M")


def test_charts_page(spark, folder):
    series = {(r.room, r.hour_ts): r for r in monitoring.chart_series(spark, folder).collect()}
    rows = monitoring.charts_page(spark, folder).collect()
    assert len(rows) == 5 * len(series)
    for r in rows:
        chart = series[r.room, r.hour_ts]
        known = [v for v in r.series if v is not None]
        assert r.minutes == chart.minutes and r.series == chart[r.metric]
        assert len(r.low_guide) == len(r.high_guide) == len(r.minutes)
        assert (r.min_value, r.max_value) == ((min(known), max(known)) if known else (None, None))
        assert r.mean_value is None if not known else abs(r.mean_value - statistics.fmean(known)) < 0.0051
