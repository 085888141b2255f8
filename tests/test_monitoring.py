"""Monitoring jobs against plain-Python versions and DuckDB."""

from __future__ import annotations

import datetime as dt

import pytest

from roomair.plans import monitoring
from tests import brute_force as bf
from tests.helpers import close, duck_rows, norm, rows_of, table_rows


@pytest.fixture(params=["sf_small", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def reads(data_dir):
    return bf.readings(table_rows(data_dir, "uplinks"), table_rows(data_dir, "devices"))


def test_align_sensors(spark, data_dir, reads):
    expected = bf.align(reads)
    got = monitoring.align_sensors(spark, data_dir).collect()
    assert len(got) == len(expected)
    for r in got:
        e = expected[(r["room"], r["local_minute"])]
        assert all(close(r[m], e[m]) for m in bf.METRICS), (r, e)


def test_chart_series_and_summary(spark, data_dir, reads):
    filled = bf.hourly_filled(bf.align(reads))
    got = {(r["room"], r["hour_ts"]): r for r in monitoring.chart_series(spark, data_dir).collect()}
    assert got.keys() == filled.keys()
    for key, series in filled.items():
        assert got[key]["minutes"] == [m for m, _ in series]
        for m in bf.METRICS:
            assert close(got[key][m], [v[m] for _, v in series])
    summary = {(r["room"], r["hour_ts"], r["metric"]): r for r in monitoring.series_summary(spark, data_dir).collect()}
    n = 0
    for (room, hour), series in filled.items():
        for m in bf.METRICS:
            vals = [v[m] for _, v in series if v[m] is not None]
            if not vals:
                continue
            n += 1
            s = summary[(room, hour, m)]
            assert abs(s["mean_value"] - sum(vals) / len(vals)) <= 0.0150001
            assert close(s["min_value"], min(vals)) and close(s["max_value"], max(vals))
    assert n == len(summary)


def test_inherit_timestamp(spark, data_dir, reads):
    expected = bf.inherit(reads)
    got = {r["msg_id"]: r["inherited_minute"] for r in monitoring.inherit_timestamp(spark, data_dir).collect()}
    assert got == expected


def test_dashboard_status(spark, data_dir, reads):
    as_of = max(r["event_ts"] for r in reads)
    hour = as_of.replace(minute=0, second=0, microsecond=0)
    window = sorted((r for r in reads if hour <= r["event_ts"] <= as_of), key=lambda r: (r["event_ts"], r["msg_id"]))
    rooms = {d["room"] for d in table_rows(data_dir, "devices") if d["room"] is not None}
    got = {r["room"]: r for r in monitoring.dashboard_status(spark, data_dir).collect()}
    assert set(got) == rooms
    for room in rooms:
        rows = [r for r in window if r["room"] == room]
        for m in bf.METRICS:
            vals = [r[m] for r in rows if r[m] is not None]
            assert close(got[room][m], vals[-1] if vals else None)
        climate = [r for r in rows if r["kind"] == "climate"]
        assert got[room]["latest_minute"] == (climate[-1]["local_minute"] if climate else None)


def test_band_and_alert_cases(spark):
    from roomair.config import StatusBands
    from roomair.functions import rules
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(799.99,), (800.0,), (1000.0,), (1000.01,), (None,)], "co2 double")
    got = [r[0] for r in df.select(rules.band(F.col("co2"), StatusBands().co2)).collect()]
    assert got == ["green", "yellow", "yellow", "red", "red"]
    df = spark.createDataFrame([(1500.0,), (2000.0,), (2001.0,), (None,)], "co2 double")
    got = [r[0] for r in df.select(rules.alert_count({"co2": F.col("co2"), "temperature": F.lit(None)})).collect()]
    assert got == [0, 1, 2, 0]


def test_dedup_uplinks_matches_sql(spark, data_dir):
    got = rows_of(monitoring.dedup_uplinks(spark, data_dir))
    assert got == duck_rows(data_dir, monitoring.DEDUP_UPLINKS_SQL, ["uplinks"])


def test_device_activity(spark, data_dir, reads):
    ups = [u for u in table_rows(data_dir, "uplinks") if u["topic"].endswith("/event/up")]
    registered = {d["dev_eui"] for d in table_rows(data_dir, "devices")}
    got = {r["dev_eui"]: r for r in monitoring.device_activity(spark, data_dir).collect()}
    devs = {bf.decode(u)["dev_eui"] for u in ups}
    assert set(got) == devs
    for dev in devs:
        mine = [u for u in ups if bf.decode(u)["dev_eui"] == dev]
        rs = [r for r in reads if r["dev_eui"] == dev]
        g = got[dev]
        assert g["messages"] == len(mine)
        assert g["distinct_payloads"] == len({bytes(u["payload"]) for u in mine})
        assert g["readings"] == len(rs)
        assert norm(g["last_event_ts"]) == (norm(max(r["event_ts"] for r in rs)) if rs else None)
        assert g["registered"] == (dev in registered)


def test_chart_guides(spark, sf_small):
    from roomair.operators.monitoring import with_guides
    out = with_guides(monitoring.chart_series(spark, sf_small)).first()
    n = len(out["minutes"])
    assert out["co2_guide_low"] == [500.0] * n and out["co2_guide_high"] == [1000.0] * n
    assert out["ambient_temp_guide_low"] == [15.0] * n and out["ambient_temp_guide_high"] == [25.0] * n


def test_room_daily_comfort(spark, data_dir, reads):
    filled = bf.hourly_filled(bf.align(reads))
    expected = {}
    for (room, hour), series in filled.items():
        for minute, v in series:
            ok = (None not in v.values() and v["co2"] <= 1000 and 15 <= v["temperature"] <= 22
                  and 35 <= v["humidity"] <= 65 and v["tvoc"] <= 400 and 5 <= v["ambient_temp"] <= 25)
            n, c = expected.get((room, minute.date()), (0, 0))
            expected[(room, minute.date())] = (n + 1, c + int(ok))
    got = {(r["room"], r["day"]): (r["n_minutes"], r["comfortable_minutes"])
           for r in monitoring.room_daily_comfort(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    for k, (n, c) in expected.items():
        assert got[k] == (n, c), (k, got[k], (n, c))
