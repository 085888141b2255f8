"""Lost messages, device clocks and weather gaps against plain versions and small cases."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
import statistics
from collections import defaultdict

from roomair.operators import device_health, weather_gaps
from roomair.plans import history, monitoring
from tests.brute_force import BERLIN, parse_instant
from tests.helpers import rows_of, table_rows

UTC = dt.timezone.utc


def _plain_loss(rows):
    seen, devices = set(), defaultdict(list)
    for r in rows:
        key = r["topic"], bytes(r["payload"])
        if not r["topic"].endswith("/event/up") or key in seen:
            continue
        seen.add(key)
        try:
            message = json.loads(key[1].decode("utf-8"))
        except ValueError:
            continue
        sent = parse_instant(message.get("time")) if isinstance(message, dict) else None
        if sent and type(message.get("fCnt")) is int:
            devices[r["topic"].split("device/")[1].split("/")[0]].append((sent, message["fCnt"]))
    days = defaultdict(lambda: [0, 0])
    for device, messages in devices.items():
        last = None
        for sent, count in sorted(messages):
            day = days[device, sent.astimezone(BERLIN).date()]
            day[0] += 1
            day[1] += max(0, count - last - 1) if last is not None else 0
            last = count
    return sorted((*k, received, lost, round(lost / (lost + received), 6)) for k, (received, lost) in days.items())


def test_message_loss(spark, sf_small, odd_dir):
    for d in (sf_small, odd_dir):
        want = _plain_loss(table_rows(d, "uplinks"))
        assert sorted(rows_of(monitoring.message_loss(spark, d))) == want and want


def test_clock_lines_touch_the_least_delays(spark, sf_small):
    """A line below all points that touches two of them on both sides of the mean time is the best one."""
    points = defaultdict(dict)
    for r in monitoring.sensor_readings(spark, sf_small, with_arrival=True).collect():
        lag = (r.arrival_ts - r.event_ts) / dt.timedelta(microseconds=1)
        points[r.dev_eui][r.event_ts] = min(lag, points[r.dev_eui].get(r.event_ts, math.inf))
    got = {r.dev_eui: r for r in monitoring.device_clock_offsets(spark, sf_small).collect()}
    assert set(got) == {d for d, p in points.items() if len(p) > 1}
    for device, r in got.items():
        last = max(points[device])
        assert r.last_event_ts == last
        above = {t: lag / 1e6 - (r.offset_s + r.drift_s_per_day * ((t - last) / dt.timedelta(days=1)))
                 for t, lag in points[device].items()}
        assert min(above.values()) >= -1e-4
        touched = [(t - last).total_seconds() for t, gap in above.items() if gap < 1e-4]
        mean = statistics.fmean((t - last).total_seconds() for t in above)
        assert min(touched) <= mean <= max(touched)


def test_known_clock(spark):
    """A clock that is 7 seconds behind and loses 2 seconds a day; messages take at least a second."""
    pick, start = random.Random(1), dt.datetime(2024, 3, 1, tzinfo=UTC)
    rows = []
    for minute in range(0, 5 * 1440, 20):
        sent = start + dt.timedelta(minutes=minute)
        late = 1 + pick.choice([0, 0, pick.random() * 100])
        rows.append(("d", sent, sent + dt.timedelta(seconds=7 + 2 * minute / 1440 + late)))
    rows.append(("single", start, start))
    readings = spark.createDataFrame(rows + rows[5:9], "dev_eui string, event_ts timestamp, arrival_ts timestamp")
    (r,) = device_health.clock_offsets(readings).collect()
    assert abs(r.drift_s_per_day - 2) < 1e-3 and abs(r.offset_s - (8 + 2 * (5 - 20 / 1440))) < 1e-2


def test_weather_gaps_beat_the_mean_of_the_others(spark, sf_mid, odd_dir):
    for d in (sf_mid, odd_dir):
        rows = history.weather_gaps(spark, d).collect()
        source = {(r.stations_id, r.hour_ts): r.ambient_temp for r in history.read_weather(spark, d).collect()}
        hours = [h for _, h in source]
        span = (max(hours) - min(hours)) // dt.timedelta(hours=1) + 1
        assert len(rows) == len({s for s, _ in source}) * span
        at = defaultdict(dict)
        for r in rows:
            known = source.get((r.stations_id, r.hour_ts))
            known = None if known is None or known == -999 or math.isnan(known) else known
            assert r.is_estimated == (known is None) and r.estimate is not None
            assert r.ambient_temp == (r.estimate if known is None else known)
            if known is not None:
                at[r.hour_ts][r.stations_id] = known
        errors = [((r.estimate - r.ambient_temp) ** 2,
                   (statistics.fmean(v for s, v in at[r.hour_ts].items() if s != r.stations_id) - r.ambient_temp) ** 2)
                  for r in rows if not r.is_estimated and len(at[r.hour_ts]) > 1]
        own, plain = (math.sqrt(statistics.fmean(e)) for e in zip(*errors))
        assert own <= 0.9 * plain


def test_estimates_ignore_the_value_they_stand_for(spark):
    hour = dt.datetime(2024, 3, 1)
    rows = [(s, hour + dt.timedelta(hours=h), 0.1 * ((s * 7 + h * h) % 90)) for s in range(3) for h in range(9)]
    rows = [r for r in rows if r[1].hour != 4 or r[0] == 1]  # one hour with a single station
    schema = "stations_id long, hour_ts timestamp_ntz, ambient_temp double"
    first = {(r.stations_id, r.hour_ts): r.estimate for r in weather_gaps.fill_weather(spark.createDataFrame(rows, schema)).collect()}
    for i in (0, 4, 13):
        for value in (-999.0, 35.5):
            changed = [(*r[:2], value) if k == i else r for k, r in enumerate(rows)]
            again = {(r.stations_id, r.hour_ts): r.estimate for r in weather_gaps.fill_weather(spark.createDataFrame(changed, schema)).collect()}
            assert again[rows[i][:2]] == first[rows[i][:2]]
