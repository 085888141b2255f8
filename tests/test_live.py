"""Decoding, ingest and tick features against the plain-Python versions."""

from __future__ import annotations

import datetime as dt

import pytest

from roomair.plans import live
from tests import brute_force as bf
from tests.helpers import norm, table_rows


@pytest.fixture(params=["sf_small", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_decode_matches_python(spark, data_dir):
    expected = {r["msg_id"]: r for r in map(bf.decode, table_rows(data_dir, "uplinks"))}
    got = {r["msg_id"]: r.asDict() for r in live.decode_uplinks(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    for k, e in expected.items():
        assert {c: norm(v) for c, v in got[k].items()} == {c: norm(v) for c, v in e.items()}, k


def test_ingest_matches_python(spark, data_dir):
    expected = {r["msg_id"]: r for r in bf.readings(table_rows(data_dir, "uplinks"),
                                                    table_rows(data_dir, "devices"))}
    got = {r["msg_id"]: r.asDict() for r in live.ingest_uplinks(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    for k, g in got.items():
        e = expected[k]
        for c in g:
            if isinstance(g[c], float) and isinstance(e[c], float):
                # decimal ties such as 19.745 may round either way
                assert abs(g[c] - e[c]) <= 0.0100001, (k, c, g[c], e[c])
            else:
                assert norm(g[c], 2) == norm(e[c], 2), (k, c, g[c], e[c])


def test_tick_features_match_python(spark, data_dir):
    reads = bf.readings(table_rows(data_dir, "uplinks"), table_rows(data_dir, "devices"))
    expected = bf.tick_features(reads)
    got = live.tick_features(spark, data_dir).collect()
    assert len(got) == len(expected)
    for r in got:
        e = expected[(r["room"], r["tick_ts"].replace(tzinfo=dt.timezone.utc))]
        for c, v in e.items():
            if isinstance(v, float):
                # rounding ties upstream may move a mean by up to 0.01
                assert abs(r[c] - v) <= 0.0100001, (r["room"], r["tick_ts"], c, r[c], v)
            else:
                assert norm(r[c], 6) == norm(v, 6), (r["room"], r["tick_ts"], c, r[c], v)


def test_decode_odd_payloads(spark):
    from roomair.sources.uplinks import decode_uplinks
    # made-up payloads for the test: valid, NaN literal, truncated, not UTF-8, empty, array
    payloads = [
        b'{"deduplicationId":"a1","time":"2024-01-15T08:03:27.12+00:00","object":{"co2":1180,"temperature":22.456}}',
        b'{"time":"2024-01-15T08:03:27Z","object":{"tvoc":NaN,"humidity":"high","ambient_temp":null}}',
        b'{"time":"2024-01-15T08:03:27Z","object":{"co2":11',
        b'\xff\xfe{"time":"x"}',
        b'',
        b'[{"time":"2024-01-15T08:03:27Z"}]',
    ]
    rows = [(i, None, f"application/a/device/d{i}/event/up", p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "msg_id long, arrival_ts timestamp, topic string, payload binary")
    got = {r["msg_id"]: r for r in decode_uplinks(df).collect()}
    assert [got[i]["json_ok"] for i in range(6)] == [True, True, False, False, False, False]
    assert (got[0]["co2"], got[0]["temperature"], got[0]["dedup_id"]) == (1180.0, 22.456, "a1")
    assert (got[1]["tvoc"], got[1]["humidity"], got[1]["ambient_temp"]) == (None, None, None)
    assert got[1]["time_text"] == "2024-01-15T08:03:27Z"
    assert all(got[i]["time_text"] is None and got[i]["co2"] is None for i in (2, 3, 4, 5))
    assert got[0]["dev_eui"] == "d0" and got[0]["event_type"] == "up"


def test_local_minute_cases(spark):
    from pyspark.sql import functions as F
    from roomair.functions.time import local_minute, parse_iso_instant
    cases = {
        "2024-03-31T00:59:59.5+00:00": dt.datetime(2024, 3, 31, 1, 59),
        "2024-03-31T01:00:00.123456Z": dt.datetime(2024, 3, 31, 3, 0),
        "2024-01-01T10:00:30+02:00": dt.datetime(2024, 1, 1, 9, 0),
        "2024-10-27T00:30:00Z": dt.datetime(2024, 10, 27, 2, 30),
        "2024-10-27T01:30:00Z": dt.datetime(2024, 10, 27, 2, 30),
        "2024-01-01T10:00:00": None,
        "not-a-time": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["m"] for r in df.select("t", local_minute(parse_iso_instant(F.col("t"))).alias("m")).collect()}
    assert got == cases


def test_payloads_are_read_by_json_type(spark):
    """Messages made up for the test: every value counts only if it has the right type."""
    from roomair.sources.uplinks import decode_uplinks
    cases = {
        '{"time":"t","object":{"co2":1180,"tvoc":NaN,"humidity":"55","temperature":"12d"}}': (True, "t", 1180.0),
        '{"time":12,"object":[1]}': (True, None, None), '{"time":{"a":1},"object":"x"}': (True, None, None),
        '{"time":"t"} {"time":"u"}': (False, None, None), '{"time":"t"},{"time":"u"}': (False, None, None),
        "{'time':'t'}": (False, None, None), "": (False, None, None), ' {"time":"t"} ': (True, "t", None)}
    rows = spark.createDataFrame([(i, None, "application/a/device/d/event/up", bytearray(text.encode()))
                                  for i, text in enumerate(cases)],
                                 "msg_id long, arrival_ts timestamp, topic string, payload binary")
    got = {r.msg_id: r for r in decode_uplinks(rows).collect()}
    assert [(got[i].json_ok, got[i].time_text, got[i].co2) for i in range(len(cases))] == list(cases.values())
    assert got[0].tvoc is None and got[0].humidity is None and got[0].temperature is None


def test_payloads_and_their_times_are_checked_once(spark, sf_small):
    from roomair.sources import uplinks as up
    from roomair.sources.tables import read_table
    readings = up.readings(read_table(spark, sf_small, "uplinks"), read_table(spark, sf_small, "devices"))
    plan = readings._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("isValid") == 1
    assert plan.count(r"(Z|[+-]\d{2}(:?\d{2})?)$") == 1


def test_members_of_a_message_share_one_conversion(spark):
    from roomair.sources.uplinks import decode_uplinks
    # messages made up for this test
    texts = ['{"object": {"co2": 400, "temperature": 21.5, "humidity": "40", "tvoc": true, "ambient_temp": null}}',
             '{"object": {"co2": NaN, "tvoc": 1e3, "other": "text"}}', '{"object": [1]}', '{"object": 7}', '{}', 'no json']
    rows = spark.createDataFrame([(i, None, "a/device/b/event/up", bytearray(t.encode())) for i, t in enumerate(texts)],
                                 "msg_id long, arrival_ts timestamp, topic string, payload binary")
    decoded = decode_uplinks(rows)
    got = {r.msg_id: (r.co2, r.temperature, r.humidity, r.tvoc, r.ambient_temp) for r in decoded.collect()}
    none = (None,) * 5
    assert got == {0: (400.0, 21.5, None, None, None), 1: (None, None, None, 1000.0, None), 2: none, 3: none, 4: none, 5: none}
    # a conversion written out for each member takes longer
    assert decoded._jdf.queryExecution().optimizedPlan().toString().count("DoubleType") <= 2
