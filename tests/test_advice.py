"""Advice-log and outcome jobs against plain-Python versions and DuckDB."""

from __future__ import annotations

import pytest

from roomair.plans import advice
from tests import brute_force as bf
from tests.helpers import close, duck_rows, norm, rows_of, table_rows


@pytest.fixture(params=["sf_mid", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def periods(data_dir):
    return bf.active_periods(table_rows(data_dir, "prediction_log"), table_rows(data_dir, "prediction_clears"))


def test_active_prediction(spark, data_dir, periods):
    got = {r["prediction_id"]: r for r in advice.active_prediction(spark, data_dir).collect()}
    assert got.keys() == periods.keys()
    for pid, e in periods.items():
        g = got[pid]
        assert (norm(g["active_from"]), norm(g["active_until"]), g["ended_by"]) == \
            (norm(e["active_from"]), norm(e["active_until"]), e["ended_by"]), pid
        assert g["open_class"] == e["open_class"] and g["room"] == e["room"]


def _clicks(data_dir):
    return [c for c in table_rows(data_dir, "advice_clicks") if c["room"] is not None]


def test_attach_latest_prediction(spark, data_dir, periods):
    clicks = _clicks(data_dir)
    by_id = {}
    for c in clicks:
        cands = [p for p in periods.values() if bf.key(p["room"]) == bf.key(c["room"])
                 and p["active_from"] <= bf.as_utc(c["clicked_ts"]) < p["active_until"]]
        if cands:
            by_id[c["click_id"]] = max(cands, key=lambda p: (p["active_from"], p["prediction_id"]))["prediction_id"]
    got = {r["click_id"]: r["prediction_id"] for r in advice.attach_latest_prediction(spark, data_dir).collect()}
    assert got == by_id
    rejected = {r["click_id"] for r in advice.rejected_clicks(spark, data_dir).collect()}
    assert rejected == {c["click_id"] for c in clicks} - set(by_id)


def test_airing_outcomes(spark, data_dir, periods):
    attached = []
    for c in _clicks(data_dir):
        cands = [p for p in periods.values() if bf.key(p["room"]) == bf.key(c["room"])
                 and p["active_from"] <= bf.as_utc(c["clicked_ts"]) < p["active_until"]]
        if cands:
            attached.append((c, max(cands, key=lambda p: (p["active_from"], p["prediction_id"]))))
    expected = bf.airing_outcomes(attached, table_rows(data_dir, "stored_readings"))
    got = {r["click_id"]: r.asDict() for r in advice.airing_outcomes(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    for cid, e in expected.items():
        for k, v in e.items():
            # a mean on a decimal tie may round either way before the change is taken
            tol = {"current_co2": 0.0100001, "co2_change": 1e-3}.get(k, 1e-6)
            assert close(got[cid][k], v, tol), (cid, k, got[cid][k], v)


def test_feedback_records(spark, data_dir, periods):
    stored = table_rows(data_dir, "stored_readings")
    expected = {}
    for a in table_rows(data_dir, "feedback_answers"):
        if a["room"] is None or a["accurate_prediction"] is None:
            continue
        ts = bf.as_utc(a["answered_ts"])
        cands = [p for p in periods.values() if bf.key(p["room"]) == bf.key(a["room"])
                 and p["active_from"] <= ts < p["active_until"]]
        if not cands:
            continue
        p = max(cands, key=lambda p: (p["active_from"], p["prediction_id"]))
        if p["open_class"] is None:
            continue
        local = ts.astimezone(bf.BERLIN).replace(tzinfo=None)
        times = [r["timestamp"] for r in stored if bf.key(r["classroom_number"]) == bf.key(a["room"])
                 and r["timestamp"] <= local]
        row = (p["temperature"], p["humidity"], p["co2"], max(times) if times else None, p["ambient_temp"],
               p["open_class"] if a["accurate_prediction"] == 1 else 1 - p["open_class"])
        if None not in row:
            expected[a["answer_id"]] = row
    got = {r["answer_id"]: (r["temperature"], r["humidity"], r["co2"], r["timestamp"],
                            r["outdoor_temperature"], r["accurate_prediction"])
           for r in advice.feedback_records(spark, data_dir).collect()}
    assert got == expected


def test_percent_change_and_verdict_cases(spark):
    from pyspark.sql import functions as F
    from roomair.functions.numeric import percent_change, verdict
    df = spark.createDataFrame([(1200.0, 900.0), (20.0, 21.0), (0.0, 5.0), (None, 5.0)], "b double, a double")
    got = [(round(r[0], 6), r[1]) for r in df.select(percent_change(F.col("b"), F.col("a")).alias("c"))
           .select("c", verdict(F.col("c"))).collect()]
    assert got == [(-25.0, "improved"), (5.0, "worse"), (0.0, "unchanged"), (0.0, "unchanged")]


def test_advice_minutes_cases(spark):
    from pyspark.sql import functions as F
    from roomair.functions import rules
    df = spark.createDataFrame([(0.4,), (0.5,), (2.5,), (3.5,), (-0.55,)], "d double")
    got = [r[0] for r in df.select(rules.advice_minutes(F.lit(1), F.col("d"))).collect()]
    assert got == [1, 1, 2, 4, -1]
    df = spark.createDataFrame([(123.9,), (3.5,), (45.2,), (-0.55,), (-5.2,), (-12.3,)], "d double")
    got = [r[0] for r in df.select(rules.two_character_minutes(F.col("d"))).collect()]
    assert got == [12, 3, 45, 0, -5, -1]


@pytest.mark.parametrize("name", sorted(advice.SQL_CHECKED))
def test_matches_sql(spark, data_dir, name):
    job, sql = advice.SQL_CHECKED[name]
    assert rows_of(job(spark, data_dir)) == duck_rows(data_dir, sql, ["prediction_log", "prediction_clears",
                                                                      "advice_clicks", "feedback_answers",
                                                                      "stored_readings"])


def test_answers_are_matched_with_the_log_once(spark, sf_small):
    # what follows reads the matched answers, not the log again
    assert not any("prediction_log" in f for f in advice.feedback_records(spark, sf_small).inputFiles())
    assert not any("prediction_log" in f for f in advice.airing_outcomes(spark, sf_small).inputFiles())


def test_judged_advice_reads_the_log_once(spark, sf_small):
    judged = advice.judged_advice(spark, sf_small)
    assert not any("prediction_log" in f for f in judged.inputFiles())
    assert judged.count() == advice.feedback_records(spark, sf_small).count() > 0
