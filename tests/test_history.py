"""Training-history jobs against their DuckDB statements and worked cases."""

from __future__ import annotations

import datetime as dt

import pytest

from roomair.plans import history
from tests.helpers import duck_rows, rows_of


@pytest.fixture(params=["sf_mid", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", sorted(history.SQL_CHECKED))
def test_matches_sql(spark, data_dir, name):
    job, sql = history.SQL_CHECKED[name]
    assert rows_of(job(spark, data_dir)) == duck_rows(data_dir, sql, history.HISTORY_TABLES)


def test_pairing_multiplies(spark):
    from roomair.operators.history import pair_on_minute
    t = dt.datetime(2024, 1, 1, 10, 0)
    rows = [("co2", "R", t, 500.0 + i, 20.0, 40.0) for i in range(2)] + \
           [("temperature", "R", t, None, 30.0, None) for _ in range(3)]
    df = spark.createDataFrame(rows, "export string, room string, minute_ts timestamp_ntz, co2 double, "
                                     "temperature double, humidity double")
    out = pair_on_minute(df).collect()
    assert len(out) == 6 and all(r["temperature"] == 20.0 for r in out)


def test_outlier_worked_case(spark):
    from roomair.operators.history import replace_outliers
    vals = [-999.0, -2.0, 0.0, 10.0, 20.0, 31.2, 35.0, None]
    t = dt.datetime(2024, 1, 1, 10, 0)
    df = spark.createDataFrame([("R", t, 1.0, 1.0, 1.0, v, 1.0) for v in vals],
                               "room string, minute_ts timestamp_ntz, co2 double, temperature double, "
                               "humidity double, ambient_temp double, tvoc double")
    got = sorted((r["ambient_temp"] for r in replace_outliers(df).collect()), key=lambda v: (v is None, v))
    assert got == sorted([15.0, 15.0, 0.0, 10.0, 20.0, 31.2, 15.0, None], key=lambda v: (v is None, v))


def test_values_per_room_are_joined_without_moving_the_rows(spark, sf_mid):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "16k")  # more than a table of rooms takes, less than the history
    try:
        plan = history.replace_outliers_with_median(spark, sf_mid)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(name, before)
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert len(joins) == 2 and all("BroadcastHashJoin" in line for line in joins), plan


def test_comfort_rule_cases(spark):
    from pyspark.sql import functions as F
    from roomair.functions import rules
    rows = [(1000.0, 22.0, 65.0, 400.0, 25.0), (1000.01, 22.0, 65.0, 400.0, 25.0),
            (1000.0, 22.0, None, 400.0, 25.0)]
    df = spark.createDataFrame(rows, "co2 double, t double, h double, v double, a double")
    got = [r[0] for r in df.select(rules.comfort_label(F.col("co2"), F.col("t"), F.col("h"), F.col("v"),
                                                       F.col("a"))).collect()]
    assert got == [0, 1, 1]
    df = spark.createDataFrame([(1000.0, 21.0), (1450.0, 20.0), (900.0, 21.5), (1900.0, 25.0)], "co2 double, t double")
    got = [round(r[0], 6) for r in df.select(rules.airing_minutes(F.col("co2"), F.col("t"))).collect()]
    assert got == [0.0, 10.0, -0.55, 22.95]


def test_csv_readers_round_trip(spark, sf_small, scratch_dir):
    import os
    from roomair.sources import exports
    from roomair.sources.tables import read_table
    co2, temp = read_table(spark, sf_small, "co2_export"), read_table(spark, sf_small, "temp_export")
    weather = read_table(spark, sf_small, "weather")
    co2.write.option("header", True).csv(os.path.join(scratch_dir, "co2"))
    temp.write.option("header", True).csv(os.path.join(scratch_dir, "temp"))
    weather.write.option("header", True).option("sep", ";").csv(os.path.join(scratch_dir, "weather"))
    co2_csv, temp_csv = exports.read_exports_csv(spark, os.path.join(scratch_dir, "co2"),
                                                 os.path.join(scratch_dir, "temp"))
    # CSV writes empty strings as empty fields, which read back as null
    def blank(df):
        from pyspark.sql import functions as F
        return df.withColumn("time", F.when(F.col("time") != "", F.col("time")))
    assert rows_of(co2_csv) == rows_of(blank(co2))
    assert rows_of(temp_csv) == rows_of(blank(temp))
    w = exports.read_weather_csv(spark, os.path.join(scratch_dir, "weather"))
    assert rows_of(exports.weather_hours(w)) == rows_of(exports.weather_hours(weather))


def test_written_times_are_parsed_once(spark):
    from roomair.sources import exports, schemas
    times = ["2024-03-06T01:00:09.349532+01:00", "2024-03-06 01:00Z", " 2024-03-06T01:00 ", "2024-03-06T01:00:75", "2024-03-06",
             "2024-13-06T01:00:00", None]
    co2 = spark.createDataFrame([(t, "d", 500.0, 20.0, 40.0, "recent") for t in times],
                                "time string, dev_eui string, co2 double, temperature double, humidity double, export_file string")
    devices = spark.createDataFrame([("d", "r")], "dev_eui string, room string")
    history = exports.sensor_history(co2, spark.createDataFrame([], schemas.TEMP_EXPORT), devices)
    assert [str(r["minute_ts"]) for r in history.collect()] == ["2024-03-06 01:00:00"] * 3
    assert history._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1
