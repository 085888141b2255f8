"""Streams equal their batch versions, also across a restart with files landing late."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F
from roomair.plans import live
from tests.helpers import rows_of


@pytest.fixture(params=["sf_small", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _landing(spark, src, scratch, parts):
    """A copy of the tables with uplinks as a folder of files split by a hash (so
    arrival order differs from time order); only the files in ``parts`` land."""
    os.makedirs(scratch, exist_ok=True)
    devices = os.path.join(scratch, "devices.parquet")
    if not os.path.exists(devices):
        shutil.copyfile(os.path.join(src, "devices.parquet"), devices)
    staged = os.path.join(scratch, "_staged")
    if not os.path.exists(staged):
        (spark.read.parquet(os.path.join(src, "uplinks.parquet"))
         .withColumn("_part", F.pmod(F.xxhash64("msg_id"), F.lit(4)))
         .write.partitionBy("_part").parquet(staged))
    target = os.path.join(scratch, "uplinks.parquet")
    os.makedirs(target, exist_ok=True)
    for p in parts:
        part_dir = os.path.join(staged, f"_part={p}")
        for f in os.listdir(part_dir):
            if f.endswith(".parquet"):
                shutil.copyfile(os.path.join(part_dir, f), os.path.join(target, f"p{p}-{f}"))
    return scratch


def test_a_late_reading_changes_clicks_only_until_the_next_readings(spark, scratch_dir):
    import datetime as dt

    from roomair.sources import schemas
    from roomair.streaming import advice as sa
    days = [dt.date(2024, 1, d) for d in (1, 2, 5, 9, 20)]
    readings = spark.createDataFrame(
        [(i, dt.datetime.combine(d, dt.time(8)), 900.0, 21.0, 45.0, "R1") for i, d in enumerate(days)],
        schemas.STORED_READINGS)
    sa.land(readings.withColumn("source", F.lit("reading")), 0, scratch_dir)

    def changed(day):
        late = readings.where(F.to_date("timestamp") == F.lit(day))
        return sorted(r.click_day for r in sa._days_changed(spark, scratch_dir, late, dt.date(2024, 1, 22), 10).collect())

    assert changed(days[0]) == [dt.date(2024, 1, d) for d in range(1, 6)]
    assert changed(days[4]) == [dt.date(2024, 1, d) for d in (20, 21, 22)]


def _land_tables(spark, src, scratch, tables, parts):
    """Land the given hash parts of each table as files of a folder table."""
    staged = os.path.join(scratch, "_staged")
    for t in tables:
        if not os.path.exists(os.path.join(staged, t)):
            df = spark.read.parquet(os.path.join(src, f"{t}.parquet"))
            (df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(3)))
             .write.partitionBy("_part").parquet(os.path.join(staged, t)))
        target = os.path.join(scratch, f"{t}.parquet")
        os.makedirs(target, exist_ok=True)
        for p in parts.get(t, []):
            part_dir = os.path.join(staged, t, f"_part={p}")
            if not os.path.isdir(part_dir):
                continue
            for f in os.listdir(part_dir):
                if f.endswith(".parquet"):
                    shutil.copy(os.path.join(part_dir, f), os.path.join(target, f"p{p}-{f}"))


def test_live_recommendations_use_the_saved_models(spark, sf_mid):
    from pyspark.ml import PipelineModel

    from roomair.plans import models
    first = rows_of(models.live_recommendations(spark, sf_mid))
    saved = [models.saved_model(spark, sf_mid, name) for name in ("Logistic_Regression", "Random_Forest")]
    assert first == rows_of(models.score_ticks(live.tick_features(spark, sf_mid), *map(PipelineModel.load, saved)))
    assert rows_of(models.live_recommendations(spark, sf_mid)) == first
    assert saved == [models.saved_model(spark, sf_mid, name) for name in ("Logistic_Regression", "Random_Forest")]


def test_sinks_write_and_read_back(spark, sf_mid, scratch_dir):
    from roomair.plans import advice, readings
    table = readings.write_dedup_stored_readings(spark, sf_mid, os.path.join(scratch_dir, "dedup"))
    assert rows_of(table) == rows_of(readings.dedup_stored_readings(spark, sf_mid))
    assert rows_of(table) == rows_of(readings.store_dedup_stored_readings(spark, sf_mid))
    out = os.path.join(scratch_dir, "outcomes")
    advice.append_airing_outcomes(spark, sf_mid, out)
    advice.append_airing_outcomes(spark, sf_mid, out)
    assert spark.read.parquet(out).count() == 2 * advice.airing_outcomes(spark, sf_mid).count()
    fb = os.path.join(scratch_dir, "feedback")
    advice.append_feedback_records(spark, sf_mid, fb)
    assert rows_of(spark.read.parquet(fb)) == rows_of(advice.feedback_records(spark, sf_mid))
    assert rows_of(advice.store_feedback_records(spark, sf_mid)) == rows_of(spark.read.parquet(fb))
    assert rows_of(advice.store_airing_outcomes(spark, sf_mid)) == rows_of(advice.airing_outcomes(spark, sf_mid))


def test_upserts_stay_right_when_compacted_and_replayed(spark, scratch_dir):
    import random

    from roomair.sources.sinks import read_upserts, write_upserts
    rng, state, before = random.Random(5), {}, {}
    for batch_id in range(8):
        changed = {k: (batch_id, rng.random() < 0.3) for k in rng.sample(range(12), 4)}
        rows = spark.createDataFrame([(k, v, gone) for k, (v, gone) in changed.items()],
                                     "k int, v int, _deleted boolean")
        for _ in range(2 if batch_id in (3, 4) else 1):  # a restart runs a batch again
            write_upserts(rows, batch_id, scratch_dir, ["k"], compact_every=3)
        before = dict(state)
        state |= {k: v for k, (v, gone) in changed.items() if not gone}
        state = {k: v for k, v in state.items() if not (k in changed and changed[k][1])}
        assert dict(map(tuple, read_upserts(spark, scratch_dir, ["k"]).collect())) == state
    assert dict(map(tuple, read_upserts(spark, scratch_dir, ["k"], before=7).collect())) == before
