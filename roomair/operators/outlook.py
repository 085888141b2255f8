"""How long a room has until its air is stale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomair.config import LessonSpec, TickSpec
from roomair.functions.time import minute_of_hour, utc_hour, wall_clock
from roomair.operators.ticks import explode_ticks


def minutes_until_stale(tick: Column, co2: Column, spec: LessonSpec = LessonSpec()) -> Column:
    """Minutes from ``tick`` until CO2 passes ``spec.limit``, null if that isn't expected within ``spec.horizon``.

    CO2 only rises while lessons are on, at the pace of a full class.
    """
    local = wall_clock(tick)
    now = F.hour(local) * 60 + F.minute(local)
    rise = F.greatest((spec.limit - co2) / spec.rise_per_minute, F.lit(0.1))
    left = F.greatest(spec.first_minute - now, F.lit(0)) + rise
    expected = (F.weekday(local) < 5) & (now + left <= spec.last_minute) & (left <= spec.horizon)
    return F.when(co2 > spec.limit, 0.0).when(expected, left)


def co2_outlook(readings: DataFrame, spec: LessonSpec = LessonSpec(), ticks: TickSpec = TickSpec()) -> DataFrame:
    """``room, tick_ts, co2_now, minutes_left`` per room and 10-minute tick with a CO2 reading since the hour began."""
    bucket = F.floor(minute_of_hour(F.col("event_ts")) / ticks.step_minutes).cast("int")
    latest = F.max(F.struct("event_ts", "msg_id", "co2"))
    newest = (readings.where(F.col("co2").isNotNull() & (F.col("co2") != spec.error_value))
              .groupBy("room", utc_hour(F.col("event_ts")).alias("hour_ts"), bucket.alias("bucket")).agg(latest.alias("last")))
    known = explode_ticks(newest, ticks).groupBy("room", "hour_ts", "k").agg(F.max("last").alias("last"))
    tick = F.col("hour_ts") + F.make_dt_interval(mins=F.col("k") * ticks.step_minutes)
    return known.select("room", tick.alias("tick_ts"), F.col("last.co2").alias("co2_now")).withColumn(
        "minutes_left", minutes_until_stale(F.col("tick_ts"), F.col("co2_now"), spec))
