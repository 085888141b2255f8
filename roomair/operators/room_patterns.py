"""Patterns in a room's CO2: its typical week, and days like no other."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomair.operators.readings import ROOM

#: Size of the quantile sketches: ranks are off by about 0.3 % of a group.
SKETCH = 1000
QUANTILES = {"co2_p10": 0.1, "co2_p50": 0.5, "co2_p90": 0.9}
#: Two days are compared if they share this many hours.
SHARED_HOURS = 12
#: Days that are compared with all days of their room at once.
BLOCK = 256


def _known(stored: DataFrame) -> DataFrame:
    return stored.where(F.col("co2_values").isNotNull() & ~F.isnan("co2_values"))


def hourly_sketches(stored: DataFrame) -> DataFrame:
    """``day, classroom_number, hour, n_values, sketch``: the distribution of CO2 in every hour of every day."""
    return (_known(stored).groupBy(F.to_date("timestamp").alias("day"), ROOM, F.hour("timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_values"), F.kll_sketch_agg_double("co2_values", F.lit(SKETCH)).alias("sketch")))


def room_profiles(sketches: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """CO2 quantiles per room, weekday (Monday 0) and hour over the days from ``first`` to ``last``, from the sketches alone."""
    if first is not None:
        sketches = sketches.where(F.col("day") >= F.lit(first))
    if last is not None:
        sketches = sketches.where(F.col("day") <= F.lit(last))
    merged = (sketches.groupBy(ROOM, F.weekday("day").alias("day_of_week"), "hour")
              .agg(F.sum("n_values").alias("n_values"), F.kll_merge_agg_double("sketch", F.lit(SKETCH)).alias("sketch")))
    return merged.select(ROOM, "day_of_week", "hour", "n_values", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()])


def day_curves(stored: DataFrame) -> DataFrame:
    """``classroom_number, day, curve``: 24 hourly means of CO2, null where an hour has none; repeated inserts count once."""
    hours = (_known(stored).select(ROOM, "timestamp", "co2_values").distinct()
             .groupBy(ROOM, F.to_date("timestamp").alias("day"), F.hour("timestamp").alias("hour"))
             .agg(F.avg("co2_values").alias("mean")))
    means = F.map_from_entries(F.collect_list(F.struct("hour", "mean")))
    return hours.groupBy(ROOM, "day").agg(means.alias("means")).select(
        ROOM, "day", F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.element_at("means", h)).alias("curve"))


def _nearest_days(days: pa.Table) -> pa.Table:
    """For the days of one room the most similar other day, the earliest on ties."""
    days = days.sort_by("day")
    curves = np.array(days.column("curve").combine_chunks().flatten().to_numpy(zero_copy_only=False), dtype=float).reshape(-1, 24)
    known = ~np.isnan(curves)
    filled = np.where(known, curves, 0.0)
    nearest, distance = np.zeros(len(curves), dtype=np.int64), np.full(len(curves), np.inf)
    for first in range(0, len(curves), BLOCK):
        block = slice(first, first + BLOCK)
        shared, squares = np.zeros((2, len(curves[block]), len(curves)))
        for hour in range(24):
            both = known[block, hour, None] & known[None, :, hour]
            shared += both
            squares += np.where(both, filled[block, hour, None] - filled[None, :, hour], 0.0) ** 2
        apart = np.where(shared >= SHARED_HOURS, squares / np.maximum(shared, 1), np.inf)
        apart[np.arange(len(apart)), np.arange(first, first + len(apart))] = np.inf
        nearest[block] = apart.argmin(axis=1)
        distance[block] = np.sqrt(apart.min(axis=1))
    found = np.flatnonzero(np.isfinite(distance))
    return pa.table({ROOM: days.column(ROOM).take(found), "day": days.column("day").take(found),
                     "nearest_day": days.column("day").take(nearest[found]), "distance": distance[found]})


def unusual_days(stored: DataFrame) -> DataFrame:
    """How far each room's day lies from its most similar other day.

    A task holds the curves of one room's days, 24 numbers each, however many readings they have.
    """
    return day_curves(stored).groupBy(ROOM).applyInArrow(
        _nearest_days, f"{ROOM} string, day date, nearest_day date, distance double")
