"""Operators over the stored readings table (one climate reading per row).

Stored readings: ``reading_id, timestamp (Berlin minute), co2_values,
temperature, humidity, classroom_number``.  Several writer processes may have
inserted the same reading more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomair.config import DEFAULT_ALERTS, StatusBands
from roomair.functions import rules
from roomair.functions.time import add_minutes

ROOM = "classroom_number"
VALUES = ("co2_values", "temperature", "humidity")
#: stored column -> metric name used by the rule sets
METRIC_OF = {"co2_values": "co2", "temperature": "temperature", "humidity": "humidity"}


def _metrics():
    return {"co2": F.col("co2_values"), "temperature": F.col("temperature"),
            "humidity": F.col("humidity")}


def dedup_readings(stored: DataFrame) -> DataFrame:
    """One row per group of equal readings (nulls equal): least id and copy count."""
    return (stored.groupBy(ROOM, "timestamp", *VALUES)
            .agg(F.min("reading_id").alias("reading_id"), F.count(F.lit(1)).alias("copies"))
            .select("reading_id", ROOM, "timestamp", *VALUES, "copies"))


def status_bands(stored: DataFrame, bands: StatusBands = StatusBands()) -> DataFrame:
    """Colour band and range position of each reading's three metrics."""
    cols = []
    for col, metric in METRIC_OF.items():
        cols.append(rules.band(F.col(col), bands.for_metric(metric)).alias(f"{metric}_band"))
    for col, metric in METRIC_OF.items():
        cols.append(rules.range_position(F.col(col), bands.for_metric(metric)).alias(f"{metric}_position"))
    return stored.select("reading_id", *cols)


def alerts(stored: DataFrame, alert_rules=DEFAULT_ALERTS) -> DataFrame:
    """One row per reading and raised alert."""
    return stored.select("reading_id", ROOM, "timestamp",
                         F.explode(rules.raised_alerts(_metrics(), alert_rules)).alias("alert"))


def daily_summary(stored: DataFrame, red_above: float = StatusBands().co2.high,
                  alert_rules=DEFAULT_ALERTS) -> DataFrame:
    """Counts, CO2 statistics, means, red-CO2 minutes and alerts per room and day.

    Two aggregation levels: per (room, day, minute) first — which also gives
    the distinct red minutes without a distinct aggregate — then per (room, day).
    """
    per_minute = (stored
                  .withColumn("day", F.to_date("timestamp"))
                  .groupBy(ROOM, "day", "timestamp")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.sum("co2_values").alias("co2_sum"), F.count("co2_values").alias("co2_n"),
                       F.min("co2_values").alias("co2_min"), F.max("co2_values").alias("co2_max"),
                       F.sum("temperature").alias("t_sum"), F.count("temperature").alias("t_n"),
                       F.sum("humidity").alias("h_sum"), F.count("humidity").alias("h_n"),
                       F.max((F.col("co2_values") > red_above).cast("int")).alias("red"),
                       F.sum(rules.alert_count(_metrics(), alert_rules)).alias("alerts")))
    return (per_minute.groupBy(ROOM, "day")
            .agg(F.sum("n").alias("n_rows"),
                 (F.sum("co2_sum") / F.sum("co2_n")).alias("co2_mean"),
                 F.min("co2_min").alias("co2_min"), F.max("co2_max").alias("co2_max"),
                 (F.sum("t_sum") / F.sum("t_n")).alias("temperature_mean"),
                 (F.sum("h_sum") / F.sum("h_n")).alias("humidity_mean"),
                 F.coalesce(F.sum("red"), F.lit(0)).cast("long").alias("red_co2_minutes"),
                 F.sum("alerts").cast("long").alias("alerts"))
            .select(ROOM, "day", F.col("n_rows").cast("long"), "co2_mean", "co2_min", "co2_max",
                    "temperature_mean", "humidity_mean", "red_co2_minutes", "alerts"))


def daily_co2_quantiles(stored: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of CO2 per room and day.

    ``percentile_approx`` returns values of the group whose rank is within
    ``n / accuracy`` of the exact rank, from mergeable sketches (one shuffle).
    """
    q = F.percentile_approx("co2_values", [0.5, 0.9], accuracy)
    return (stored.where(F.col("co2_values").isNotNull())
            .withColumn("day", F.to_date("timestamp"))
            .groupBy(ROOM, "day")
            .agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
            .select(ROOM, "day", "n_values", F.col("q")[0].alias("co2_p50"), F.col("q")[1].alias("co2_p90")))


def daily_minute_coverage(stored: DataFrame) -> DataFrame:
    """Row count and distinct reading minutes per room and day.

    A day has at most 1,500 minutes, so counting the minutes exactly is cheaper than a sketch.
    """
    return (distinct_minutes(stored).groupBy(ROOM, F.to_date("timestamp").alias("day"))
            .agg(F.sum("n_rows").alias("n_rows"), F.count("timestamp").alias("minutes_est")))


def distinct_minutes(stored: DataFrame) -> DataFrame:
    """The time axis: each room's distinct minutes with their row counts."""
    return stored.groupBy(ROOM, "timestamp").agg(F.count(F.lit(1)).alias("n_rows"))


def time_span(stored: DataFrame) -> DataFrame:
    """First and last reading minute and row count per room."""
    return stored.groupBy(ROOM).agg(F.min("timestamp").alias("first_ts"),
                                    F.max("timestamp").alias("last_ts"),
                                    F.count(F.lit(1)).alias("n_rows"))


def mean_since(stored: DataFrame, since, horizon_minutes: int = 0) -> DataFrame:
    """Per room, means of the readings strictly after ``since + horizon``.

    The filtered aggregate reads only the matching rows (the predicate reaches
    the scan); the room list comes from a one-column scan, and rooms without
    rows keep one row with null means and ``n_rows`` 0.
    """
    since_col = F.lit(since).cast("timestamp_ntz")
    bound = add_minutes(since_col, horizon_minutes) if horizon_minutes else since_col
    rooms = stored.select(ROOM).distinct()
    stats = (stored.where(F.col("timestamp") > bound)
             .groupBy(ROOM)
             .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("co2_values").alias("co2"),
                  F.avg("temperature").alias("temperature"), F.avg("humidity").alias("humidity")))
    return (rooms.join(stats, ROOM, "left")
            .select(ROOM, since_col.alias("since_ts"),
                    F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
                    "co2", "temperature", "humidity"))
