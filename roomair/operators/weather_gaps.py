"""Missing outdoor temperatures, estimated from the other weather stations.

A temperature is the level of its hour over all stations plus the station's own offset.
Offsets are worked out in folds of hours, each from the other folds, and the hour's level
leaves the station itself out, so an estimate never depends on the value that it stands
for.  Sums are kept in whole millionths of a degree, which makes leaving a value out exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOLDS = 5
MISSING = -999.0
UNIT = 1_000_000


def station_hours(weather_hours: DataFrame) -> DataFrame:
    """``stations_id, hour_ts, known``: every hour of the whole span for each station, with the known temperature."""
    valid = (F.col("ambient_temp") != MISSING) & ~F.isnan("ambient_temp")
    known = weather_hours.groupBy("stations_id", "hour_ts").agg(F.max(F.when(valid, F.col("ambient_temp"))).alias("known"))
    span = weather_hours.agg(F.min("hour_ts").alias("first"), F.max("hour_ts").alias("last"))
    hours = F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("hour_ts")
    grid = weather_hours.select("stations_id").distinct().join(F.broadcast(span)).select("stations_id", hours)
    return grid.join(known, ["stations_id", "hour_ts"], "left")


def fill_weather(weather_hours: DataFrame) -> DataFrame:
    """``stations_id, hour_ts, ambient_temp, is_estimated, estimate`` without gaps.

    In an hour that no other station knows, the level of the nearest earlier hour counts, else of the next later one.
    """
    rows = station_hours(weather_hours).withColumn("fold", F.pmod(F.xxhash64("hour_ts"), F.lit(FOLDS)))
    rows = rows.withColumn("value", F.round(F.col("known") * UNIT).cast("long"))
    hour = Window.partitionBy("hour_ts")
    apart = rows.withColumn("apart", F.col("value") - F.avg("value").over(hour).cast("long"))
    sums = apart.groupBy("stations_id", "fold").agg(F.sum("apart").alias("total"), F.count("apart").alias("n"))
    station = Window.partitionBy("stations_id")
    others = ((F.sum("total").over(station) - F.coalesce("total", F.lit(0)))
              / F.nullif(F.sum("n").over(station) - F.col("n"), F.lit(0)))
    offsets = sums.select("stations_id", "fold", F.coalesce(F.round(others), F.lit(0)).cast("long").alias("offset"))
    levelled = rows.join(offsets, ["stations_id", "fold"]).withColumn("level", F.col("value") - F.col("offset"))
    # one row per hour, for hours without another station
    hours = levelled.groupBy("hour_ts").agg(F.avg("value").alias("mean"))
    order = Window.orderBy("hour_ts")
    near = hours.select("hour_ts", F.coalesce(
        F.last("mean", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)),
        F.first("mean", ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing))).alias("near"))
    total = F.sum("level").over(hour) - F.coalesce("level", F.lit(0))
    n = F.count("level").over(hour) - F.col("level").isNotNull().cast("int")
    estimate = (F.coalesce(total / F.nullif(n, F.lit(0)), F.col("near")) + F.col("offset")) / UNIT
    return levelled.join(near, "hour_ts").withColumn("estimate", estimate).select(
        "stations_id", "hour_ts", F.coalesce("known", "estimate").alias("ambient_temp"),
        F.col("known").isNull().alias("is_estimated"), "estimate")
