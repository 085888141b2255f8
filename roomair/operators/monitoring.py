"""Live monitoring: latest values, per-minute alignment of the three feeds,
chart series and their summaries.

All of them aggregate with ``max_by`` over an ``(event_ts, msg_id)`` ordering,
which Spark computes partially on the map side, so a room sending much more
than others does not concentrate raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomair.config import METRICS, ChartGuides, StatusBands
from roomair.functions import rules
from roomair.functions.numeric import round2
from roomair.functions.time import utc_hour
from roomair.session import shared_root


def recency(*cols: str) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def latest_non_null(metric: str, order=("event_ts", "msg_id")) -> Column:
    """The value of the latest row (by ``order``) among rows where it is not null."""
    return F.max_by(F.col(metric), F.when(F.col(metric).isNotNull(), recency(*order)))


def align_feeds(readings: DataFrame) -> DataFrame:
    """One wide row per room and local minute: each metric's latest non-null value."""
    return (readings.groupBy("room", "local_minute")
            .agg(*[latest_non_null(m).alias(m) for m in METRICS]))


def latest_per_hour(readings: DataFrame, with_minute: bool = False) -> DataFrame:
    """Per room and UTC hour: latest value of each metric and latest climate time
    (and, if asked, the latest climate reading's local minute)."""
    extra = [F.max_by(F.col("local_minute"), F.when(F.col("kind") == "climate", recency("event_ts", "msg_id")))
             .alias("latest_minute")] if with_minute else []
    return (readings.withColumn("hour_ts", utc_hour(F.col("event_ts")))
            .groupBy("room", "hour_ts")
            .agg(*[latest_non_null(m).alias(m) for m in METRICS],
                 F.max(F.when(F.col("kind") == "climate", F.col("event_ts"))).alias("latest_event_ts"),
                 *extra))


def dashboard(readings: DataFrame, rooms: DataFrame, as_of: Column | None = None,
              bands: StatusBands = StatusBands()) -> DataFrame:
    """Per room: latest values since ``as_of``'s clock hour, bands and alert count.

    ``rooms`` lists the rooms to show; a room without readings shows nulls,
    which are banded red and raise no alert.  Without ``as_of`` the newest
    reading sets the time: every reading is at or before it, so the answer
    is the latest values of the newest hour.  One pass over the readings keeps
    each room's newest hour, and the answer comes from that small table.
    """
    if as_of is None:
        shared_root(readings.sparkSession)
        per_hour = latest_per_hour(readings, with_minute=True)
        per_room = (per_hour.groupBy("room").agg(F.max_by(F.struct(*per_hour.columns[1:]), "hour_ts").alias("_h"))
                    .select("room", "_h.*").checkpoint(eager=True))
        newest = per_room.agg(F.max("hour_ts")).scalar()
        latest = per_room.where(F.col("hour_ts") == newest).drop("hour_ts", "latest_event_ts")
    else:
        window = readings.where((F.col("event_ts") >= utc_hour(as_of)) & (F.col("event_ts") <= as_of))
        latest = (window.groupBy("room")
                  .agg(*[latest_non_null(m).alias(m) for m in METRICS],
                       F.max_by(F.col("local_minute"),
                                F.when(F.col("kind") == "climate", recency("event_ts", "msg_id")))
                       .alias("latest_minute")))
    out = rooms.join(latest, "room", "left")
    metrics = {m: F.col(m) for m in METRICS}
    return out.select(
        "room", "latest_minute", *METRICS,
        *[rules.band(F.col(m), bands.for_metric(m)).alias(f"{m}_band") for m in METRICS],
        rules.alert_count(metrics).alias("alert_count"))


def hourly_filled(aligned: DataFrame) -> DataFrame:
    """Aligned minutes with each metric forward-filled within its room and local hour.

    A room-hour holds at most 60 aligned minutes, so the window is bounded.
    """
    w = (Window.partitionBy("room", "hour_ts").orderBy("local_minute")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (aligned.withColumn("hour_ts", F.date_trunc("hour", F.col("local_minute")).cast("timestamp_ntz"))
            .select("room", "hour_ts", "local_minute",
                    *[F.last(m, ignorenulls=True).over(w).alias(m) for m in METRICS]))


def chart_series(aligned: DataFrame) -> DataFrame:
    """Per room and local hour: the sorted minute axis and five filled series."""
    filled = hourly_filled(aligned)
    points = F.array_sort(F.collect_list(F.struct("local_minute", *METRICS)))
    return (filled.groupBy("room", "hour_ts").agg(points.alias("p"))
            .select("room", "hour_ts",
                    F.col("p.local_minute").alias("minutes"),
                    *[F.col(f"p.{m}").alias(m) for m in METRICS]))


def with_guides(series: DataFrame, guides: ChartGuides = ChartGuides()) -> DataFrame:
    """Add the charts' constant guide lines: per metric a low and a high list as
    long as the minute axis."""
    n = F.size("minutes")
    extra = []
    for m in METRICS:
        g = getattr(guides, m)
        extra += [F.array_repeat(F.lit(g.low), n).alias(f"{m}_guide_low"),
                  F.array_repeat(F.lit(g.high), n).alias(f"{m}_guide_high")]
    return series.select("*", *extra)


def series_summary(aligned: DataFrame) -> DataFrame:
    """Mean, min and max of each filled series per room, local hour and metric."""
    filled = hourly_filled(aligned)
    long = filled.unpivot(["room", "hour_ts", "local_minute"], list(METRICS), "metric", "value")
    return (long.where(F.col("value").isNotNull())
            .groupBy("room", "hour_ts", "metric")
            .agg(round2(F.avg("value")).alias("mean_value"),
                 round2(F.min("value")).alias("min_value"),
                 round2(F.max("value")).alias("max_value")))


def daily_comfort(aligned: DataFrame, rule=None) -> DataFrame:
    """Per room and local day: aligned minutes, minutes whose gap-filled values
    meet the comfort rule, and their share.  A minute missing any metric after
    filling cannot prove comfort and counts as not comfortable."""
    from roomair.config import ComfortRule
    rule = rule or ComfortRule()
    filled = hourly_filled(aligned)
    label = rules.comfort_label(*[F.col(m) for m in METRICS], rule)
    return (filled.withColumn("day", F.to_date("local_minute"))
            .groupBy("room", "day")
            .agg(F.count(F.lit(1)).alias("n_minutes"),
                 F.count(F.when(label == 0, 1)).alias("comfortable_minutes"))
            .withColumn("comfortable_share", F.col("comfortable_minutes") / F.col("n_minutes")))
