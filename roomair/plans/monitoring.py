"""Live monitoring jobs over the sensor messages: dashboard, aligned minutes,
chart series, inherited clocks and delivery statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomair.config import AS_OF, METRICS
from roomair.functions.numeric import round2
from roomair.operators import device_health, uplink_stats
from roomair.operators import monitoring as mon
from roomair.operators.fill import forward_fill
from roomair.plans.live import sensor_readings
from roomair.session import share_package, use_utc
from roomair.sources.tables import read_table


def dashboard_status(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Per room: latest values since the clock hour of ``as_of`` (default: the
    newest reading), their colour bands and the number of raised alerts."""
    reads = sensor_readings(spark, data_dir)
    as_of_col = None if as_of is None else F.lit(as_of).cast("timestamp")
    rooms = (read_table(spark, data_dir, "devices").where(F.col("room").isNotNull())
             .select("room").distinct())
    return mon.dashboard(reads, rooms, as_of_col)


def stale_devices(spark: SparkSession, data_dir: str, as_of: str = AS_OF, max_age_minutes: int = 10) -> DataFrame:
    """Installed devices whose last usable reading (or installation) is older than ``max_age_minutes`` at ``as_of``."""
    at = F.lit(as_of).cast("timestamp")
    last = (sensor_readings(spark, data_dir).where(F.col("event_ts") <= at)
            .groupBy("dev_eui").agg(F.max("event_ts").alias("last_event_ts")))
    devices = (read_table(spark, data_dir, "devices").where(F.col("room").isNotNull())
               .select("dev_eui", "room", F.lower(F.trim("kind")).alias("kind"), "installed_ts"))
    return (devices.join(last, "dev_eui", "left")
            .where(F.coalesce("last_event_ts", "installed_ts") < at - F.expr(f"INTERVAL {max_age_minutes} MINUTES"))
            .select("dev_eui", "room", "kind", "last_event_ts"))


def align_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per room and local minute combining the three feeds."""
    return mon.align_feeds(sensor_readings(spark, data_dir)).select(
        "room", "local_minute", "co2", "temperature", "humidity", "tvoc", "ambient_temp")


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room and local hour: sorted minutes and five gap-filled series."""
    return mon.chart_series(mon.align_feeds(sensor_readings(spark, data_dir)))


def charts_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room, local hour and metric: the gap-filled series, its guide lines and its mean, min and max."""
    charts = mon.with_guides(chart_series(spark, data_dir))
    metrics = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("series"),
                                 F.col(f"{m}_guide_low").alias("low_guide"),
                                 F.col(f"{m}_guide_high").alias("high_guide")) for m in METRICS])
    known = F.filter("series", lambda v: v.isNotNull())
    mean = F.when(F.size(known) > 0, F.aggregate(known, F.lit(0.0), lambda total, v: total + v) / F.size(known))
    return charts.select("room", "hour_ts", "minutes", F.inline(metrics)).select(
        "room", "hour_ts", "metric", "minutes", "series", "low_guide", "high_guide", round2(mean).alias("mean_value"),
        round2(F.array_min(known)).alias("min_value"), round2(F.array_max(known)).alias("max_value"))


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room, local hour and metric: mean, min and max of the gap-filled series."""
    return mon.series_summary(mon.align_feeds(sensor_readings(spark, data_dir)))


def inherit_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """TVOC and outdoor readings take the minute of the room's latest climate
    reading that arrived before them."""
    reads = sensor_readings(spark, data_dir, with_arrival=True).withColumn(
        "inherited_minute", F.when(F.col("kind") == "climate", F.col("local_minute")))
    filled = forward_fill(reads, ["inherited_minute"], ["room"],
                          [("arrival_ts", True, False), ("msg_id", True, False)])
    return filled.select("msg_id", "room", "kind", "local_minute", "inherited_minute")


def device_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sending device: messages, distinct payloads, readings, last reading, registration."""
    use_utc(spark)
    return uplink_stats.device_activity(read_table(spark, data_dir, "uplinks", spread=True),
                                        read_table(spark, data_dir, "devices"))


def dedup_uplinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated deliveries of one message collapse to its first landing."""
    use_utc(spark)
    return uplink_stats.dedup_deliveries(read_table(spark, data_dir, "uplinks", spread=True))


def message_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and day: messages received, and those lost, told from gaps in the message counter."""
    use_utc(spark)
    return device_health.message_loss(read_table(spark, data_dir, "uplinks", spread=True))


def device_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each device's clock is behind, and how fast it drifts."""
    share_package(spark)
    return device_health.clock_offsets(sensor_readings(spark, data_dir, with_arrival=True))


DEDUP_UPLINKS_SQL = """
SELECT arg_min(msg_id, (arrival_ts, msg_id)) AS msg_id, topic,
       min(arrival_ts) AS arrival_ts, count(*) AS copies
FROM uplinks GROUP BY topic, payload
"""


def room_daily_comfort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room and local day: how many aligned, gap-filled minutes met the comfort rule."""
    return mon.daily_comfort(mon.align_feeds(sensor_readings(spark, data_dir)))
