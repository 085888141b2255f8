"""Live jobs over the sensor messages: decoding, readings, ticks and advice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomair.operators.advice import rule_advice
from roomair.operators.ticks import tick_features as tick_features_of
from roomair.session import use_utc
from roomair.sources import uplinks as up
from roomair.sources.tables import read_table

TICK_COLUMNS = ("room", "tick_ts", "n_readings", "co2", "temperature", "humidity", "tvoc",
                "ambient_temp", "feature_ts", "hour", "day_of_week", "month")


def sensor_readings(spark: SparkSession, data_dir: str, with_arrival: bool = False) -> DataFrame:
    """Readings of every usable uplink of ``data_dir``."""
    use_utc(spark)
    return up.readings(read_table(spark, data_dir, "uplinks", spread=True), read_table(spark, data_dir, "devices"),
                       with_arrival=with_arrival)


def decode_uplinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic and payload of every landed message, parsed with a declared schema."""
    use_utc(spark)
    return up.decode_uplinks(read_table(spark, data_dir, "uplinks", spread=True)).select(
        "msg_id", "dev_eui", "event_type", "json_ok", "dedup_id", "time_text", "co2",
        "temperature", "humidity", "tvoc", "ambient_temp")


def ingest_uplinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch replay of the ingest stream: one routed, rounded reading per usable message."""
    return sensor_readings(spark, data_dir)


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """'/event/up' messages that gave no reading, with the reason."""
    use_utc(spark)
    return up.rejects(read_table(spark, data_dir, "uplinks", spread=True), read_table(spark, data_dir, "devices"))


def local_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device time text -> Berlin wall-clock minute for every message with a time string."""
    use_utc(spark)
    decoded = up.decode_uplinks(read_table(spark, data_dir, "uplinks", spread=True))
    from roomair.functions.time import local_minute as to_local, parse_iso_instant
    return (decoded.where(F.col("json_ok") & F.col("time_text").isNotNull())
            .select("msg_id", "time_text", to_local(parse_iso_instant(F.col("time_text"))).alias("local_minute")))


def climate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the live system appends to the stored readings table (no deduplication)."""
    return up.complete_climate(sensor_readings(spark, data_dir))


def tick_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean features per room and 10-minute tick since the start of the clock hour."""
    return tick_features_of(sensor_readings(spark, data_dir)).select(*TICK_COLUMNS)


def rule_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open-the-window advice per room and tick from the labelling rules."""
    return rule_advice(tick_features(spark, data_dir))
