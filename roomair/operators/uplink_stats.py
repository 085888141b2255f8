"""Delivery statistics of the landed messages: repeated deliveries and per-device activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomair.sources import uplinks as up


def payload_digest():
    """SHA-256 of the payload bytes: equal payloads share it, and shuffles move
    32 bytes instead of the payload."""
    return F.sha2(F.col("payload"), 256)


def dedup_deliveries(uplinks: DataFrame) -> DataFrame:
    """One row per distinct (topic, payload): earliest landing and delivery count."""
    first = F.min(F.struct("arrival_ts", "msg_id"))
    return (uplinks.withColumn("digest", payload_digest())
            .groupBy("topic", "digest")
            .agg(first.alias("first"), F.count(F.lit(1)).alias("copies"))
            .select(F.col("first.msg_id").alias("msg_id"), "topic",
                    F.col("first.arrival_ts").alias("arrival_ts"), "copies"))


def device_activity(uplinks: DataFrame, devices: DataFrame) -> DataFrame:
    """Per sending device: messages, distinct payloads, readings, last reading time,
    and whether the device is registered."""
    classified = up.classify_uplinks(uplinks.withColumn("digest", payload_digest()), devices,
                                     keep=("digest",))
    usable = F.col("reason").isNull()
    per_payload = (classified.groupBy("dev_eui", "digest")
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.count(F.when(usable, F.lit(1))).alias("r"),
                        F.max(F.when(usable, F.col("event_ts"))).alias("last")))
    per_device = (per_payload.groupBy("dev_eui")
                  .agg(F.sum("n").cast("long").alias("messages"),
                       F.count(F.lit(1)).alias("distinct_payloads"),
                       F.sum("r").cast("long").alias("readings"),
                       F.max("last").alias("last_event_ts")))
    known = devices.select("dev_eui").distinct().withColumn("registered", F.lit(True))
    return (per_device.join(known, "dev_eui", "left")
            .select("dev_eui", "messages", "distinct_payloads", "readings", "last_event_ts",
                    F.coalesce(F.col("registered"), F.lit(False)).alias("registered")))
