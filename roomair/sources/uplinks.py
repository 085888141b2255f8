"""Sensor uplinks: decode landed messages and turn them into readings.

An uplink is ``(msg_id, arrival_ts, topic, payload)`` where the topic is
``application/<app>/device/<dev_eui>/event/<type>`` and the payload is UTF-8
JSON ``{"time": ..., "object": {...}, ...}``.  The same expressions serve the
batch replay and the stream (:mod:`roomair.streaming`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomair.config import KIND_METRICS, LOCAL_ZONE, METRICS
from roomair.functions.numeric import json_numbers, round2
from roomair.functions.time import local_minute, parse_iso_instant
from roomair.sources.schemas import PAYLOAD

UPLINK_SUFFIX = "/event/up"

READING_COLUMNS = ("msg_id", "dev_eui", "room", "kind", "event_ts", "local_minute") + METRICS


def device_of(topic: Column) -> Column:
    """The topic segment after 'device/'; null when the topic has none."""
    found = F.regexp_extract(topic, r"(?:^|/)device/([^/]*)", 1)
    return F.when(topic.rlike(r"(^|/)device/"), found)


def event_type_of(topic: Column) -> Column:
    """The last path segment of the topic."""
    return F.substring_index(topic, "/", -1)


def decode_uplinks(uplinks: DataFrame, keep: tuple = ()) -> DataFrame:
    """Parse topic and payload of every uplink (one output row per input row).

    ``json_ok`` is true when the payload is valid UTF-8 holding one JSON
    object and nothing else.  Metric values are read whatever the device kind;
    null, NaN or anything but a JSON number becomes null, as does a ``time``
    that is not a string, and a message counter that is not a whole number.

    The payload text and its parse are produced by a one-element ``inline``:
    predicates pushed down later cannot be rewritten into copies of the
    parser, so each payload is parsed exactly once.
    """
    text = F.col("payload").cast("string")
    # inside brackets, anything after the object is an error or a second element
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(PAYLOAD),
                         {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"})
    staged = uplinks.select("*", F.inline(F.array(F.struct(text.alias("_text"), parsed.alias("_p")))))
    first = F.get("_p", F.lit(0))
    # the text is checked once; every member of an unusable payload is null
    usable = F.when(F.is_valid_utf8(F.col("_text")) & (F.size("_p") == 1), first)
    checked = staged.select("*", F.inline(F.array(F.struct(usable.alias("_object")))))
    p = F.col("_object")
    checked = checked.select("*", F.inline(F.array(F.struct(json_numbers(p["object"], METRICS).alias("_metrics")))))
    return checked.select(
        "msg_id", "arrival_ts", "topic", *keep,
        device_of(F.col("topic")).alias("dev_eui"),
        event_type_of(F.col("topic")).alias("event_type"),
        p.isNotNull().alias("json_ok"),
        p["deduplicationId"].alias("dedup_id"),
        F.when(F.schema_of_variant(p["time"]) == "STRING",
               F.try_variant_get(p["time"], "$", "string")).alias("time_text"),
        F.when(F.schema_of_variant(p["fCnt"]) == "BIGINT",
               F.try_variant_get(p["fCnt"], "$", "bigint")).alias("frame_count"),
        *[F.get("_metrics", F.lit(i)).alias(m) for i, m in enumerate(METRICS)])


def registered_devices(devices: DataFrame) -> DataFrame:
    """Installed devices: non-null room, kind trimmed and lower-cased."""
    return (devices.where(F.col("room").isNotNull())
            .select("dev_eui", "room", F.lower(F.trim("kind")).alias("kind")))


def classify_uplinks(uplinks: DataFrame, devices: DataFrame, zone: str = LOCAL_ZONE,
                     keep: tuple = ()) -> DataFrame:
    """Every '/event/up' message with its decoded reading and a reject reason.

    ``reason`` is null for a usable message; otherwise 'unknown_device',
    'bad_payload' or 'bad_time'.  Metrics are routed by device kind and
    rounded to 2 places.
    """
    decoded = decode_uplinks(uplinks.where(F.col("topic").endswith(UPLINK_SUFFIX)), keep)
    devs = registered_devices(devices)
    # as with the payload, no filter repeats the parsing of a one-element ``inline``
    timed = decoded.select("*", F.inline(F.array(F.struct(parse_iso_instant(F.col("time_text")).alias("event_ts")))))
    joined = timed.join(devs, "dev_eui", "left")
    routed = {m: F.when(F.col("kind") == kind, round2(F.col(m)))
              for kind, ms in KIND_METRICS.items() for m in ms}
    reason = (F.when(F.col("room").isNull(), F.lit("unknown_device"))
              .when(~F.col("json_ok"), F.lit("bad_payload"))
              .when(F.col("event_ts").isNull(), F.lit("bad_time")))
    return (joined
            .select("msg_id", "arrival_ts", "dev_eui", "room", "kind", "event_ts",
                    local_minute(F.col("event_ts"), zone).alias("local_minute"),
                    *[routed.get(m, F.lit(None).cast("double")).alias(m) for m in METRICS],
                    reason.alias("reason"), *keep))


def readings(uplinks: DataFrame, devices: DataFrame, zone: str = LOCAL_ZONE,
             with_arrival: bool = False) -> DataFrame:
    """One reading per usable uplink; repeated deliveries stay separate rows."""
    cols = READING_COLUMNS + (("arrival_ts",) if with_arrival else ())
    return classify_uplinks(uplinks, devices, zone).where(F.col("reason").isNull()).select(*cols)


def rejects(uplinks: DataFrame, devices: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """The '/event/up' messages that gave no reading, with the reason."""
    return (classify_uplinks(uplinks, devices, zone).where(F.col("reason").isNotNull())
            .select("msg_id", "arrival_ts", "dev_eui", "reason"))


def complete_climate(readings_df: DataFrame) -> DataFrame:
    """Stored-readings rows: climate readings with co2, temperature and humidity present."""
    return (readings_df
            .where((F.col("kind") == "climate") & F.col("co2").isNotNull()
                   & F.col("temperature").isNotNull() & F.col("humidity").isNotNull())
            .select("msg_id", F.col("local_minute").alias("timestamp"),
                    F.col("co2").alias("co2_values"), "temperature", "humidity",
                    F.col("room").alias("classroom_number")))
