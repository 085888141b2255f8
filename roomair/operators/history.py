"""The training history: pair the exports by minute, attach hourly weather and
the vendor export's TVOC, repair gaps and outliers, and label the rows.

Every step is keyed by room; the many-to-many pairings are deliberate (they
are how the history was always merged) and are computed from pre-aggregated
partner counts where possible so that repeated rows do not inflate shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomair.config import ComfortRule, DurationRule, OutlierBounds
from roomair.functions import rules
from roomair.functions.time import calendar_columns
from roomair.operators.fill import forward_fill

PAIRED = ("room", "minute_ts", "co2", "temperature", "humidity")
MERGED = ("room", "minute_ts", "co2", "temperature", "humidity", "ambient_temp", "tvoc")
TRAINING = ("room", "timestamp", "co2", "temperature", "humidity", "tvoc", "ambient_temp",
            "hour", "day_of_week", "month", "open_window")


def pair_on_minute(history: DataFrame) -> DataFrame:
    """Every (CO2 row, temperature row) pair of one room and minute; the CO2 side's
    values win.  The temperature side is reduced to a partner count per
    (room, minute) before the join, and each CO2 row is repeated that often."""
    left = history.where((F.col("export") == "co2") & F.col("room").isNotNull() & F.col("minute_ts").isNotNull())
    partners = (history.where((F.col("export") == "temperature") & F.col("room").isNotNull()
                              & F.col("minute_ts").isNotNull())
                .groupBy("room", "minute_ts").agg(F.count(F.lit(1)).alias("_partners")))
    return (left.join(partners, ["room", "minute_ts"], "inner")
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_partners").cast("int"))))
            .select(*PAIRED))


def room_stations(devices: DataFrame) -> DataFrame:
    """A room's weather station: the least non-null station id of its devices."""
    return (devices.where(F.col("room").isNotNull() & F.col("station_id").isNotNull())
            .groupBy("room").agg(F.min("station_id").alias("stations_id")))


def attach_weather(paired: DataFrame, weather: DataFrame, devices: DataFrame) -> DataFrame:
    """Left join of each row's hour to its room's station weather, clipped to the
    room's span of paired minutes (the lower bound is not floored, so a partial
    first hour gets no weather).  Repeated weather lines multiply rows."""
    spans = paired.groupBy("room").agg(F.min("minute_ts").alias("_lo"), F.max("minute_ts").alias("_hi"))
    kept = (weather.join(room_stations(devices), "stations_id", "inner")
            .join(spans, "room", "inner")
            .where(F.col("hour_ts").between(F.col("_lo"), F.col("_hi")))
            .select("room", "hour_ts", "ambient_temp"))
    keyed = paired.withColumn("hour_ts", F.date_trunc("hour", F.col("minute_ts")).cast("timestamp_ntz"))
    return keyed.join(kept, ["room", "hour_ts"], "left").select(*PAIRED, "ambient_temp")


def attach_tvoc(rows: DataFrame, wide: DataFrame) -> DataFrame:
    """Left join on room and exact timestamp to the vendor export's TVOC."""
    right = (wide.where(F.col("room").isNotNull())
             .select("room", F.col("timestamp").alias("minute_ts"), "tvoc"))
    return rows.join(right, ["room", "minute_ts"], "left").select(*MERGED)


def first_tvoc(rows: DataFrame) -> DataFrame:
    """Each room's first known TVOC."""
    return (rows.where(F.col("tvoc").isNotNull()).groupBy("room")
            .agg(F.min_by("tvoc", F.struct("minute_ts", "tvoc")).alias("_first_tvoc")))


def fill_tvoc(rows: DataFrame, first: DataFrame | None = None) -> DataFrame:
    """Null TVOC takes the nearest earlier known value of the room (order: minute,
    then TVOC ascending with nulls last); leading nulls take the room's first
    known value.

    ``first``: the rows' ``first_tvoc``, if it is at hand.
    """
    order = [("minute_ts", True, False), ("tvoc", True, True)]
    filled = forward_fill(rows, ["tvoc"], ["room"], order)
    return (filled.join(first_tvoc(rows) if first is None else first, "room", "left")
            .withColumn("tvoc", F.coalesce(F.col("tvoc"), F.col("_first_tvoc")))
            .select(*MERGED))


def room_medians(rows: DataFrame, bounds: OutlierBounds = OutlierBounds()) -> DataFrame:
    """Each room's median of the plausible outdoor temperatures (weighted by rows).

    The exact median aggregates a value -> count map, so its memory grows with
    the distinct plausible values (a few thousand), not with the room's rows.
    """
    plausible = F.col("ambient_temp").between(bounds.low, bounds.high)
    return rows.groupBy("room").agg(F.median(F.when(plausible, F.col("ambient_temp"))).alias("_median"))


def replace_outliers(rows: DataFrame, bounds: OutlierBounds = OutlierBounds(),
                     medians: DataFrame | None = None) -> DataFrame:
    """Outdoor temperatures outside the plausible range take the room's median of
    the plausible ones; nulls stay null.

    ``medians``: the rows' ``room_medians``, if they are at hand.
    """
    medians = room_medians(rows, bounds) if medians is None else medians
    out_of_range = (F.col("ambient_temp") < bounds.low) | (F.col("ambient_temp") > bounds.high)
    return (rows.join(medians, "room", "left")
            .withColumn("ambient_temp", F.when(out_of_range, F.col("_median")).otherwise(F.col("ambient_temp")))
            .select(*MERGED))


def label_training_rows(rows: DataFrame, rule: ComfortRule = ComfortRule()) -> DataFrame:
    """Forward-fill every column within the room, drop incomplete rows, add
    calendar fields and the comfort label."""
    order = [("minute_ts", True, False)] + [(c, True, True) for c in
                                            ("co2", "temperature", "humidity", "ambient_temp", "tvoc")]
    metrics = ["co2", "temperature", "humidity", "ambient_temp", "tvoc"]
    filled = forward_fill(rows, metrics, ["room"], order).na.drop()
    c = F.col
    cal = calendar_columns(c("minute_ts"))
    return filled.select(
        "room", c("minute_ts").alias("timestamp"), "co2", "temperature", "humidity", "tvoc", "ambient_temp",
        *[v.alias(k) for k, v in cal.items()],
        rules.comfort_label(c("co2"), c("temperature"), c("humidity"), c("tvoc"), c("ambient_temp"), rule)
        .alias("open_window"))


def comfort_labels(wide_export: DataFrame, rule: ComfortRule = ComfortRule(),
                   duration: DurationRule = DurationRule()) -> DataFrame:
    """Comfort label, airing minutes and calendar fields of every vendor-export row."""
    c = F.col
    cal = calendar_columns(c("time"))
    rows = wide_export.withColumn("ambient_temp", c("outdoor_temperature"))
    return rows.select(
        "module", "time", "co2", "temperature", "humidity", "tvoc", "ambient_temp",
        *[v.alias(k) for k, v in cal.items()],
        rules.comfort_label(c("co2"), c("temperature"), c("humidity"), c("tvoc"), c("ambient_temp"), rule)
        .alias("open_window"),
        rules.airing_minutes(c("co2"), c("temperature"), duration).alias("duration_min"))
