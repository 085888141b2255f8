"""History sources: the two CSV-style sensor exports, the hourly weather file
and the vendor's wide export.  Each is read with its declared schema; the
same readers take CSV paths (``read_*_csv``) or the Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomair.functions.time import compact_hour, written_minute
from roomair.sources import schemas

EXPORT_COLUMNS = ("export", "export_file", "dev_eui", "room", "minute_ts", "co2", "temperature", "humidity")


def read_exports_csv(spark: SparkSession, co2_paths, temp_paths) -> tuple[DataFrame, DataFrame]:
    """Read the CO2 and temperature export files (header row, declared schema)."""
    co2 = spark.read.csv(co2_paths, schema=schemas.CO2_EXPORT, header=True)
    temp = spark.read.csv(temp_paths, schema=schemas.TEMP_EXPORT, header=True)
    return co2, temp


def read_weather_csv(spark: SparkSession, paths) -> DataFrame:
    """Read ';'-separated hourly weather files (header row, declared schema)."""
    return spark.read.csv(paths, schema=schemas.WEATHER, sep=";", header=True,
                          ignoreLeadingWhiteSpace=True, ignoreTrailingWhiteSpace=True)


def device_rooms(devices: DataFrame) -> DataFrame:
    return devices.select("dev_eui", "room")


def sensor_history(co2_export: DataFrame, temp_export: DataFrame, devices: DataFrame) -> DataFrame:
    """Both exports as one history: room, written wall-clock minute, values.

    Rows whose time does not parse are dropped; both export files are kept, so
    the overlap day appears twice, as in a union of all rows.
    """
    co2 = co2_export.select(F.lit("co2").alias("export"), "export_file", "dev_eui", "time",
                            "co2", "temperature", "humidity")
    temp = temp_export.select(F.lit("temperature").alias("export"), "export_file", "dev_eui", "time",
                              F.lit(None).cast("double").alias("co2"), "temperature",
                              F.lit(None).cast("double").alias("humidity"))
    # in a one-element ``inline``, so that no filter repeats the parsing
    both = co2.unionByName(temp).select("*", F.inline(F.array(F.struct(written_minute(F.col("time")).alias("minute_ts")))))
    return (both.where(F.col("minute_ts").isNotNull())
            .join(device_rooms(devices), "dev_eui", "left")
            .select(*EXPORT_COLUMNS))


def weather_hours(weather: DataFrame) -> DataFrame:
    """Station, hour as written, and air temperature (the -999 marker kept)."""
    return (weather.withColumn("hour_ts", compact_hour(F.col("mess_datum")))
            .where(F.col("hour_ts").isNotNull())
            .select("stations_id", "hour_ts", F.col("tt_tu").alias("ambient_temp")))


def wide_history(wide_export: DataFrame, devices: DataFrame) -> DataFrame:
    """The vendor export under canonical names, each module resolved to its room."""
    labels = devices.groupBy(F.col("label").alias("module")).agg(F.min("room").alias("room"))
    return (wide_export.join(labels, "module", "left")
            .select("room", F.col("time").alias("timestamp"), "co2", "temperature", "humidity", "tvoc",
                    F.col("outdoor_temperature").alias("ambient_temp")))
