"""Jobs that turn the sensor exports, weather and vendor export into the
labelled training table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from roomair.operators import history as hist
from roomair.operators.weather_gaps import fill_weather
from roomair.session import run_folder, shared_root, use_utc
from roomair.sources import exports
from roomair.sources.sinks import overwrite_and_read, write_version
from roomair.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def read_sensor_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both CSV-style exports as one history with room and written minute."""
    return exports.sensor_history(_t(spark, data_dir, "co2_export"), _t(spark, data_dir, "temp_export"),
                                  _t(spark, data_dir, "devices"))


def join_on_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """CO2 rows paired with temperature rows of the same room and minute."""
    return hist.pair_on_minute(read_sensor_exports(spark, data_dir))


def read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly weather as station, hour and air temperature."""
    return exports.weather_hours(_t(spark, data_dir, "weather"))


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station's hourly temperature without gaps, missing ones estimated from the other stations."""
    return fill_weather(read_weather(spark, data_dir))


def join_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired rows with the hourly outdoor temperature of the room's station."""
    return hist.attach_weather(_written(join_on_minute(spark, data_dir), "paired_history"), read_weather(spark, data_dir),
                               _t(spark, data_dir, "devices"))


def read_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vendor export under canonical names with each module's room."""
    return exports.wide_history(_t(spark, data_dir, "wide_export"), _t(spark, data_dir, "devices"))


def join_tvoc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather-enriched rows with the vendor export's TVOC at the exact minute."""
    return hist.attach_tvoc(join_hourly_weather(spark, data_dir), read_wide_export(spark, data_dir))


def _written(df: DataFrame, step: str) -> DataFrame:
    """``df`` written and read back, because the next steps read it several times."""
    return overwrite_and_read(df.sparkSession, df, run_folder(df.sparkSession, step))


def _tvoc_filled(merged: DataFrame) -> DataFrame:
    # written, a table of one row per room has a known size: Spark broadcasts it while it is small,
    # instead of moving every row to its room's task
    return hist.fill_tvoc(merged, first=_written(hist.first_tvoc(merged), "first_tvoc"))


def tvoc_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing TVOC filled from the room's nearest earlier, else later, value."""
    return _tvoc_filled(_written(join_tvoc(spark, data_dir), "merged_history"))


def replace_outliers_with_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implausible outdoor temperatures replaced by the room's median."""
    merged = _written(join_tvoc(spark, data_dir), "merged_history")
    # written for its size, like the first TVOC values
    medians = _written(hist.room_medians(merged), "room_medians")
    return hist.replace_outliers(_tvoc_filled(merged), medians=medians)


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled training rows, not yet in the training table."""
    return hist.label_training_rows(_written(replace_outliers_with_median(spark, data_dir), "repaired_history"))


def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled training table anew from what the sources hold now, and read it back.

    The table lies below the application's checkpoint folder, one for each ``data_dir``.
    Each call writes a version of its own, so earlier results stay readable.
    """
    rows = training_rows(spark, data_dir).select(*hist.TRAINING)
    name = hashlib.sha256(data_dir.encode()).hexdigest()[:16]
    folder = write_version(spark, f"{shared_root(spark)}/roomair/training_table/{name}", rows.write.parquet)
    return spark.read.schema(rows.schema).parquet(folder)


def comfort_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comfort label, airing minutes and calendar fields of every vendor-export row."""
    return hist.comfort_labels(_t(spark, data_dir, "wide_export"))


# DuckDB SQL stating what the jobs above return, over a view per table.  The
# steps build on each other, so each statement is the shared chain of common
# table expressions up to its step.

_HISTORY_STEPS = r"""
exports AS (
  SELECT 'co2' AS export, export_file, dev_eui, time, co2, temperature, humidity FROM co2_export
  UNION ALL
  SELECT 'temperature', export_file, dev_eui, time, CAST(NULL AS DOUBLE), temperature, CAST(NULL AS DOUBLE)
  FROM temp_export),
bare AS (
  SELECT *, regexp_replace(trim(time), '(Z|[+-]\d{2}(:?\d{2})?)$', '') AS bare_time FROM exports),
history AS (
  SELECT b.export, b.export_file, b.dev_eui, d.room,
    CAST(date_trunc('minute', CASE WHEN regexp_matches(bare_time, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?$')
         THEN TRY_CAST(bare_time AS TIMESTAMP) END) AS TIMESTAMP) AS minute_ts,
    b.co2, b.temperature, b.humidity
  FROM bare b LEFT JOIN devices d ON d.dev_eui = b.dev_eui),
history_ok AS (SELECT * FROM history WHERE minute_ts IS NOT NULL),
pairs AS (
  SELECT l.room, l.minute_ts, l.co2, l.temperature, l.humidity
  FROM history_ok l JOIN history_ok r ON l.room = r.room AND l.minute_ts = r.minute_ts
  WHERE l.export = 'co2' AND r.export = 'temperature'),
weather_hours AS (
  SELECT stations_id,
    CASE WHEN regexp_matches(trim(mess_datum), '^\d{10}$')
         THEN CAST(try_strptime(trim(mess_datum), '%Y%m%d%H') AS TIMESTAMP) END AS hour_ts,
    tt_tu AS ambient_temp
  FROM weather),
weather_ok AS (SELECT * FROM weather_hours WHERE hour_ts IS NOT NULL),
stations AS (
  SELECT room, min(station_id) AS stations_id FROM devices
  WHERE room IS NOT NULL AND station_id IS NOT NULL GROUP BY room),
spans AS (SELECT room, min(minute_ts) AS lo, max(minute_ts) AS hi FROM pairs GROUP BY room),
kept AS (
  SELECT s.room, w.hour_ts, w.ambient_temp
  FROM weather_ok w JOIN stations s ON s.stations_id = w.stations_id JOIN spans p ON p.room = s.room
  WHERE w.hour_ts BETWEEN p.lo AND p.hi),
with_weather AS (
  SELECT p.room, p.minute_ts, p.co2, p.temperature, p.humidity, k.ambient_temp
  FROM pairs p LEFT JOIN kept k ON k.room = p.room AND k.hour_ts = date_trunc('hour', p.minute_ts)),
wide AS (
  SELECT l.room, w.time AS timestamp, w.co2, w.temperature, w.humidity, w.tvoc,
         w.outdoor_temperature AS ambient_temp
  FROM wide_export w LEFT JOIN (SELECT label, min(room) AS room FROM devices GROUP BY label) l
    ON l.label = w.module),
with_tvoc AS (
  SELECT a.room, a.minute_ts, a.co2, a.temperature, a.humidity, a.ambient_temp, w.tvoc
  FROM with_weather a LEFT JOIN wide w ON w.room = a.room AND w.timestamp = a.minute_ts),
tvoc_filled AS (
  SELECT room, minute_ts, co2, temperature, humidity, ambient_temp,
    coalesce(tvoc,
      last_value(tvoc IGNORE NULLS) OVER (PARTITION BY room ORDER BY minute_ts, tvoc ASC NULLS LAST
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
      first_value(tvoc IGNORE NULLS) OVER (PARTITION BY room ORDER BY minute_ts, tvoc ASC NULLS LAST
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS tvoc
  FROM with_tvoc),
medians AS (
  SELECT room, median(ambient_temp) FILTER (WHERE ambient_temp BETWEEN 0 AND 31.2) AS m
  FROM tvoc_filled GROUP BY room),
repaired AS (
  SELECT t.room, t.minute_ts, t.co2, t.temperature, t.humidity,
    CASE WHEN t.ambient_temp < 0 OR t.ambient_temp > 31.2 THEN m.m ELSE t.ambient_temp END AS ambient_temp,
    t.tvoc
  FROM tvoc_filled t LEFT JOIN medians m ON m.room = t.room),
filled AS (
  SELECT room, minute_ts,
    coalesce(co2, last_value(co2 IGNORE NULLS) OVER w) AS co2,
    coalesce(temperature, last_value(temperature IGNORE NULLS) OVER w) AS temperature,
    coalesce(humidity, last_value(humidity IGNORE NULLS) OVER w) AS humidity,
    coalesce(ambient_temp, last_value(ambient_temp IGNORE NULLS) OVER w) AS ambient_temp,
    coalesce(tvoc, last_value(tvoc IGNORE NULLS) OVER w) AS tvoc
  FROM repaired
  WINDOW w AS (PARTITION BY room ORDER BY minute_ts, co2 ASC NULLS LAST, temperature ASC NULLS LAST,
               humidity ASC NULLS LAST, ambient_temp ASC NULLS LAST, tvoc ASC NULLS LAST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
training AS (
  SELECT room, minute_ts AS timestamp, co2, temperature, humidity, tvoc, ambient_temp,
    CAST(hour(minute_ts) AS INTEGER) AS hour, CAST(isodow(minute_ts) - 1 AS INTEGER) AS day_of_week,
    CAST(month(minute_ts) AS INTEGER) AS month,
    CASE WHEN co2 <= 1000 AND temperature BETWEEN 15 AND 22 AND humidity BETWEEN 35 AND 65
              AND tvoc <= 400 AND ambient_temp BETWEEN 5 AND 25 THEN 0 ELSE 1 END AS open_window
  FROM filled
  WHERE room IS NOT NULL AND minute_ts IS NOT NULL AND co2 IS NOT NULL AND temperature IS NOT NULL
    AND humidity IS NOT NULL AND ambient_temp IS NOT NULL AND tvoc IS NOT NULL)
"""

READ_SENSOR_EXPORTS_SQL = "WITH" + _HISTORY_STEPS + """
SELECT export, export_file, dev_eui, room, minute_ts, co2, temperature, humidity FROM history_ok"""
JOIN_ON_MINUTE_SQL = "WITH" + _HISTORY_STEPS + "SELECT * FROM pairs"
READ_WEATHER_SQL = "WITH" + _HISTORY_STEPS + "SELECT * FROM weather_ok"
JOIN_HOURLY_WEATHER_SQL = "WITH" + _HISTORY_STEPS + "SELECT * FROM with_weather"
READ_WIDE_EXPORT_SQL = "WITH" + _HISTORY_STEPS + "SELECT * FROM wide"
JOIN_TVOC_SQL = "WITH" + _HISTORY_STEPS + "SELECT * FROM with_tvoc"
TVOC_GAP_FILL_SQL = "WITH" + _HISTORY_STEPS + "SELECT * FROM tvoc_filled"
REPLACE_OUTLIERS_WITH_MEDIAN_SQL = "WITH" + _HISTORY_STEPS + "SELECT * FROM repaired"
BUILD_TRAINING_TABLE_SQL = "WITH" + _HISTORY_STEPS + "SELECT * FROM training"

COMFORT_LABELS_SQL = """
SELECT module, time, co2, temperature, humidity, tvoc, outdoor_temperature AS ambient_temp,
  CAST(hour(time) AS INTEGER) AS hour, CAST(isodow(time) - 1 AS INTEGER) AS day_of_week,
  CAST(month(time) AS INTEGER) AS month,
  CASE WHEN co2 <= 1000 AND temperature BETWEEN 15 AND 22 AND humidity BETWEEN 35 AND 65
            AND tvoc <= 400 AND outdoor_temperature BETWEEN 5 AND 25 THEN 0 ELSE 1 END AS open_window,
  coalesce(CASE WHEN co2 > 1000 THEN (co2 - 1000) / 45 END, 0)
    + coalesce(CASE WHEN temperature > 21 THEN temperature - 21 * 1.05 END, 0) AS duration_min
FROM wide_export
"""

HISTORY_TABLES = ["co2_export", "temp_export", "devices", "weather", "wide_export"]

#: job name -> (job, SQL stating its result)
SQL_CHECKED = {
    "read_sensor_exports": (read_sensor_exports, READ_SENSOR_EXPORTS_SQL),
    "join_on_minute": (join_on_minute, JOIN_ON_MINUTE_SQL),
    "read_weather": (read_weather, READ_WEATHER_SQL),
    "join_hourly_weather": (join_hourly_weather, JOIN_HOURLY_WEATHER_SQL),
    "read_wide_export": (read_wide_export, READ_WIDE_EXPORT_SQL),
    "join_tvoc": (join_tvoc, JOIN_TVOC_SQL),
    "tvoc_gap_fill": (tvoc_gap_fill, TVOC_GAP_FILL_SQL),
    "replace_outliers_with_median": (replace_outliers_with_median, REPLACE_OUTLIERS_WITH_MEDIAN_SQL),
    "build_training_table": (build_training_table, BUILD_TRAINING_TABLE_SQL),
    "comfort_labels": (comfort_labels, COMFORT_LABELS_SQL),
}
