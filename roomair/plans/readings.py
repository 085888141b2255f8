"""Jobs over the stored readings table: clean-up, status, daily statistics,
gap fills and the time axis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomair.operators import readings as ops
from roomair.operators.fill import backward_fill as bfill
from roomair.operators.fill import forward_fill as ffill
from roomair.operators.fill import rolling_mean_fill as rfill
from roomair.session import run_folder, use_utc
from roomair.sources.sinks import overwrite_and_read
from roomair.sources.tables import read_table

#: Default "since" minute of the mean jobs (Berlin wall clock).
DEFAULT_SINCE = "2024-04-02 09:00:00"
FILL_ORDER = ("timestamp", "reading_id")
FILL_COLUMNS = ("reading_id", "classroom_number", "timestamp", "co2_values", "temperature", "humidity")


def stored(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "stored_readings")


def dedup_stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings inserted more than once collapse to one row with their copy count."""
    return ops.dedup_readings(stored(spark, data_dir))


def reading_status_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard colour band and range position of every stored reading."""
    return ops.status_bands(stored(spark, data_dir))


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alert raised by a stored reading."""
    return ops.alerts(stored(spark, data_dir))


def daily_room_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room and local day: counts, CO2 statistics, means, red minutes, alerts."""
    return ops.daily_summary(stored(spark, data_dir))


def co2_daily_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate CO2 median and 90th percentile per room and local day."""
    return ops.daily_co2_quantiles(stored(spark, data_dir))


def minute_coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reading minutes per room and local day."""
    return ops.daily_minute_coverage(stored(spark, data_dir))


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls take the room's last known value."""
    return ffill(stored(spark, data_dir), ops.VALUES, [ops.ROOM], FILL_ORDER).select(*FILL_COLUMNS)


def backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls take the room's next known value."""
    return bfill(stored(spark, data_dir), ops.VALUES, [ops.ROOM], FILL_ORDER).select(*FILL_COLUMNS)


def rolling_mean_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls take the mean of the known values among the row and the two before it."""
    return rfill(stored(spark, data_dir), ops.VALUES, [ops.ROOM], FILL_ORDER, rows=3).select(*FILL_COLUMNS)


def distinct_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each room's distinct reading minutes with their row counts."""
    return ops.distinct_minutes(stored(spark, data_dir))


def time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each room's first and last reading minute and row count."""
    return ops.time_span(stored(spark, data_dir))


def mean_since(spark: SparkSession, data_dir: str, since: str = DEFAULT_SINCE) -> DataFrame:
    """Per room, means of all readings strictly after a local minute."""
    return ops.mean_since(stored(spark, data_dir), since)


def mean_after_horizon(spark: SparkSession, data_dir: str, since: str = DEFAULT_SINCE,
                       horizon_minutes: int = 5) -> DataFrame:
    """Per room, means of the readings strictly after a local minute plus five minutes."""
    return ops.mean_since(stored(spark, data_dir), since, horizon_minutes)


# DuckDB SQL stating what the jobs above return, over a view per table.

TIME_SPAN_SQL = """
SELECT classroom_number, min(timestamp) AS first_ts, max(timestamp) AS last_ts, count(*) AS n_rows
FROM stored_readings GROUP BY classroom_number
"""

DISTINCT_MINUTES_SQL = """
SELECT classroom_number, timestamp, count(*) AS n_rows
FROM stored_readings GROUP BY classroom_number, timestamp
"""

DEDUP_STORED_READINGS_SQL = """
SELECT min(reading_id) AS reading_id, classroom_number, timestamp, co2_values, temperature,
       humidity, count(*) AS copies
FROM stored_readings
GROUP BY classroom_number, timestamp, co2_values, temperature, humidity
"""

READING_STATUS_BANDS_SQL = """
SELECT reading_id,
  CASE WHEN co2_values < 800 THEN 'green' WHEN co2_values <= 1000 THEN 'yellow' ELSE 'red' END AS co2_band,
  CASE WHEN temperature < 20 THEN 'green' WHEN temperature <= 21 THEN 'yellow' ELSE 'red' END AS temperature_band,
  CASE WHEN humidity < 50 THEN 'green' WHEN humidity <= 60 THEN 'yellow' ELSE 'red' END AS humidity_band,
  CASE WHEN co2_values < 800 THEN 'below' WHEN co2_values <= 1000 THEN 'within' ELSE 'above' END AS co2_position,
  CASE WHEN temperature < 20 THEN 'below' WHEN temperature <= 21 THEN 'within' ELSE 'above' END AS temperature_position,
  CASE WHEN humidity < 50 THEN 'below' WHEN humidity <= 60 THEN 'within' ELSE 'above' END AS humidity_position
FROM stored_readings
"""

THRESHOLD_ALERTS_SQL = """
SELECT reading_id, classroom_number, timestamp, 'temperature_above_25' AS alert
FROM stored_readings WHERE temperature > 25
UNION ALL
SELECT reading_id, classroom_number, timestamp, 'co2_above_1500' FROM stored_readings WHERE co2_values > 1500
UNION ALL
SELECT reading_id, classroom_number, timestamp, 'co2_above_2000' FROM stored_readings WHERE co2_values > 2000
"""

DAILY_ROOM_SUMMARY_SQL = """
SELECT classroom_number, CAST(timestamp AS DATE) AS day, count(*) AS n_rows,
  avg(co2_values) AS co2_mean, min(co2_values) AS co2_min, max(co2_values) AS co2_max,
  avg(temperature) AS temperature_mean, avg(humidity) AS humidity_mean,
  count(DISTINCT CASE WHEN co2_values > 1000 THEN timestamp END) AS red_co2_minutes,
  CAST(sum(coalesce(CAST(temperature > 25 AS INTEGER), 0) + coalesce(CAST(co2_values > 1500 AS INTEGER), 0)
           + coalesce(CAST(co2_values > 2000 AS INTEGER), 0)) AS BIGINT) AS alerts
FROM stored_readings GROUP BY classroom_number, CAST(timestamp AS DATE)
"""

FORWARD_FILL_SQL = """
SELECT reading_id, classroom_number, timestamp,
  coalesce(co2_values, last_value(co2_values IGNORE NULLS) OVER w) AS co2_values,
  coalesce(temperature, last_value(temperature IGNORE NULLS) OVER w) AS temperature,
  coalesce(humidity, last_value(humidity IGNORE NULLS) OVER w) AS humidity
FROM stored_readings
WINDOW w AS (PARTITION BY classroom_number ORDER BY timestamp, reading_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

BACKWARD_FILL_SQL = """
SELECT reading_id, classroom_number, timestamp,
  coalesce(co2_values, first_value(co2_values IGNORE NULLS) OVER w) AS co2_values,
  coalesce(temperature, first_value(temperature IGNORE NULLS) OVER w) AS temperature,
  coalesce(humidity, first_value(humidity IGNORE NULLS) OVER w) AS humidity
FROM stored_readings
WINDOW w AS (PARTITION BY classroom_number ORDER BY timestamp, reading_id
             ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""

ROLLING_MEAN_FILL_SQL = """
SELECT reading_id, classroom_number, timestamp,
  coalesce(co2_values, avg(co2_values) OVER w) AS co2_values,
  coalesce(temperature, avg(temperature) OVER w) AS temperature,
  coalesce(humidity, avg(humidity) OVER w) AS humidity
FROM stored_readings
WINDOW w AS (PARTITION BY classroom_number ORDER BY timestamp, reading_id
             ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

MEAN_SINCE_SQL = """
SELECT classroom_number, TIMESTAMP '2024-04-02 09:00:00' AS since_ts,
  count(*) FILTER (WHERE timestamp > TIMESTAMP '2024-04-02 09:00:00') AS n_rows,
  avg(co2_values) FILTER (WHERE timestamp > TIMESTAMP '2024-04-02 09:00:00') AS co2,
  avg(temperature) FILTER (WHERE timestamp > TIMESTAMP '2024-04-02 09:00:00') AS temperature,
  avg(humidity) FILTER (WHERE timestamp > TIMESTAMP '2024-04-02 09:00:00') AS humidity
FROM stored_readings GROUP BY classroom_number
"""

MEAN_AFTER_HORIZON_SQL = """
SELECT classroom_number, TIMESTAMP '2024-04-02 09:00:00' AS since_ts,
  count(*) FILTER (WHERE timestamp > TIMESTAMP '2024-04-02 09:05:00') AS n_rows,
  avg(co2_values) FILTER (WHERE timestamp > TIMESTAMP '2024-04-02 09:05:00') AS co2,
  avg(temperature) FILTER (WHERE timestamp > TIMESTAMP '2024-04-02 09:05:00') AS temperature,
  avg(humidity) FILTER (WHERE timestamp > TIMESTAMP '2024-04-02 09:05:00') AS humidity
FROM stored_readings GROUP BY classroom_number
"""

#: job name -> (job, SQL stating its result)
SQL_CHECKED = {
    "time_span": (time_span, TIME_SPAN_SQL),
    "distinct_minutes": (distinct_minutes, DISTINCT_MINUTES_SQL),
    "dedup_stored_readings": (dedup_stored_readings, DEDUP_STORED_READINGS_SQL),
    "reading_status_bands": (reading_status_bands, READING_STATUS_BANDS_SQL),
    "threshold_alerts": (threshold_alerts, THRESHOLD_ALERTS_SQL),
    "daily_room_summary": (daily_room_summary, DAILY_ROOM_SUMMARY_SQL),
    "forward_fill": (forward_fill, FORWARD_FILL_SQL),
    "backward_fill": (backward_fill, BACKWARD_FILL_SQL),
    "rolling_mean_fill": (rolling_mean_fill, ROLLING_MEAN_FILL_SQL),
    "mean_since": (mean_since, MEAN_SINCE_SQL),
    "mean_after_horizon": (mean_after_horizon, MEAN_AFTER_HORIZON_SQL),
}


def write_dedup_stored_readings(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Overwrite the deduplicated readings table at ``path`` and return it read back."""
    return overwrite_and_read(spark, dedup_stored_readings(spark, data_dir), path)


def store_dedup_stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated readings to a new table, and read it back."""
    return write_dedup_stored_readings(spark, data_dir, run_folder(spark, "deduplicated_readings"))
