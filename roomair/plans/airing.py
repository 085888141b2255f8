"""Jobs that tell from stored CO2 readings how rooms are really used and aired."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from roomair.operators import airing, occupancy, room_patterns
from roomair.plans.advice import ACTIVE_PREDICTION_SQL, ATTACH_LATEST_PREDICTION_SQL, open_advice
from roomair.plans.readings import stored
from roomair.session import run_folder, share_package
from roomair.sources.sinks import overwrite_and_read
from roomair.sources.tables import spread_out


def _moments_and_openings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both written once, because the jobs below read them several times."""
    moments = overwrite_and_read(spark, airing.co2_moments(stored(spark, data_dir)), run_folder(spark, "co2_moments"))
    return moments, overwrite_and_read(spark, airing.window_openings(moments), run_folder(spark, "window_openings"))


def window_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each room's windows really were open, whether or not anybody clicked."""
    return airing.window_openings(airing.co2_moments(stored(spark, data_dir)))


def air_exchange_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air changes per hour of each room while its windows are open."""
    share_package(spark)
    moments, openings = _moments_and_openings(spark, data_dir)
    curves = airing.opening_curves(moments, openings)
    return airing.air_exchange_rates(spread_out(overwrite_and_read(spark, curves, run_folder(spark, "opening_curves"))))


def advice_and_airing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room and day: was advice to open followed by real airing, and how much airing went unadvised?"""
    _, openings = _moments_and_openings(spark, data_dir)
    return airing.advice_and_airing(open_advice(spark, data_dir), openings)


def occupied_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each room was in use, told from the level of its CO2."""
    share_package(spark)

    def keep(df: DataFrame) -> DataFrame:
        return overwrite_and_read(spark, df, run_folder(spark, "occupied_periods"))

    return occupancy.occupied_periods(keep(airing.co2_moments(stored(spark, data_dir))), keep)


def room_profiles(spark: SparkSession, data_dir: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """The typical week of each room, for any period of days.

    The daily sketches are written; with ``room_patterns.room_profiles`` they answer further periods.
    """
    sketches = overwrite_and_read(spark, room_patterns.hourly_sketches(stored(spark, data_dir)),
                                  run_folder(spark, "co2_sketches"))
    return room_patterns.room_profiles(sketches, first, last)


def unusual_room_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each room's daily CO2 curve lies from its most similar other day."""
    share_package(spark)
    return room_patterns.unusual_days(stored(spark, data_dir))


# DuckDB SQL stating what the jobs above return, over a view per table.

_OPENING_STEPS = """
moments AS (
  SELECT classroom_number, timestamp, avg(DISTINCT co2_values) AS co2 FROM stored_readings
  WHERE co2_values IS NOT NULL AND NOT isnan(co2_values) GROUP BY ALL),
falls AS (
  SELECT a.classroom_number AS room, a.timestamp AS s, b.timestamp AS e, a.co2 AS co2_s, b.co2 AS co2_e
  FROM moments a JOIN moments b ON a.classroom_number = b.classroom_number
    AND b.timestamp > a.timestamp AND b.timestamp <= a.timestamp + INTERVAL 20 MINUTE
  WHERE a.co2 > 800 AND b.co2 - 420 <= (a.co2 - 420) / 2),
tight AS (
  SELECT * FROM falls f WHERE NOT EXISTS (
    SELECT 1 FROM falls g WHERE g.room = f.room AND g.s >= f.s AND g.e <= f.e AND (g.s > f.s OR g.e < f.e))),
marked AS (
  SELECT *, coalesce(s > max(e) OVER (PARTITION BY room ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                     true) AS apart FROM tight),
numbered AS (SELECT *, sum(apart::INT) OVER (PARTITION BY room ORDER BY s) AS opening FROM marked),
openings AS (
  SELECT room AS classroom_number, min(s) AS started, max(e) AS ended, arg_min(co2_s, s) AS co2_before, arg_max(co2_e, e) AS co2_after
  FROM numbered GROUP BY room, opening)
"""

WINDOW_OPENINGS_SQL = "WITH" + _OPENING_STEPS + "SELECT * FROM openings"

ADVICE_AND_AIRING_SQL = "WITH a AS (" + ACTIVE_PREDICTION_SQL + "), att AS (" + ATTACH_LATEST_PREDICTION_SQL + "),\n" + _OPENING_STEPS + """,
advice AS (
  SELECT prediction_id, room, CAST(timezone('Europe/Berlin', active_from) AS TIMESTAMP) AS f,
    CAST(timezone('Europe/Berlin', active_until) AS TIMESTAMP) AS u,
    prediction_id IN (SELECT prediction_id FROM att) AS clicked
  FROM a WHERE open_class = 1),
met AS (SELECT prediction_id, room, started FROM advice JOIN openings ON room = classroom_number AND started < u AND ended >= f),
both_ AS (
  SELECT room, CAST(f AS DATE) AS day, 1 AS a, clicked::INT AS c, (prediction_id IN (SELECT prediction_id FROM met))::INT AS r, 0 AS o, 0 AS n
  FROM advice
  UNION ALL
  SELECT classroom_number, CAST(started AS DATE), 0, 0, 0, 1,
    (NOT EXISTS (SELECT 1 FROM met WHERE met.room = classroom_number AND met.started = openings.started))::INT FROM openings)
SELECT room, day, sum(a)::BIGINT AS n_advice, sum(c)::BIGINT AS n_clicked, sum(r)::BIGINT AS n_aired,
  sum(c * r)::BIGINT AS n_clicked_aired, sum(o)::BIGINT AS n_openings, sum(n)::BIGINT AS n_unadvised
FROM both_ GROUP BY ALL
"""

UNUSUAL_ROOM_DAYS_SQL = """
WITH r AS (SELECT DISTINCT classroom_number, timestamp, co2_values FROM stored_readings
           WHERE co2_values IS NOT NULL AND NOT isnan(co2_values)),
h AS (SELECT classroom_number, CAST(timestamp AS DATE) AS day, hour(timestamp) AS hour, avg(co2_values) AS v FROM r GROUP BY ALL),
p AS (SELECT a.classroom_number, a.day, b.day AS other, sqrt(avg((a.v - b.v) ** 2)) AS distance
      FROM h a JOIN h b ON a.classroom_number = b.classroom_number AND a.hour = b.hour AND a.day <> b.day
      GROUP BY ALL HAVING count(*) >= 12)
SELECT classroom_number, day, other AS nearest_day, distance FROM p
QUALIFY row_number() OVER (PARTITION BY classroom_number, day ORDER BY distance, other) = 1
"""

#: job name -> (job, SQL stating its result)
SQL_CHECKED = {
    "window_openings": (window_openings, WINDOW_OPENINGS_SQL),
    "advice_and_airing": (advice_and_airing, ADVICE_AND_AIRING_SQL),
    "unusual_room_days": (unusual_room_days, UNUSUAL_ROOM_DAYS_SQL),
}
