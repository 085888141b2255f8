"""Jobs over the advice log and the web app's events: active advice periods,
clicks and answers matched to advice, airing outcomes and agreement reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomair.config import AS_OF, METRICS, ComfortRule, StatusBands
from roomair.functions import rules
from roomair.functions.time import wall_clock
from roomair.operators import advice_log as log_ops
from roomair.operators import outcomes as out_ops
from roomair.operators.matching import CHANGES, matched_effect
from roomair.plans.monitoring import dashboard_status
from roomair.session import run_folder, share_package, shared_root, use_utc
from roomair.sources.sinks import append
from roomair.sources.tables import read_table

ACTIVE_COLUMNS = ("prediction_id", "room", "open_class", "duration_min", "active_from",
                  "active_until", "ended_by")
OUTCOME_COLUMNS = ("click_id", "room", "clicked_ts", "decision", "current_co2", "future_co2",
                   "co2_change", "current_temperature", "future_temperature", "temperature_change",
                   "current_humidity", "future_humidity", "humidity_change", "co2_verdict",
                   "temperature_verdict", "humidity_verdict")


def _periods(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return log_ops.active_periods(read_table(spark, data_dir, "prediction_log"),
                                  read_table(spark, data_dir, "prediction_clears"))


def active_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each logged advice, when it was the room's current advice and what ended it."""
    return _periods(spark, data_dir).select(*ACTIVE_COLUMNS)


def _clicks_with_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    periods = _periods(spark, data_dir)
    clicks = (read_table(spark, data_dir, "advice_clicks").where(F.col("room").isNotNull())
              .select("click_id", log_ops.room_key().alias("room_key"), "clicked_ts"))
    return log_ops.attach_active(clicks, periods, "click_id", "clicked_ts")


def attach_latest_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each 'follow the advice' click with the advice active at that moment."""
    return (_clicks_with_advice(spark, data_dir).where(F.col("advice").isNotNull())
            .select("click_id", F.col("room_key").alias("room"), "clicked_ts",
                    F.col("advice.prediction_id").alias("prediction_id"),
                    F.col("advice.open_class").alias("open_class"),
                    F.col("advice.duration_min").alias("duration_min")))


def rejected_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks that found no active advice."""
    return (_clicks_with_advice(spark, data_dir).where(F.col("advice").isNull())
            .select("click_id", F.col("room_key").alias("room"), "clicked_ts"))


def airing_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before/after air quality around each followed advice, with percent changes and verdicts."""
    shared_root(spark)
    # the anchor lookup reads the clicks several times: match them with the advice log once
    clicks = attach_latest_prediction(spark, data_dir).withColumn("room_key", F.col("room")).checkpoint(eager=True)
    return out_ops.airing_outcomes(clicks, read_table(spark, data_dir, "stored_readings")) \
        .select(*OUTCOME_COLUMNS)


def outcome_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room and decision: how often following the advice improved each metric."""
    return out_ops.leaderboard(airing_outcomes(spark, data_dir))


def _answers_with_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    periods = _periods(spark, data_dir)
    answers = (read_table(spark, data_dir, "feedback_answers")
               .where(F.col("room").isNotNull() & F.col("accurate_prediction").isNotNull())
               .select("answer_id", log_ops.room_key().alias("room_key"), "answered_ts",
                       "accurate_prediction"))
    return log_ops.attach_active(answers, periods, "answer_id", "answered_ts")


def _judging_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The answers that found active advice, matched once because the next steps read them several times."""
    shared_root(spark)
    return _answers_with_advice(spark, data_dir).where(F.col("advice").isNotNull()).checkpoint(eager=True)


def feedback_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users' answers turned into corrected-label training rows."""
    answers = _judging_answers(spark, data_dir)
    return out_ops.feedback_rows(answers, read_table(spark, data_dir, "stored_readings"))


def feedback_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room and model version: how often users agreed with the advice shown."""
    matched = _answers_with_advice(spark, data_dir).where(F.col("advice").isNotNull())
    return (matched.groupBy(F.col("room_key").alias("room"),
                            F.col("advice.model_version").alias("model_version"))
            .agg(F.count(F.lit(1)).alias("n_answers"),
                 F.count(F.when(F.col("accurate_prediction") == 1, 1)).alias("n_agreed"))
            .withColumn("agreed_share", F.col("n_agreed") / F.col("n_answers")))


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return log_ops.distinct_log(read_table(spark, data_dir, "prediction_log"))


def logged_advice_agreement(spark: SparkSession, data_dir: str, rule: ComfortRule = ComfortRule()) -> DataFrame:
    """Per model version and local day: how often the logged advice matched the comfort rule."""
    c = F.col
    rule_class = rules.comfort_label(c("co2"), c("temperature"), c("humidity"), c("tvoc"),
                                     c("ambient_temp"), rule)
    return (_log(spark, data_dir).where(c("open_class").isNotNull())
            .withColumn("day", F.to_date(wall_clock(c("created_ts"))))
            .groupBy("model_version", "day")
            .agg(F.count(F.lit(1)).alias("n_predictions"),
                 F.count(F.when(c("open_class") == 1, 1)).alias("n_open"),
                 F.count(F.when(c("open_class") == rule_class, 1)).alias("n_agree"))
            .withColumn("agree_share", c("n_agree") / c("n_predictions")))


def open_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every open-the-window advice with its active period, and whether it was ``clicked`` while active."""
    opens = _periods(spark, data_dir).where(F.col("open_class") == 1)
    followed = (_clicks_with_advice(spark, data_dir).where(F.col("advice").isNotNull())
                .select("advice.prediction_id").distinct().withColumn("_followed", F.lit(1)))
    return opens.join(followed, "prediction_id", "left").withColumn("clicked", F.col("_followed").isNotNull()).drop("_followed")


def advice_followup_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room and Berlin day, the share of open-the-window advice that was followed while active."""
    return (open_advice(spark, data_dir).groupBy("room", F.to_date(wall_clock(F.col("active_from"))).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_advice"), F.count(F.when(F.col("clicked"), 1)).alias("n_followed"))
            .withColumn("followup_rate", F.col("n_followed") / F.col("n_advice")))


def _advice_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shown advice with its situation, whether it was followed, and how the air changed.

    Followed advice counts from its first click, other advice from when it was shown.
    """
    followed = (_clicks_with_advice(spark, data_dir).where(F.col("advice").isNotNull())
                .groupBy(F.col("advice.prediction_id").alias("prediction_id")).agg(F.min("clicked_ts").alias("_first")))
    shared_root(spark)
    shown = (_periods(spark, data_dir).where(F.col("open_class").isNotNull()).join(followed, "prediction_id", "left")
             .select(F.col("prediction_id").alias("click_id"), "room", "room_key", "open_class",
                     F.coalesce("_first", "active_from").alias("clicked_ts"),
                     F.col("_first").isNotNull().alias("followed"), *log_ops.FEATURES)
             .checkpoint(eager=True))
    moments = shown.select("click_id", "room", "room_key", "open_class", "clicked_ts")
    outcomes = (out_ops.airing_outcomes(moments, read_table(spark, data_dir, "stored_readings"))
                .select("click_id", *CHANGES, F.lit(1).alias("_outcome")))
    return shown.join(outcomes, "click_id", "left").withColumn("decision", log_ops.decision(F.col("open_class")))


def advice_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room and decision: how the air changed after advice that was followed, and after advice that was not."""
    return (_advice_outcomes(spark, data_dir).groupBy("room", "decision", "followed")
            .agg(F.count(F.lit(1)).alias("n_advice"), F.count("_outcome").alias("n_outcomes"),
                 *[F.avg(c).alias(f"mean_{c}") for c in CHANGES]))


def matched_advice_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per room and decision: what following the advice changed, compared with similar situations where nobody did."""
    share_package(spark)
    outcomes = _advice_outcomes(spark, data_dir).where(F.col("_outcome").isNotNull())
    return matched_effect(outcomes.select(F.col("click_id").alias("prediction_id"), "room", "decision", "followed",
                                          *log_ops.FEATURES, *CHANGES).checkpoint(eager=True))


def judged_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The advice that users judged, as logged, with the ``corrected`` label of each answer."""
    answers = _judging_answers(spark, data_dir)
    labels = (out_ops.feedback_rows(answers, read_table(spark, data_dir, "stored_readings"))
              .select("answer_id", F.col("accurate_prediction").alias("corrected")))
    return answers.select("answer_id", "advice.*").join(labels, "answer_id")


def room_overview(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The start page of every room at ``as_of`` (UTC): latest values, their range positions, current advice."""
    at = F.lit(as_of).cast("timestamp")
    bands = StatusBands()
    log = _log(spark, data_dir).where(F.col("created_ts") <= at)
    clears = read_table(spark, data_dir, "prediction_clears").where(F.col("cleared_ts") <= at)
    current = (log_ops.active_periods(log, clears)
               .where((F.col("active_from") <= at) & (at < F.col("active_until")) & F.col("open_class").isNotNull())
               .select("room", rules.advice(F.col("open_class")).alias("advice"),
                       rules.advice_minutes(F.col("open_class"), F.col("duration_min")).alias("advice_minutes"),
                       F.date_format(wall_clock(F.col("active_from")), "HH:mm").alias("created_hhmm")))
    return dashboard_status(spark, data_dir, as_of).join(current, "room", "left").select(
        "room", "latest_minute", *METRICS,
        *[rules.range_position(F.col(m), bands.for_metric(m)).alias(f"{m}_position") for m in METRICS],
        "advice", "advice_minutes", "created_hhmm")


def advice_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged advice as the pages show it: advice, minutes and decision label."""
    c = F.col
    return _log(spark, data_dir).select(
        "prediction_id", "room", "created_ts", rules.advice(c("open_class")).alias("advice"),
        rules.advice_minutes(c("open_class"), c("duration_min")).alias("advice_minutes"),
        rules.decision_label(c("open_class")).alias("decision"))


def truncate_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-character truncation of the suggested airing minutes of every logged advice."""
    return _log(spark, data_dir).select(
        "prediction_id", "duration_min",
        rules.two_character_minutes(F.col("duration_min")).alias("truncated"))


# DuckDB SQL stating what some of the jobs above return, over a view per table.

ADVICE_DISPLAY_SQL = """
SELECT prediction_id, room, created_ts,
  CASE WHEN open_class = 1 THEN 'open' WHEN open_class = 0 THEN 'keep closed' END AS advice,
  CASE WHEN open_class = 1 THEN
    CASE WHEN CAST(round_even(duration_min, 0) AS INTEGER) = 0 THEN 1
         ELSE CAST(round_even(duration_min, 0) AS INTEGER) END END AS advice_minutes,
  CASE WHEN open_class = 1 THEN 'Fenster öffnen' ELSE 'Fenster schließen' END AS decision
FROM (SELECT DISTINCT * FROM prediction_log)
"""

TRUNCATE_DURATION_SQL = """
SELECT prediction_id, duration_min,
  CAST(substring(CAST(CAST(trunc(duration_min) AS BIGINT) AS VARCHAR), 1, 2) AS INTEGER) AS truncated
FROM (SELECT DISTINCT * FROM prediction_log)
"""

LOGGED_ADVICE_AGREEMENT_SQL = """
WITH p AS (
  SELECT *, CASE WHEN co2 <= 1000 AND temperature BETWEEN 15 AND 22 AND humidity BETWEEN 35 AND 65
                      AND tvoc <= 400 AND ambient_temp BETWEEN 5 AND 25 THEN 0 ELSE 1 END AS rule_class
  FROM (SELECT DISTINCT * FROM prediction_log) WHERE open_class IS NOT NULL)
SELECT model_version, CAST(timezone('Europe/Berlin', created_ts) AS DATE) AS day,
  count(*) AS n_predictions, count(*) FILTER (WHERE open_class = 1) AS n_open,
  count(*) FILTER (WHERE open_class = rule_class) AS n_agree,
  count(*) FILTER (WHERE open_class = rule_class) / count(*) AS agree_share
FROM p GROUP BY ALL
"""

ACTIVE_PREDICTION_SQL = """
WITH p AS (
  SELECT prediction_id, any_value(room) AS room, any_value(created_ts) AS created_ts,
         any_value(open_class) AS open_class, any_value(duration_min) AS duration_min
  FROM prediction_log GROUP BY prediction_id),
k AS (
  SELECT *, upper(trim(room)) AS rk,
    lead(created_ts) OVER (PARTITION BY upper(trim(room)) ORDER BY created_ts, prediction_id) AS nxt,
    date_trunc('hour', created_ts) + INTERVAL 1 HOUR AS hour_end
  FROM p),
c AS (SELECT upper(trim(room)) AS rk, cleared_ts FROM prediction_clears WHERE room IS NOT NULL),
f AS (
  SELECT k.*, (SELECT min(c.cleared_ts) FROM c WHERE c.rk = k.rk AND c.cleared_ts >= k.created_ts) AS clr
  FROM k)
SELECT prediction_id, room, open_class, duration_min, created_ts AS active_from,
  least(coalesce(clr, hour_end), coalesce(nxt, hour_end), hour_end) AS active_until,
  CASE WHEN clr IS NOT NULL AND clr <= least(coalesce(nxt, hour_end), hour_end) THEN 'clear'
       WHEN nxt IS NOT NULL AND nxt <= hour_end THEN 'prediction'
       ELSE 'hour' END AS ended_by
FROM f
"""

ATTACH_LATEST_PREDICTION_SQL = """
WITH a AS (""" + ACTIVE_PREDICTION_SQL + """),
cl AS (SELECT click_id, upper(trim(room)) AS room, clicked_ts FROM advice_clicks WHERE room IS NOT NULL)
SELECT cl.click_id, cl.room, cl.clicked_ts, a.prediction_id, a.open_class, a.duration_min
FROM cl JOIN a ON upper(trim(a.room)) = cl.room AND a.active_from <= cl.clicked_ts
                  AND cl.clicked_ts < a.active_until
QUALIFY row_number() OVER (PARTITION BY cl.click_id ORDER BY a.active_from DESC, a.prediction_id DESC) = 1
"""

FEEDBACK_AGREEMENT_SQL = """
WITH a AS (""" + ACTIVE_PREDICTION_SQL + """),
ans AS (
  SELECT answer_id, upper(trim(room)) AS room, answered_ts, accurate_prediction FROM feedback_answers
  WHERE room IS NOT NULL AND accurate_prediction IS NOT NULL),
m AS (
  SELECT ans.*, a.prediction_id
  FROM ans JOIN a ON upper(trim(a.room)) = ans.room AND a.active_from <= ans.answered_ts
                     AND ans.answered_ts < a.active_until
  QUALIFY row_number() OVER (PARTITION BY ans.answer_id ORDER BY a.active_from DESC, a.prediction_id DESC) = 1),
v AS (SELECT prediction_id, any_value(model_version) AS model_version FROM prediction_log GROUP BY prediction_id)
SELECT m.room, v.model_version, count(*) AS n_answers,
  count(*) FILTER (WHERE accurate_prediction = 1) AS n_agreed,
  count(*) FILTER (WHERE accurate_prediction = 1) / count(*) AS agreed_share
FROM m JOIN v USING (prediction_id) GROUP BY m.room, v.model_version
"""

#: From the moments in ``att`` to their outcomes.
_OUTCOME_STEPS = """
c AS (SELECT click_id, room, clicked_ts, open_class,
             CAST(timezone('Europe/Berlin', clicked_ts) AS TIMESTAMP) AS c FROM att),
r AS (SELECT upper(trim(classroom_number)) AS rk, timestamp AS ts, co2_values, temperature, humidity
      FROM stored_readings),
an AS (SELECT c.*, (SELECT max(ts) FROM r WHERE r.rk = c.room AND r.ts <= c.c) AS a FROM c),
w AS (
  SELECT an.*,
    (SELECT count(*) FROM r WHERE r.rk = an.room AND r.ts > an.a + INTERVAL 4 MINUTE
                                  AND r.ts <= an.c + INTERVAL 5 MINUTE) AS n_after,
    (SELECT min(ts) FROM r WHERE r.rk = an.room AND r.ts > an.c + INTERVAL 5 MINUTE
                                 AND r.ts > an.a + INTERVAL 4 MINUTE
                                 AND r.ts <= an.c + INTERVAL 10 MINUTE) AS first_later
  FROM an WHERE a IS NOT NULL),
m AS (
  SELECT w.click_id, w.room, w.clicked_ts, w.open_class,
    round_even((SELECT avg(co2_values) FROM r WHERE r.rk = w.room AND r.ts > w.a - INTERVAL 1 MINUTE
                AND r.ts <= w.c) * 100, 0) / 100 AS current_co2,
    (SELECT avg(temperature) FROM r WHERE r.rk = w.room AND r.ts > w.a - INTERVAL 1 MINUTE
     AND r.ts <= w.c) AS current_temperature,
    (SELECT avg(humidity) FROM r WHERE r.rk = w.room AND r.ts > w.a - INTERVAL 1 MINUTE
     AND r.ts <= w.c) AS current_humidity,
    CASE WHEN w.n_after > 0
      THEN (SELECT avg(co2_values) FROM r WHERE r.rk = w.room AND r.ts > w.a + INTERVAL 4 MINUTE
            AND r.ts <= w.c + INTERVAL 5 MINUTE)
      ELSE (SELECT avg(co2_values) FROM r WHERE r.rk = w.room AND r.ts = w.first_later) END AS future_co2,
    CASE WHEN w.n_after > 0
      THEN (SELECT avg(temperature) FROM r WHERE r.rk = w.room AND r.ts > w.a + INTERVAL 4 MINUTE
            AND r.ts <= w.c + INTERVAL 5 MINUTE)
      ELSE (SELECT avg(temperature) FROM r WHERE r.rk = w.room AND r.ts = w.first_later) END AS future_temperature,
    CASE WHEN w.n_after > 0
      THEN (SELECT avg(humidity) FROM r WHERE r.rk = w.room AND r.ts > w.a + INTERVAL 4 MINUTE
            AND r.ts <= w.c + INTERVAL 5 MINUTE)
      ELSE (SELECT avg(humidity) FROM r WHERE r.rk = w.room AND r.ts = w.first_later) END AS future_humidity
  FROM w),
ch AS (
  SELECT m.*,
    coalesce((future_co2 - current_co2) / nullif(current_co2, 0) * 100, 0.0) AS co2_change,
    coalesce((future_temperature - current_temperature) / nullif(current_temperature, 0) * 100, 0.0)
      AS temperature_change,
    coalesce((future_humidity - current_humidity) / nullif(current_humidity, 0) * 100, 0.0) AS humidity_change
  FROM m
  WHERE future_co2 IS NOT NULL OR future_temperature IS NOT NULL OR future_humidity IS NOT NULL)
SELECT click_id, room, clicked_ts,
  CASE WHEN open_class = 1 THEN 'Fenster öffnen' ELSE 'Fenster schließen' END AS decision,
  current_co2, future_co2, co2_change, current_temperature, future_temperature, temperature_change,
  current_humidity, future_humidity, humidity_change,
  CASE WHEN co2_change < 0 THEN 'improved' WHEN co2_change > 0 THEN 'worse' ELSE 'unchanged' END AS co2_verdict,
  CASE WHEN temperature_change < 0 THEN 'improved' WHEN temperature_change > 0 THEN 'worse'
       ELSE 'unchanged' END AS temperature_verdict,
  CASE WHEN humidity_change < 0 THEN 'improved' WHEN humidity_change > 0 THEN 'worse'
       ELSE 'unchanged' END AS humidity_verdict
FROM ch
"""

AIRING_OUTCOMES_SQL = "WITH att AS (" + ATTACH_LATEST_PREDICTION_SQL + ")," + _OUTCOME_STEPS

ADVICE_EFFECT_SQL = """
WITH a AS (""" + ACTIVE_PREDICTION_SQL + """),
clicks AS (SELECT upper(trim(room)) AS rk, clicked_ts FROM advice_clicks WHERE room IS NOT NULL),
shown AS (
  SELECT prediction_id, any_value(a.room) AS room, any_value(open_class) AS open_class,
         any_value(active_from) AS active_from, min(clicked_ts) AS first_click
  FROM a LEFT JOIN clicks ON rk = upper(trim(a.room)) AND active_from <= clicked_ts AND clicked_ts < active_until
  WHERE open_class IS NOT NULL GROUP BY prediction_id),
o AS (
  WITH att AS (SELECT prediction_id AS click_id, upper(trim(room)) AS room,
                      coalesce(first_click, active_from) AS clicked_ts, open_class FROM shown),""" + _OUTCOME_STEPS + """)
SELECT shown.room, CASE WHEN open_class = 1 THEN 'Fenster öffnen' ELSE 'Fenster schließen' END AS decision,
  first_click IS NOT NULL AS followed, count(*) AS n_advice, count(o.click_id) AS n_outcomes,
  avg(co2_change) AS mean_co2_change, avg(temperature_change) AS mean_temperature_change,
  avg(humidity_change) AS mean_humidity_change
FROM shown LEFT JOIN o ON o.click_id = shown.prediction_id GROUP BY ALL
"""

MATCHED_ADVICE_EFFECT_SQL = """
WITH a AS (""" + ACTIVE_PREDICTION_SQL + """),
clicks AS (SELECT upper(trim(room)) AS rk, clicked_ts FROM advice_clicks WHERE room IS NOT NULL),
shown AS (
  SELECT prediction_id, any_value(a.room) AS room, any_value(open_class) AS open_class,
         any_value(active_from) AS active_from, min(clicked_ts) AS first_click
  FROM a LEFT JOIN clicks ON rk = upper(trim(a.room)) AND active_from <= clicked_ts AND clicked_ts < active_until
  WHERE open_class IS NOT NULL GROUP BY prediction_id),
o AS (
  WITH att AS (SELECT prediction_id AS click_id, upper(trim(room)) AS room,
                      coalesce(first_click, active_from) AS clicked_ts, open_class FROM shown),""" + _OUTCOME_STEPS + """),
f AS (SELECT DISTINCT prediction_id, co2, temperature, humidity, tvoc, ambient_temp FROM prediction_log
      WHERE """ + " AND ".join(f"{m} IS NOT NULL AND NOT isnan({m})" for m in log_ops.FEATURES) + """),
i AS (
  SELECT f.prediction_id, shown.room, o.decision, first_click IS NOT NULL AS followed, co2_change, temperature_change, humidity_change,
    """ + ", ".join(f"coalesce({m} / nullif(stddev_pop({m}) OVER (), 0), 0) AS s_{m}" for m in log_ops.FEATURES) + """
  FROM o JOIN shown ON shown.prediction_id = o.click_id JOIN f ON f.prediction_id = o.click_id),
pairs AS (
  SELECT x.prediction_id, """ + ", ".join(f"x.{c} - y.{c} AS {c}" for c in CHANGES) + """
  FROM i x JOIN i y ON x.room = y.room AND x.decision = y.decision AND x.followed AND NOT y.followed
  WHERE sqrt(""" + " + ".join(f"(x.s_{m} - y.s_{m}) ** 2" for m in log_ops.FEATURES) + """) <= 1
  QUALIFY row_number() OVER (PARTITION BY x.prediction_id ORDER BY """ + " + ".join(
    f"(x.s_{m} - y.s_{m}) ** 2" for m in log_ops.FEATURES) + """, y.prediction_id) = 1)
SELECT i.room, i.decision, count(*) AS n_followed, count(pairs.prediction_id) AS n_matched,
  avg(pairs.co2_change) AS co2_effect, avg(pairs.temperature_change) AS temperature_effect, avg(pairs.humidity_change) AS humidity_effect
FROM i LEFT JOIN pairs USING (prediction_id) WHERE followed GROUP BY ALL
"""

OUTCOME_LEADERBOARD_SQL = """
WITH o AS (""" + AIRING_OUTCOMES_SQL + """)
SELECT room, decision, count(*) AS n_outcomes,
  count(*) FILTER (WHERE co2_verdict = 'improved') AS co2_improved,
  count(*) FILTER (WHERE co2_verdict = 'worse') AS co2_worse,
  count(*) FILTER (WHERE co2_verdict = 'unchanged') AS co2_unchanged,
  avg(co2_change) AS mean_co2_change, avg(temperature_change) AS mean_temperature_change,
  avg(humidity_change) AS mean_humidity_change
FROM o GROUP BY room, decision
"""

FEEDBACK_RECORDS_SQL = """
WITH a AS (""" + ACTIVE_PREDICTION_SQL + """),
ans AS (
  SELECT answer_id, upper(trim(room)) AS room, answered_ts, accurate_prediction FROM feedback_answers
  WHERE room IS NOT NULL AND accurate_prediction IS NOT NULL),
m AS (
  SELECT ans.*, a.prediction_id
  FROM ans JOIN a ON upper(trim(a.room)) = ans.room AND a.active_from <= ans.answered_ts
                     AND ans.answered_ts < a.active_until
  QUALIFY row_number() OVER (PARTITION BY ans.answer_id ORDER BY a.active_from DESC, a.prediction_id DESC) = 1),
v AS (
  SELECT prediction_id, any_value(temperature) AS temperature, any_value(humidity) AS humidity,
         any_value(co2) AS co2, any_value(ambient_temp) AS ambient_temp, any_value(open_class) AS open_class
  FROM prediction_log GROUP BY prediction_id),
j AS (
  SELECT m.answer_id, v.temperature, v.humidity, v.co2,
    (SELECT max(r.timestamp) FROM stored_readings r
     WHERE upper(trim(r.classroom_number)) = m.room
       AND r.timestamp <= CAST(timezone('Europe/Berlin', m.answered_ts) AS TIMESTAMP)) AS timestamp,
    v.ambient_temp AS outdoor_temperature,
    CASE WHEN m.accurate_prediction = 1 THEN v.open_class ELSE 1 - v.open_class END AS accurate_prediction
  FROM m JOIN v USING (prediction_id) WHERE v.open_class IS NOT NULL)
SELECT * FROM j
WHERE temperature IS NOT NULL AND humidity IS NOT NULL AND co2 IS NOT NULL AND timestamp IS NOT NULL
  AND outdoor_temperature IS NOT NULL AND accurate_prediction IS NOT NULL
"""

REJECTED_CLICKS_SQL = """
WITH att AS (""" + ATTACH_LATEST_PREDICTION_SQL + """)
SELECT click_id, upper(trim(room)) AS room, clicked_ts FROM advice_clicks
WHERE room IS NOT NULL AND click_id NOT IN (SELECT click_id FROM att)
"""

#: job name -> (job, SQL stating its result)
SQL_CHECKED = {
    "rejected_clicks": (rejected_clicks, REJECTED_CLICKS_SQL),
    "feedback_records": (feedback_records, FEEDBACK_RECORDS_SQL),
    "airing_outcomes": (airing_outcomes, AIRING_OUTCOMES_SQL),
    "outcome_leaderboard": (outcome_leaderboard, OUTCOME_LEADERBOARD_SQL),
    "advice_effect": (advice_effect, ADVICE_EFFECT_SQL),
    "matched_advice_effect": (matched_advice_effect, MATCHED_ADVICE_EFFECT_SQL),
    "active_prediction": (active_prediction, ACTIVE_PREDICTION_SQL),
    "attach_latest_prediction": (attach_latest_prediction, ATTACH_LATEST_PREDICTION_SQL),
    "feedback_agreement": (feedback_agreement, FEEDBACK_AGREEMENT_SQL),
    "advice_display": (advice_display, ADVICE_DISPLAY_SQL),
    "truncate_duration": (truncate_duration, TRUNCATE_DURATION_SQL),
    "logged_advice_agreement": (logged_advice_agreement, LOGGED_ADVICE_AGREEMENT_SQL),
}


def append_airing_outcomes(spark: SparkSession, data_dir: str, path: str) -> None:
    """Append the airing outcomes to the outcomes table at ``path``."""
    append(airing_outcomes(spark, data_dir), path)


def append_feedback_records(spark: SparkSession, data_dir: str, path: str) -> None:
    """Append the corrected-label rows to the feedback table at ``path``."""
    append(feedback_records(spark, data_dir), path)


def store_airing_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the airing outcomes to a new outcomes table, and read it back."""
    path = run_folder(spark, "outcomes_table")
    append_airing_outcomes(spark, data_dir, path)
    return spark.read.parquet(path)


def store_feedback_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the corrected-label rows to a new feedback table, and read it back."""
    path = run_folder(spark, "feedback_table")
    append_feedback_records(spark, data_dir, path)
    return spark.read.parquet(path)
