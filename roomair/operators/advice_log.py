"""The advice log: when each logged advice was the room's current one, and
which advice a click or an answer refers to.

An advice is live from its creation until the room's next advice, a clear of
the room, or the end of its UTC clock hour, whichever comes first.  Because no
advice outlives its hour, every lookup here runs inside ``(room, UTC hour)``
buckets as a union of the two event kinds plus a window; there is no
inequality join and no window over a whole room.  Events exactly on an hour
boundary are also copied into the preceding bucket so that ties with the hour
end are seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomair.config import DECISION_CLOSE, DECISION_OPEN
from roomair.functions.time import utc_hour


def one_hour():
    return F.expr("INTERVAL 1 HOUR")


FEATURES = ("co2", "temperature", "humidity", "tvoc", "ambient_temp")


def room_key(col: str = "room"):
    """Rooms compare after trimming white space, ignoring case."""
    return F.upper(F.trim(F.col(col)))


def distinct_log(log: DataFrame) -> DataFrame:
    """Identical log rows (same prediction_id) count once."""
    return log.dropDuplicates(["prediction_id"])


def _with_boundary_copies(df: DataFrame, ts: str) -> DataFrame:
    """Bucket rows by UTC hour; rows exactly on the hour also go to the previous bucket."""
    hour = utc_hour(F.col(ts))
    own = F.struct(hour.alias("bucket"), F.lit(False).alias("is_copy"))
    copy = F.struct((hour - one_hour()).alias("bucket"), F.lit(True).alias("is_copy"))
    return df.select("*", F.inline(F.when(F.col(ts) == hour, F.array(own, copy)).otherwise(F.array(own))))


def active_periods(log: DataFrame, clears: DataFrame) -> DataFrame:
    """One row per distinct advice with ``active_from``, ``active_until`` and ``ended_by``.

    ``ended_by`` is 'clear', 'prediction' or 'hour', preferred in that order on ties.
    The advice's features and model version are carried along.
    """
    preds = (distinct_log(log)
             .select(room_key().alias("room_key"), F.col("created_ts").alias("ts"), F.lit(1).alias("type"),
                     "prediction_id", "room", "open_class", "duration_min", "model_version", *FEATURES))
    clr = (clears.where(F.col("room").isNotNull())
           .select(room_key().alias("room_key"), F.col("cleared_ts").alias("ts"), F.lit(0).alias("type")))
    events = _with_boundary_copies(preds, "ts").unionByName(
        _with_boundary_copies(clr, "ts"), allowMissingColumns=True)
    # descending time: the frame before a row holds what happens after it
    w = Window.partitionBy("room_key", "bucket").orderBy(
        F.col("ts").desc(), F.col("type").asc(), F.col("prediction_id").desc_nulls_last())
    upto_current = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before_current = w.rowsBetween(Window.unboundedPreceding, -1)
    next_clear = F.last(F.when(F.col("type") == 0, F.col("ts")), ignorenulls=True).over(upto_current)
    next_pred = F.last(F.when(F.col("type") == 1, F.col("ts")), ignorenulls=True).over(before_current)
    scored = (events.select("*", next_clear.alias("next_clear"), next_pred.alias("next_pred"))
              .where((F.col("type") == 1) & ~F.col("is_copy")))
    hour_end = F.col("bucket") + one_hour()
    until = F.least(F.col("next_clear"), F.col("next_pred"), hour_end)
    ended_by = (F.when(F.col("next_clear") == until, F.lit("clear"))
                .when(F.col("next_pred") == until, F.lit("prediction"))
                .otherwise(F.lit("hour")))
    return scored.select("prediction_id", "room", "room_key", "open_class", "duration_min",
                         F.col("ts").alias("active_from"), until.alias("active_until"),
                         ended_by.alias("ended_by"), "model_version", *FEATURES)


def attach_active(events: DataFrame, periods: DataFrame, id_col: str, ts_col: str) -> DataFrame:
    """Give each event the advice active at its instant in the same room.

    ``events`` has ``room_key``, ``id_col`` and ``ts_col``.  The advice with
    ``active_from <= ts < active_until`` is chosen, the latest ``active_from``
    then greatest ``prediction_id`` first; an advice created at the event's
    instant counts.  Events without one get null advice columns.  Returns the
    event columns plus ``advice`` (a struct of the period's columns).
    """
    carried = [c for c in periods.columns if c != "room_key"]
    p = periods.select("room_key", F.col("active_from").alias("_ts"), F.lit(0).alias("_type"),
                       F.struct(*carried).alias("_advice"), F.col("prediction_id").alias("_pid"))
    e = events.select("*", F.col(ts_col).alias("_ts"), F.lit(1).alias("_type"))
    both = (e.unionByName(p, allowMissingColumns=True)
            .withColumn("_bucket", utc_hour(F.col("_ts"))))
    w = (Window.partitionBy("room_key", "_bucket")
         .orderBy(F.col("_ts"), F.col("_type"), F.col("_pid").asc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    latest = F.last(F.col("_advice"), ignorenulls=True).over(w)
    found = both.select("*", latest.alias("_latest")).where(F.col("_type") == 1)
    live = F.when(F.col("_latest.active_until") > F.col(ts_col), F.col("_latest"))
    return found.select(*events.columns, live.alias("advice"))


def decision(open_class):
    return F.when(open_class == 1, F.lit(DECISION_OPEN)).otherwise(F.lit(DECISION_CLOSE))
