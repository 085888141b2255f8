"""Streams over the advice log and the web app's events: the room's current
advice and the airing outcomes.

Both results look ahead in event time (an advice ends at the room's next
advice or clear, an outcome waits for readings up to ten minutes after the
click), and their inputs may arrive in any order.  Each micro-batch therefore

1. lands its rows in an event table (its own batch folder, rewritten on a
   replay, so nothing lands twice), partitioned by source and day,
2. works out which keys the new rows can change — the (room, UTC hour)
   buckets for advice, and for outcomes the clicks of those buckets plus the
   clicks from ten minutes before a new reading until the room's next days with
   readings —
3. recomputes exactly those keys with the batch operators, reading only the
   days they can use (the buckets' days for advice; for outcomes the click's
   day through the end of its wait and the day of its anchor, the room's latest
   earlier reading, found in a small per-(room, day) table of reading times),
   and
4. upserts the results by key, with tombstones for keys that no longer have a
   row.

The final state is therefore the batch result over everything that landed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomair.functions.time import utc_hour, wall_clock
from roomair.operators import advice_log as log_ops
from roomair.operators import outcomes as out_ops
from roomair.sources import schemas
from roomair.sources.sinks import read_upserts, write_upserts

SOURCES = {
    "click": schemas.ADVICE_CLICKS,
    "prediction": schemas.PREDICTION_LOG,
    "clear": schemas.PREDICTION_CLEARS,
    "reading": schemas.STORED_READINGS,
}
EVENT_TIME = {"click": "clicked_ts", "prediction": "created_ts", "clear": "cleared_ts"}


def tag(stream: DataFrame, source: str) -> DataFrame:
    return stream.withColumn("source", F.lit(source))


def merged(streams: dict) -> DataFrame:
    """One stream of all sources (columns a source lacks are null)."""
    out = None
    for source, df in streams.items():
        tagged = tag(df, source)
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


DAY_OF = {"click": "clicked_ts", "prediction": "created_ts", "clear": "cleared_ts", "reading": "timestamp"}


def _event_day(columns):
    """The partition day of an event: the UTC date of its instant, or the local
    date of a stored reading."""
    day = None
    for source, col in DAY_OF.items():
        if col in columns:
            cond = F.col("source") == source
            day = F.when(cond, F.to_date(col)) if day is None else day.when(cond, F.to_date(col))
    return day if day is not None else F.lit(None).cast("date")


def land(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Write the micro-batch to the event table: one folder per batch (rewritten
    on a replay), partitioned by source and day so later reads prune to the
    days they need.  Stored readings also add their latest time per room and
    day to a small table used to find anchors on earlier days."""
    path = f"{folder}/events/_batch={int(batch_id)}"
    batch.withColumn("day", _event_day(batch.columns)).write.mode("overwrite").partitionBy("source", "day").parquet(path)
    if "classroom_number" in batch.columns:
        (_of(batch, "reading")
         .groupBy(F.upper(F.trim("classroom_number")).alias("room_key"), F.to_date("timestamp").alias("day"))
         .agg(F.max("timestamp").alias("max_ts"))
         .write.mode("overwrite").parquet(f"{folder}/reading_days/_batch={int(batch_id)}"))


def landed(spark: SparkSession, folder: str, source: str, schema, days=None, from_day=None) -> DataFrame:
    """Rows of one source landed so far, in that source's schema, optionally only
    those of the given days or from a day on (partition pruning)."""
    cols = [f.name for f in SOURCES[source].fields]
    fields = [f for f in schema.fields if f.name not in ("_batch", "day")]
    full = T.StructType(fields + [T.StructField("_batch", T.LongType()), T.StructField("day", T.DateType())])
    df = spark.read.schema(full).parquet(f"{folder}/events").where(F.col("source") == source)
    if days is not None and from_day is not None:
        df = df.where(F.col("day").isin(list(days)) | (F.col("day") >= F.lit(from_day)))
    elif days is not None:
        df = df.where(F.col("day").isin(list(days)))
    elif from_day is not None:
        df = df.where(F.col("day") >= F.lit(from_day))
    return df.select(*cols)


def _days(df: DataFrame, *cols) -> list:
    """The distinct dates in ``cols`` (a short list: the days one batch touches)."""
    out = set()
    for c in cols:
        out |= {r[0] for r in df.select(F.to_date(c)).distinct().collect() if r[0] is not None}
    return sorted(out)


def _of(batch: DataFrame, source: str) -> DataFrame:
    cols = [f.name for f in SOURCES[source].fields]
    return batch.where(F.col("source") == source).select(*cols)


def touched_buckets(batch: DataFrame) -> DataFrame:
    """(room_key, bucket) of the advice and clears in the batch; an event exactly
    on an hour also touches the hour before it."""
    ev = (_of(batch, "prediction").select(log_ops.room_key().alias("room_key"), F.col("created_ts").alias("ts"))
          .unionByName(_of(batch, "clear").where(F.col("room").isNotNull())
                       .select(log_ops.room_key().alias("room_key"), F.col("cleared_ts").alias("ts"))))
    own = ev.select("room_key", utc_hour(F.col("ts")).alias("bucket"))
    edge = ev.where(F.col("ts") == utc_hour(F.col("ts"))).select(
        "room_key", (F.col("ts") - log_ops.one_hour()).alias("bucket"))
    return own.unionByName(edge).distinct()


def periods_for(spark: SparkSession, folder: str, buckets: DataFrame, schema) -> DataFrame:
    """Active periods of the advice whose own bucket is in ``buckets``, computed
    from every landed event of those buckets (and of their hour ends)."""
    def keyed(df, ts):
        base = df.withColumn("room_key", log_ops.room_key()).withColumn("_b", utc_hour(F.col(ts)))
        edge = base.where(F.col(ts) == F.col("_b")).withColumn("_b", F.col("_b") - log_ops.one_hour())
        return base.unionByName(edge)

    b = buckets.select("room_key", F.col("bucket").alias("_b"))
    days = _days(buckets.select("bucket", (F.col("bucket") + log_ops.one_hour()).alias("_end")), "bucket", "_end")
    log = keyed(landed(spark, folder, "prediction", schema, days), "created_ts") \
        .join(b, ["room_key", "_b"], "left_semi")
    clr = keyed(landed(spark, folder, "clear", schema, days).where(F.col("room").isNotNull()), "cleared_ts") \
        .join(b, ["room_key", "_b"], "left_semi")
    cols_log = [f.name for f in schemas.PREDICTION_LOG.fields]
    cols_clr = [f.name for f in schemas.PREDICTION_CLEARS.fields]
    periods = log_ops.active_periods(log.select(*cols_log).distinct(), clr.select(*cols_clr).distinct())
    own = periods.withColumn("bucket", utc_hour(F.col("active_from")))
    return own.join(buckets, ["room_key", "bucket"], "left_semi").drop("bucket")


PERIOD_COLUMNS = ("prediction_id", "room", "open_class", "duration_min", "active_from", "active_until",
                  "ended_by")


def active_prediction_batch(folder: str):
    """foreachBatch body maintaining the active periods upsert log."""
    def body(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        land(batch, batch_id, folder)
        buckets = touched_buckets(batch)
        rows = periods_for(spark, folder, buckets, batch.schema).select(*PERIOD_COLUMNS)
        write_upserts(rows, batch_id, folder, ["prediction_id"])
    return body


OUTCOME_COLUMNS = ("click_id", "room", "clicked_ts", "decision", "current_co2", "future_co2",
                   "co2_change", "current_temperature", "future_temperature", "temperature_change",
                   "current_humidity", "future_humidity", "humidity_change", "co2_verdict",
                   "temperature_verdict", "humidity_verdict")


def _reading_days(spark: SparkSession, folder: str) -> DataFrame:
    schema = T.StructType([T.StructField("room_key", T.StringType()), T.StructField("day", T.DateType()),
                           T.StructField("max_ts", T.TimestampNTZType()), T.StructField("_batch", T.LongType())])
    return (spark.read.schema(schema).parquet(f"{folder}/reading_days")
            .groupBy("room_key", "day").agg(F.max("max_ts").alias("max_ts")))


def _reading_days_needed(spark: SparkSession, folder: str, todo: DataFrame, wait_minutes: int) -> DataFrame:
    """(room_key, day) of every stored reading an outcome of ``todo`` can use:
    the click's day through the end of its wait, and the anchor's day (the
    latest earlier day with readings) with the minute before it."""
    wait = F.expr(f"INTERVAL {wait_minutes} MINUTES")
    # clicks sort before their own day's mark, so the mark seen last is from an earlier day
    clicks = todo.select("room_key", F.to_date("c").alias("day"), F.lit(0).alias("_type"),
                         F.to_date(F.col("c") + wait).alias("_last_day"))
    marks = _reading_days(spark, folder).select("room_key", "day", F.lit(1).alias("_type"), "max_ts")
    both = clicks.unionByName(marks, allowMissingColumns=True)
    w = (Window.partitionBy("room_key").orderBy("day", "_type")
         .rowsBetween(Window.unboundedPreceding, -1))
    prev = F.last(F.when((F.col("_type") == 1), F.col("max_ts")), ignorenulls=True).over(w)
    found = both.select("*", prev.alias("_prev_ts")).where(F.col("_type") == 0)
    one_minute = F.expr("INTERVAL 1 MINUTE")
    days = F.array_distinct(F.concat(
        F.sequence(F.col("day"), F.col("_last_day")),
        F.when(F.col("_prev_ts").isNotNull(),
               F.array(F.to_date("_prev_ts"), F.to_date(F.col("_prev_ts") - one_minute)))
        .otherwise(F.array().cast("array<date>"))))
    return found.select("room_key", F.explode(days).alias("day")).distinct()


def _days_changed(spark: SparkSession, folder: str, readings: DataFrame, last_click: dt.date | None,
                  wait_minutes: int) -> DataFrame:
    """``room_key, click_day, _since``: the days whose clicks from ``_since`` on new ``readings`` can change.

    A click uses the room's latest earlier reading, the minute before that one, and the
    wait after the click.  So a reading changes nothing after the room's next readings;
    the second day with readings after its own is a safe end.
    """
    in_order = Window.partitionBy("room_key").orderBy("day")
    ends = _reading_days(spark, folder).select("room_key", "day", F.lead("day", 2).over(in_order).alias("_end"))
    since = F.col("_t") - F.expr(f"INTERVAL {wait_minutes} MINUTES")
    new = (readings.groupBy(F.upper(F.trim("classroom_number")).alias("room_key"), F.to_date("timestamp").alias("day"))
           .agg(F.min("timestamp").alias("_t")).withColumn("_since", since).withColumn("_start", F.to_date("_since")))
    end = F.greatest("_start", F.coalesce("_end", F.lit(last_click).cast("date")))
    return (new.join(ends, ["room_key", "day"])
            .select("room_key", "_since", F.explode(F.sequence("_start", end)).alias("click_day"))
            .groupBy("room_key", "click_day").agg(F.min("_since").alias("_since")))


def outcomes_batch(folder: str, wait_minutes: int = 10):
    """foreachBatch body maintaining the airing outcomes upsert log."""
    def body(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        land(batch, batch_id, folder)
        touched = touched_buckets(batch)
        new_readings = _of(batch, "reading")
        # clicks a new reading can change lie at most a wait before it; their UTC
        # day is at most one day before the reading's local day
        earliest = new_readings.agg(F.min("timestamp")).first()[0]
        from_day = None if earliest is None else (earliest - dt.timedelta(days=1)).date()
        click_days = _days(_of(batch, "click"), "clicked_ts") + _days(touched, "bucket")
        clicks = (landed(spark, folder, "click", batch.schema, click_days, from_day)
                  .where(F.col("room").isNotNull())
                  .select("click_id", log_ops.room_key().alias("room_key"), "clicked_ts")
                  .withColumn("bucket", utc_hour(F.col("clicked_ts")))
                  .withColumn("c", wall_clock(F.col("clicked_ts"))))
        new_clicks = _of(batch, "click").select("click_id")
        by_advice = clicks.join(touched, ["room_key", "bucket"], "left_semi").select("click_id")
        last_click = clicks.agg(F.to_date(F.max("c"))).first()[0]
        changed = _days_changed(spark, folder, new_readings, last_click, wait_minutes)
        by_reading = (clicks.withColumn("click_day", F.to_date("c")).join(changed, ["room_key", "click_day"])
                      .where(F.col("c") >= F.col("_since")).select("click_id"))
        affected = new_clicks.unionByName(by_advice).unionByName(by_reading).distinct()
        todo = clicks.join(affected, "click_id", "left_semi").checkpoint(eager=True)
        periods = periods_for(spark, folder, todo.select("room_key", "bucket").distinct(), batch.schema)
        attached = (log_ops.attach_active(todo.select("click_id", "room_key", "clicked_ts"), periods,
                                          "click_id", "clicked_ts")
                    .where(F.col("advice").isNotNull())
                    .select("click_id", F.col("room_key").alias("room"), "room_key", "clicked_ts",
                            F.col("advice.open_class").alias("open_class")))
        needed = _reading_days_needed(spark, folder, todo, wait_minutes)
        readings = (landed(spark, folder, "reading", batch.schema, _days(needed, "day"))
                    .withColumn("room_key", F.upper(F.trim("classroom_number")))
                    .withColumn("day", F.to_date("timestamp"))
                    .join(needed, ["room_key", "day"], "left_semi")
                    .drop("room_key", "day"))
        rows = out_ops.airing_outcomes(attached, readings).select(*OUTCOME_COLUMNS) \
            .withColumn("_deleted", F.lit(False))
        gone = (affected.join(rows.select("click_id"), "click_id", "left_anti")
                .withColumn("_deleted", F.lit(True)))
        write_upserts(rows.unionByName(gone, allowMissingColumns=True), batch_id, folder, ["click_id"])
    return body


def read_outcomes(spark: SparkSession, folder: str, as_of: dt.datetime | None = None,
                  wait_minutes: int = 10) -> DataFrame:
    """Outcomes of the clicks whose wait for readings is over at ``as_of`` (by default, now).

    The log below ``folder`` revises an outcome with each reading that comes in
    meanwhile.  It stays hidden until the wait is over, and then shows without
    any further input.
    """
    now = F.current_timestamp() if as_of is None else F.lit(as_of)
    over = F.col("clicked_ts") + F.expr(f"INTERVAL {wait_minutes} MINUTES") <= now
    return read_upserts(spark, folder, ["click_id"]).where(over)
