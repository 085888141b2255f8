"""When windows were really open, told from the fast fall of CO2, and how well rooms air.

Readings are first reduced to one CO2 value per room and minute.  Falls last at most
20 minutes, so they are found within days that also hold the first hour of the next
one, and only the few falls of a room are put in order over its whole history.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomair.config import AiringSpec
from roomair.functions.time import wall_clock
from roomair.operators.readings import ROOM

MINUTE = 60_000_000
DAY = 24 * 60 * MINUTE
#: Air changes per hour that are tried: the smallest above none, and the greatest.
LEAST_RATE, MOST_RATE = 1e-5, 60.0
RATES = 401
SEARCHES = 4


def co2_moments(stored: DataFrame) -> DataFrame:
    """``classroom_number, timestamp, co2``: one value per room and time, the mean of its different readings."""
    values = F.array_sort("values")
    return (stored.where(F.col("co2_values").isNotNull() & ~F.isnan("co2_values"))
            .groupBy(ROOM, "timestamp").agg(F.collect_set("co2_values").alias("values"))
            .select(ROOM, "timestamp", (F.aggregate(values, F.lit(0.0), lambda a, b: a + b) / F.size("values")).alias("co2")))


def _micros(wall: Column) -> Column:
    return F.unix_micros(wall.cast("timestamp"))


def tight_falls(moments: DataFrame, spec: AiringSpec = AiringSpec()) -> DataFrame:
    """``classroom_number, started, ended``: pairs of moments between which half the excess CO2 went.

    The earlier one lies above ``spec.stale``, the later one at most ``spec.minutes`` after it.
    Of falls within each other only the innermost counts.  Both ends are structs of time and CO2.
    """
    at = _micros(F.col("timestamp"))
    day = F.floor(at / DAY)
    # a fall's neighbours reach up to an hour into the next day
    days = F.when(at % DAY <= 60 * MINUTE, F.array(day, day - 1)).otherwise(F.array(day))
    rows = moments.select("*", at.alias("at"), day.alias("own"), F.explode(days).alias("day"))
    ahead = Window.partitionBy(ROOM, "day").orderBy("at")
    moment = F.struct("at", "timestamp", "co2")
    near = F.collect_list(moment).over(ahead.rangeBetween(0, spec.minutes * MINUTE))
    limit = spec.outdoor + (F.col("co2") - spec.outdoor) / 2
    first = F.when(F.col("co2") > spec.stale, F.get(F.filter("near", lambda m: m["co2"] <= F.col("limit")), F.lit(0)))
    falls = (rows.withColumns({"near": near, "limit": limit}).withColumn("ended", first).drop("near")
             .withColumn("inner", F.min("ended.at").over(ahead.rangeBetween(1, spec.minutes * MINUTE))))
    tight = F.col("ended").isNotNull() & (F.col("inner").isNull() | (F.col("inner") > F.col("ended.at")))
    return falls.where(tight & (F.col("day") == F.col("own"))).select(ROOM, moment.alias("started"), "ended")


def window_openings(moments: DataFrame, spec: AiringSpec = AiringSpec()) -> DataFrame:
    """One row per opening: falls that overlap or touch, with the CO2 at its start and end."""
    order = Window.partitionBy(ROOM).orderBy("started.at")
    # falls that are in order by their start are so by their end too
    apart = F.coalesce(F.col("started.at") > F.lag("ended.at").over(order), F.lit(True))
    return (tight_falls(moments, spec).withColumn("apart", apart.cast("int"))
            .withColumn("opening", F.sum("apart").over(order)).groupBy(ROOM, "opening")
            .agg(F.min("started").alias("a"), F.max("ended").alias("b"))
            .select(ROOM, F.col("a.timestamp").alias("started"), F.col("b.timestamp").alias("ended"),
                    F.col("a.co2").alias("co2_before"), F.col("b.co2").alias("co2_after")))


def _hours(first: Column, last: Column) -> Column:
    """Every clock hour that the time from ``first`` to ``last`` touches, as a number."""
    return F.explode(F.sequence(F.floor(_micros(first) / (60 * MINUTE)), F.floor(_micros(last) / (60 * MINUTE))))


def opening_curves(moments: DataFrame, openings: DataFrame, outdoor: float = AiringSpec().outdoor) -> DataFrame:
    """``classroom_number, hours, excess``: per opening the times since its start and the CO2 above the outdoor level."""
    spans = openings.select(ROOM, "started", "ended", _hours(F.col("started"), F.col("ended")).alias("_hour"))
    readings = moments.withColumn("_hour", F.floor(_micros(F.col("timestamp")) / (60 * MINUTE)))
    since = (_micros(F.col("timestamp")) - _micros(F.col("started"))) / (60 * MINUTE)
    points = readings.join(spans, [ROOM, "_hour"]).where(F.col("timestamp").between(F.col("started"), F.col("ended")))
    return (points.groupBy(ROOM, "started")
            .agg(F.array_sort(F.collect_list(F.struct(since.alias("hours"), (F.col("co2") - outdoor).alias("excess")))).alias("p"))
            .select(ROOM, F.col("p.hours").alias("hours"), F.col("p.excess").alias("excess")))


def _errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per room the squared error at each tried rate, summed over the openings of a task."""
    steps, totals = np.linspace(0.0, 1.0, RATES), {}
    for batch in batches:
        for room, hours, excess, low, high in zip(*(batch.column(c) for c in (ROOM, "hours", "excess", "low", "high"))):
            low, high = low.as_py(), high.as_py()
            rates = low * (high / low) ** steps
            values = np.asarray(excess.values)
            decay = np.exp(-np.outer(rates, np.asarray(hours.values)))
            height = (decay @ values) / (decay ** 2).sum(axis=1)
            error = ((values - height[:, None] * decay) ** 2).sum(axis=1)
            sums = totals.setdefault(room.as_py(), np.zeros((3, RATES)))
            sums += np.stack([error, rates, np.ones(RATES)])
    for room, (error, rates, n) in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([room] * RATES), pa.array(np.arange(RATES), pa.int32()), pa.array(rates / n), pa.array(error),
             pa.array(n.astype(np.int64))], [ROOM, "step", "rate", "error", "n"])


def air_exchange_rates(curves: DataFrame) -> DataFrame:
    """``classroom_number, n_openings, air_changes_per_hour`` from the curves of :func:`opening_curves`.

    All openings of a room share one exponential rate, each with a height of its own.  The
    errors of many rates are added up per room, then again between the best one's neighbours.
    """
    near = curves.select("*", F.lit(LEAST_RATE).alias("low"), F.lit(MOST_RATE).alias("high"))
    for search in range(SEARCHES):
        tried = (near.mapInArrow(_errors, f"{ROOM} string, step int, rate double, error double, n long")
                 .groupBy(ROOM, "step").agg(F.sum("error").alias("error"), F.avg("rate").alias("rate"), F.sum("n").alias("n")))
        best = (tried.groupBy(ROOM).agg(F.min(F.struct("error", "rate", "step")).alias("best"), F.max("n").alias("n_openings"),
                                        F.map_from_entries(F.collect_list(F.struct("step", "rate"))).alias("rates")))
        if search < SEARCHES - 1:
            around = [F.coalesce(F.element_at("rates", F.col("best.step") + side), F.col("best.rate")) for side in (-1, 1)]
            near = curves.join(best.select(ROOM, around[0].alias("low"), around[1].alias("high")), ROOM)
    return best.select(ROOM, "n_openings", F.col("best.rate").alias("air_changes_per_hour"))


def advice_and_airing(advice: DataFrame, openings: DataFrame) -> DataFrame:
    """Per room and local day: advice to open, how much of it was clicked and aired, openings, and those without advice.

    ``advice`` has ``prediction_id, room, active_from, active_until, clicked``.
    """
    local = advice.select("prediction_id", "room", "clicked", wall_clock(F.col("active_from")).alias("since"),
                          wall_clock(F.col("active_until")).alias("until"))
    spans = openings.select(F.col(ROOM).alias("room"), "started", "ended")
    met = (local.withColumn("_hour", _hours(F.col("since"), F.greatest("since", "until")))
           .join(spans.withColumn("_hour", _hours(F.col("started"), F.col("ended"))), ["room", "_hour"])
           .where((F.col("started") < F.col("until")) & (F.col("ended") >= F.col("since"))))
    aired = met.select("prediction_id").distinct().withColumn("aired", F.lit(True))
    advised = met.select("room", "started").distinct().withColumn("advised", F.lit(True))

    def number(condition: Column) -> Column:
        return F.count(F.when(condition, 1))

    of_advice = local.join(aired, "prediction_id", "left").select(
        "room", F.to_date("since").alias("day"), F.lit(True).alias("is_advice"), "clicked", "aired")
    of_openings = spans.join(advised, ["room", "started"], "left").select(
        "room", F.to_date("started").alias("day"), F.lit(True).alias("is_opening"), F.col("advised").isNull().alias("unadvised"))
    return of_advice.unionByName(of_openings, allowMissingColumns=True).groupBy("room", "day").agg(
        number(F.col("is_advice")).alias("n_advice"), number(F.col("clicked")).alias("n_clicked"),
        number(F.col("aired")).alias("n_aired"), number(F.col("clicked") & F.col("aired")).alias("n_clicked_aired"),
        number(F.col("is_opening")).alias("n_openings"), number(F.col("unadvised")).alias("n_unadvised"))
