"""When rooms were in use, told from their CO2.

Every reading is in one of two states, each with a level of its own, and a change of
state has a price.  The cheapest way through a day is kept for every state before and
after it, for many pairs of levels at once, so days are worked on side by side and only
four numbers a day and pair come together for a room.  The levels are searched from
coarse to fine; then each day's readings are marked between its known end states.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomair.operators.readings import ROOM
from roomair.sources.tables import spread_out

#: Price of a change of state, in variances of the room's CO2.
CHANGE = 4.0
LEVELS = [0.0, 0.03, *[i / 10 for i in range(1, 10)], 0.97, 1.0]
#: Steps around the best levels that the next search tries, in parts of the last step.
AROUND = np.array([-1.0, -0.6, -0.3, 0.0, 0.3, 0.6, 1.0])
SEARCHES = 5
#: Days that are worked on at once.
SIDE_BY_SIDE = 64
STATES = ((0, 0), (0, 1), (1, 0), (1, 1))  # before and after a day


def _day_prices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every day and pair of levels the least price from each state before it to each state after it."""
    for batch in batches:
        for first in range(0, len(batch), SIDE_BY_SIDE):
            days = batch.slice(first, SIDE_BY_SIDE)
            sizes = np.array([len(c) for c in days.column("co2")])
            order = np.argsort(-sizes, kind="stable")  # days that are over drop off at the end
            days, sizes = days.take(pa.array(order)), sizes[order]
            co2 = np.zeros((sizes[0], len(days)))
            for i, values in enumerate(days.column("co2")):
                co2[:sizes[i], i] = np.asarray(values.values)
            low, high = (np.array(days.column(c).to_pylist()) for c in ("low", "high"))
            change = days.column("price").to_numpy()[:, None]
            prices = np.where(np.array([a == b for a, b in STATES])[:, None, None], 0.0, np.inf) + np.zeros((4, *low.shape))
            for at in range(sizes[0]):
                n = np.searchsorted(-sizes, -at)  # days with more than ``at`` readings
                own = [(co2[at, :n, None] - levels[:n]) ** 2 for levels in (low, high)]
                for k in (0, 2):
                    calm, used = prices[k, :n], prices[k + 1, :n]
                    prices[k, :n], prices[k + 1, :n] = (np.minimum(calm, used + change[:n]) + own[0],
                                                        np.minimum(used, calm + change[:n]) + own[1])
            yield pa.RecordBatch.from_arrays([days.column(ROOM), days.column("day"), pa.array(list(
                prices.transpose(1, 0, 2).reshape(len(days), -1)), pa.list_(pa.float64()))], [ROOM, "day", "prices"])


def _through(days: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The least price up to each day's end by state and pair of levels, and the days' own prices."""
    prices = np.array(days.column("prices").to_pylist()).reshape(len(days), 2, 2, -1)
    total = np.zeros((len(days) + 1, 2, prices.shape[-1]))
    for day, own in enumerate(prices):
        total[day + 1] = (total[day][:, None] + own).min(axis=0)
    return total, prices


def _best_levels(days: pa.Table) -> pa.Table:
    """The room's best pair of levels."""
    total, _ = _through(days.sort_by("day"))
    prices = total[-1].min(axis=0)
    return pa.table({ROOM: days.column(ROOM)[:1], "best": pa.array([int(prices.argmin())], pa.int32()), "least": [float(prices.min())]})


def _end_states(days: pa.Table) -> pa.Table:
    """The states before and after every day on the room's cheapest way, and the day's place in the room's order."""
    days = days.sort_by("day")
    total, prices = _through(days)
    state = int(total[-1, :, 0].argmin())
    states = [state]
    for day in range(len(days) - 1, -1, -1):
        state = int((total[day, :, 0] + prices[day, :, state, 0]).argmin())
        states.append(state)
    states.reverse()
    return pa.table({ROOM: days.column(ROOM), "day": days.column("day"), "place": pa.array(range(len(days)), pa.int32()),
                     "before": pa.array(states[:-1], pa.int32()), "after": pa.array(states[1:], pa.int32())})


def _used(co2: np.ndarray, levels: tuple[float, float], price: float, before: int, after: int) -> list[int]:
    """The state of each reading of a day on the cheapest way between its end states."""
    total = [0.0 if before == 0 else price, 0.0 if before == 1 else price]
    came = []
    for own in zip(*((co2 - level) ** 2 for level in levels)):
        # the first reading's change is already in ``total``
        steps = [0 if total[0] <= total[1] + price else 1, 1 if total[1] <= total[0] + price else 0] if came else [0, 1]
        total = [total[s] + (price if s != k else 0.0) + own[k] for k, s in enumerate(steps)]
        came.append(steps)
    state, states = after, []
    for steps in reversed(came):
        states.append(state)
        state = steps[state]
    return states[::-1]


def _day_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of readings in use within each day, and whether they hold its first and last reading."""
    names = [ROOM, "place", "started", "ended", "from_start", "to_end"]
    for batch in batches:
        rows = []
        for room, place, at, co2, low, high, price, before, after in zip(*(
                batch.column(c) for c in (ROOM, "place", "at", "co2", "low", "high", "price", "before", "after"))):
            levels, times = (low.as_py()[0], high.as_py()[0]), np.asarray(at.values)
            used = np.array([0, *_used(np.asarray(co2.values), levels, price.as_py(), before.as_py(), after.as_py()), 0])
            starts, ends = np.flatnonzero(np.diff(used) == 1), np.flatnonzero(np.diff(used) == -1) - 1
            rows += [(room.as_py(), place.as_py(), int(times[a]), int(times[b]), bool(a == 0), bool(b == len(times) - 1))
                     for a, b in zip(starts, ends)]
        kinds = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_()]
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(list(zip(*rows)) or [()] * 6, kinds)], names)


def room_levels(moments: DataFrame) -> DataFrame:
    """Per room the first pairs of levels, the first step between them, the price of a change, and that of a single state."""
    spread = moments.groupBy(ROOM).agg(
        (CHANGE * F.var_pop("co2")).alias("price"), (F.count("co2") * F.var_pop("co2")).alias("single"),
        F.array_distinct(F.percentile_approx("co2", LEVELS)).alias("levels"),
        ((F.max("co2") - F.min("co2")) / len(LEVELS)).alias("step"))
    pairs = [(i, j) for i in range(len(LEVELS)) for j in range(i + 1, len(LEVELS))]
    last = F.size("levels") - 1  # with fewer levels than asked for, the last one is repeated

    def chosen(side: int):
        return F.array(*[F.get("levels", F.least(F.lit(pair[side]), last)) for pair in pairs])

    return spread.where("price > 0").select(ROOM, "price", "single", "step", chosen(0).alias("low"), chosen(1).alias("high"))


def occupied_periods(moments: DataFrame, keep) -> DataFrame:
    """``classroom_number, started, ended`` of every longest run of readings in use.

    ``moments`` has one CO2 value per room and time.  ``keep`` writes a table and reads it
    back.  A room whose readings are cheapest in one state has no rows.
    """
    at = F.unix_micros(F.col("timestamp").cast("timestamp"))
    readings = F.array_sort(F.collect_list(F.struct(at.alias("at"), "co2")))
    days = spread_out(keep(moments.groupBy(ROOM, F.to_date("timestamp").alias("day")).agg(readings.alias("r"))
                .select(ROOM, "day", F.col("r.at").alias("at"), F.col("r.co2").alias("co2"))))
    rooms = room_levels(moments)
    for search in range(SEARCHES):
        rooms = keep(rooms)
        priced = days.join(rooms, ROOM).select(ROOM, "day", "co2", "low", "high", "price").mapInArrow(
            _day_prices, f"{ROOM} string, day date, prices array<double>")
        best = priced.groupBy(ROOM).applyInArrow(_best_levels, f"{ROOM} string, best int, least double")
        low, high = F.get("low", F.col("best")), F.get("high", F.col("best"))
        around = [(a, b) for a in AROUND for b in AROUND] if search < SEARCHES - 1 else [(0.0, 0.0)]
        rooms = rooms.drop("least").join(best, ROOM).select(
            ROOM, "price", "single", "least", (F.col("step") * 0.4).alias("step"),
            F.array(*[low + a * F.col("step") for a, _ in around]).alias("low"),
            F.array(*[high + b * F.col("step") for _, b in around]).alias("high"))
    rooms = keep(rooms.where(F.col("least") < F.col("single") * (1 - 1e-9)))
    ends = (days.join(rooms, ROOM).select(ROOM, "day", "co2", "low", "high", "price")
            .mapInArrow(_day_prices, f"{ROOM} string, day date, prices array<double>")
            .groupBy(ROOM).applyInArrow(_end_states, f"{ROOM} string, day date, place int, before int, after int"))
    runs = days.join(ends, [ROOM, "day"]).join(rooms, ROOM).mapInArrow(
        _day_runs, f"{ROOM} string, place int, started long, ended long, from_start boolean, to_end boolean")
    order = Window.partitionBy(ROOM).orderBy("started")
    goes_on = F.col("from_start") & F.lag("to_end").over(order) & (F.lag("place").over(order) == F.col("place") - 1)
    periods = (runs.withColumn("new", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
               .withColumn("period", F.sum("new").over(order)).groupBy(ROOM, "period")
               .agg(F.min("started").alias("a"), F.max("ended").alias("b")))
    return periods.select(ROOM, *[F.timestamp_micros(c).cast("timestamp_ntz").alias(name)
                                  for c, name in (("a", "started"), ("b", "ended"))])
