"""Gap filling along each room's time order: forward, backward and rolling-mean fills.

A plain ``Window.partitionBy(room)`` puts a whole room in one task, which
breaks on a room holding a large share of the data.  These fills therefore
work in two levels:

1. rows are windowed within ``(room, segment)``, where the segment is a coarse
   bucket that never decreases along the order (the hour of the time column by
   default), so every task holds one room-hour;
2. a small table with one row per ``(room, segment)`` carries the last (or
   first) known value across segments with a window over segments, and comes
   back to each ``(room, segment)`` as a row before all others (the rolling mean
   joins it).

The result equals a single window over the whole room.

Orders are given as ``(column, ascending, nulls_last)`` tuples so they can be
reversed for the backward fill (a frame ending at ``unboundedFollowing`` is
recomputed per row and must be avoided).
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OrderSpec = Sequence[tuple]


def _sort_col(name: str, ascending: bool = True, nulls_last: bool | None = None) -> Column:
    c = F.col(name)
    if nulls_last is None:
        nulls_last = not ascending
    if ascending:
        return c.asc_nulls_last() if nulls_last else c.asc_nulls_first()
    return c.desc_nulls_last() if nulls_last else c.desc_nulls_first()


def _normalize(order: Iterable) -> list[tuple]:
    out = []
    for o in order:
        if isinstance(o, str):
            out.append((o, True, False))
        else:
            name, asc, *rest = o
            out.append((name, asc, rest[0] if rest else (not asc)))
    return out


def _reverse(order: list[tuple]) -> list[tuple]:
    return [(n, not a, not nl) for n, a, nl in order]


def hour_segment(time_col: str) -> Column:
    """Default segment: the hour of a timestamp column (monotone along time order)."""
    return F.date_trunc("hour", F.col(time_col))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    joined = left.join(renamed, cond, "left")
    return joined.drop(*[f"_r_{k}" for k in keys])


def _order_key(order: list[tuple]) -> Column:
    """A struct that compares like the (ascending) order: per column a null flag
    placed first or last, then the value."""
    parts = []
    for i, (name, asc, nulls_last) in enumerate(order):
        if not asc:
            raise ValueError("fill orders must be ascending; use backward_fill to reverse")
        flag = F.col(name).isNull() if nulls_last else F.col(name).isNotNull()
        parts += [flag.cast("int").alias(f"f{i}"), F.col(name).alias(f"v{i}")]
    return F.struct(*parts)


def _carry_fill(df: DataFrame, cols: Sequence[str], partition_by: Sequence[str],
                order: list[tuple], segment: Column, forward: bool = True) -> DataFrame:
    """Fill of ``cols`` along ``order`` (forward) or against it (backward).

    ``order`` is ascending and starts with the column the segment is derived
    from.  Only the window shuffles the rows; the per-segment table comes from
    a partial aggregate of the input (``max_by`` / ``min_by`` over the order).
    What earlier segments pass on to a segment with gaps walks in front of its
    own rows, so one window fills them and nothing is joined back.
    """
    part = list(partition_by)
    walk = order if forward else _reverse(order)
    keyed = df.withColumn("_seg", segment)
    # one row per (partition, segment): the segment's last known value per column
    # in the walking direction
    pick = F.max_by if forward else F.min_by
    key = _order_key(order)
    summary = keyed.groupBy(*part, "_seg").agg(
        F.bool_or(reduce(or_, [F.col(c).isNull() for c in cols])).alias("_gaps"),
        *[pick(F.col(c), F.when(F.col(c).isNotNull(), key)).alias(f"_seg_{c}") for c in cols])
    seg_name, seg_asc, seg_nl = walk[0]
    w_seg = (Window.partitionBy(*part).orderBy(_sort_col("_seg", seg_asc, seg_nl))
             .rowsBetween(Window.unboundedPreceding, -1))
    carry = (summary.select(*part, "_seg", F.lit(False).alias("_own"), "_gaps",
                            *[F.last(f"_seg_{c}", ignorenulls=True).over(w_seg).alias(c) for c in cols])
             .where("_gaps").drop("_gaps"))
    both = keyed.withColumn("_own", F.lit(True)).unionByName(carry, allowMissingColumns=True)
    w_local = (Window.partitionBy(*part, "_seg").orderBy("_own", *[_sort_col(*o) for o in walk])
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = both.select("_own", *[F.last(c, ignorenulls=True).over(w_local).alias(c) if c in cols else c
                                   for c in df.columns])
    return filled.where("_own").drop("_own")


def forward_fill(df: DataFrame, cols: Sequence[str], partition_by: Sequence[str],
                 order: OrderSpec, segment: Column | None = None) -> DataFrame:
    """Each null takes the nearest earlier non-null value of its column in the
    same partition (no gap limit); leading nulls stay null.

    ``order`` (ascending) must start with the time column; ``segment``
    defaults to its hour.
    """
    order = _normalize(order)
    seg = segment if segment is not None else hour_segment(order[0][0])
    return _carry_fill(df, cols, partition_by, order, seg, forward=True)


def backward_fill(df: DataFrame, cols: Sequence[str], partition_by: Sequence[str],
                  order: OrderSpec, segment: Column | None = None) -> DataFrame:
    """Each null takes the nearest later non-null value; trailing nulls stay null."""
    order = _normalize(order)
    seg = segment if segment is not None else hour_segment(order[0][0])
    return _carry_fill(df, cols, partition_by, order, seg, forward=False)


def rolling_mean_fill(df: DataFrame, cols: Sequence[str], partition_by: Sequence[str],
                      order: OrderSpec, rows: int = 3, segment: Column | None = None) -> DataFrame:
    """A null takes the mean of the known original values among itself and the
    ``rows - 1`` rows directly before it (fewer at the start); filled values
    never feed later rows.

    Rows near a segment start read the preceding rows from a per-segment table
    holding each segment's last ``rows - 1`` original values.
    """
    order = _normalize(order)
    back = rows - 1
    part = list(partition_by)
    seg = segment if segment is not None else hour_segment(order[0][0])
    keyed = df.withColumn("_seg", seg)
    w = Window.partitionBy(*part, "_seg").orderBy(*[_sort_col(*o) for o in order])
    local = keyed.select("*", F.row_number().over(w).alias("_pos"),
                         *[F.lag(c, i).over(w).alias(f"_lag{i}_{c}")
                           for c in cols for i in range(1, back + 1)])
    # per segment: row count and its last `back` values, newest first
    summary = local.groupBy(*part, "_seg").agg(
        F.count(F.lit(1)).alias("_cnt"),
        *[F.max_by(F.array(F.col(c).cast("double"),
                           *[F.col(f"_lag{i}_{c}").cast("double") for i in range(1, back)]),
                   F.col("_pos")).alias(f"_tail_{c}") for c in cols])
    seg_order = order[0]
    w_seg = Window.partitionBy(*part).orderBy(_sort_col("_seg", seg_order[1], seg_order[2]))
    empty = F.array().cast("array<double>")
    prev_cols = []
    for c in cols:
        pieces = []
        for j in range(1, back + 1):
            tail = F.lag(F.col(f"_tail_{c}"), j).over(w_seg)
            cnt = F.lag(F.col("_cnt"), j).over(w_seg)
            pieces.append(F.coalesce(F.slice(tail, 1, F.least(cnt, F.lit(back)).cast("int")), empty))
        prev_cols.append(F.slice(F.concat(*pieces), 1, back).alias(f"_prev_{c}"))
    carry = summary.select(*part, "_seg", *prev_cols)
    joined = _null_safe_join(local, carry, part + ["_seg"])
    out = []
    for c in df.columns:
        if c not in cols:
            out.append(F.col(c))
            continue
        frame = []
        for i in range(1, back + 1):
            index = F.greatest(F.lit(i + 1) - F.col("_pos"), F.lit(1)).cast("int")
            before = F.try_element_at(F.col(f"_prev_{c}"), index)
            frame.append(F.when(F.col("_pos") > i, F.col(f"_lag{i}_{c}")).otherwise(before))
        total = sum((F.coalesce(v, F.lit(0.0)) for v in frame), F.lit(0.0))
        n = sum((v.isNotNull().cast("int") for v in frame), F.lit(0))
        out.append(F.coalesce(F.col(c), F.when(n > 0, total / n)).alias(c))
    return joined.select(*out)
