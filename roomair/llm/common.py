"""Pieces that several text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomair.session import run_folder

#: The characters that part words: the space and the five ASCII controls from tab to return.
SPACES = " \t\n\x0b\f\r"
#: A word: a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    It cuts the lineage like a checkpoint, in a compressed columnar form, and
    survives the loss of executors.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def words_of(text: Column) -> Column:
    """The words of a text as an array, empty for null or blank texts."""
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, GAP))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def running_total(rows: DataFrame, key: str, slice_: Column, order: list[str], value: str,
                  into: str) -> DataFrame:
    """Adds ``into``: the sum of ``value`` over the earlier rows of the same ``key``.

    ``slice_`` cuts each key's rows into consecutive ranges of ``order``.  Only
    the slices' sums are added up per key; the rows are ordered slice by slice,
    so a key that holds a large part of the table is spread over many tasks.
    ``key`` must not be null.
    """
    rows = rows.withColumn("_slice", slice_)
    sums = rows.groupBy(key, "_slice").agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(key, "_slice", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(key, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(starts, [key, "_slice"])
            .withColumn(into, F.col("_start") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .drop("_slice", "_start"))
