"""Sinks: append-only tables partitioned by local date, overwrite-and-read-back
tables, tables and models kept in versions, and an upsert log for keyed streaming results."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def append_by_date(df: DataFrame, path: str, ts_col: str, date_col: str = "date") -> None:
    """Append rows to a Parquet table partitioned by the date of ``ts_col``."""
    (df.withColumn(date_col, F.to_date(F.col(ts_col)))
     .write.mode("append").partitionBy(date_col).parquet(path))


def append(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def overwrite_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return it read back.

    Reading back cuts the lineage: later jobs start from the written files.
    """
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_version(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder below ``path``, name it the newest version, and return it.

    Earlier versions stay, so what was read from them remains readable.  The entry
    follows the complete write: if that fails, the version before it is still the newest.
    """
    version = uuid.uuid4().hex
    write(f"{path}/versions/{version}")
    (spark.range(1).select(F.current_timestamp().alias("written"))
     .write.parquet(f"{path}/written/version={version}"))
    return f"{path}/versions/{version}"


def newest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version below ``path``, or None if there is none."""
    try:
        written = spark.read.schema("written timestamp, version string").parquet(f"{path}/written")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    newest = written.orderBy(F.desc("written"), "version").first()
    return newest and f"{path}/versions/{newest.version}"


#: Every so many micro-batches the log starts over from the full current state.
COMPACT_EVERY = 20


def write_upserts(rows: DataFrame, batch_id: int, folder: str, keys: Sequence[str],
                  compact_every: int = COMPACT_EVERY) -> None:
    """Write one micro-batch of keyed updates to ``folder/log/_batch=<id>``.

    A row with a true ``_deleted`` removes its key.  Every ``compact_every``
    batches the folder also takes over the current row of all other keys, and an
    entry in ``folder/starts`` then lets readers skip what is older.  The entry
    follows the complete write, so a crash in between leaves a readable log, and
    a replayed batch overwrites its own folders with the same rows.
    """
    spark, batch_id = rows.sparkSession, int(batch_id)
    full = batch_id % compact_every == 0
    if full and batch_id > 0:
        rows = rows.checkpoint(eager=True)
        kept = read_upserts(spark, folder, keys, before=batch_id).join(rows.select(*keys), list(keys), "left_anti")
        rows = rows.unionByName(kept, allowMissingColumns=True)
    rows.write.mode("overwrite").parquet(f"{folder}/log/_batch={batch_id}")
    if full:
        (spark.range(1).select(F.lit(batch_id).cast("long").alias("start"))
         .write.mode("overwrite").parquet(f"{folder}/starts/_batch={batch_id}"))


def read_upserts(spark: SparkSession, folder: str, keys: Sequence[str], before: int | None = None) -> DataFrame:
    """The current row of every key, or the one before micro-batch ``before``."""
    starts = spark.read.schema("start long").parquet(f"{folder}/starts")
    log = spark.read.parquet(f"{folder}/log")
    if before is not None:
        starts, log = starts.where(F.col("start") < before), log.where(F.col("_batch") < before)
    start = starts.agg(F.max("start")).first()[0]
    return latest_by_key(log.where(F.col("_batch") >= F.lit(start or 0)), list(keys))


def latest_by_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """Current state of an upsert log: the last update of each key."""
    w = Window.partitionBy(*keys).orderBy(F.col("_batch").desc())
    cols = [c for c in log.columns if c not in ("_batch", "_deleted")]
    ranked = log.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    if "_deleted" in log.columns:
        ranked = ranked.where(~F.coalesce(F.col("_deleted"), F.lit(False)))
    return ranked.select(*cols)
