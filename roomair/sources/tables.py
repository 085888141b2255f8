"""Readers for the Parquet tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomair.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Scan one table of ``data_dir`` with its declared schema.

    ``spread`` is for tables whose rows are expensive to process (JSON
    payloads): see :func:`spread_out`.
    """
    df = spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))
    return spread_out(df) if spread else df


def spread_out(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster's cores when the scan yields fewer
    splits than cores (a table written as one large row group is read by one
    task).  Inputs already split into many files or row groups are left as
    they are, so at scale this adds no shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
