"""Locating and scanning the stored input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` tasks when its scan yields fewer
    (always for a stream, whose batches may arrive as a few large files).

    A table stored as one large row group is read by a single task; the line parsers
    downstream are CPU-bound, so spreading the raw lines first lets every core parse.
    Large inputs already have one split per block and are returned unchanged.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() < want:
        return round_robin(df, want)
    return df


def round_robin(df: DataFrame, partitions: int) -> DataFrame:
    """Round-robin ``df`` over ``partitions`` tasks, keeping later filters after the shuffle.

    ``spark_partition_id()`` is non-deterministic, so Catalyst keeps later filters (the
    line classifiers) above the shuffle where every task evaluates them, instead of
    pushing them into the scan.
    """
    return df.repartition(partitions).where(F.spark_partition_id() >= 0)


def read_table(spark: SparkSession, data_dir: str, name: str, spread_scan: bool = True,
               where: Column | None = None) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``data_dir``.

    ``where`` is a filter on stored columns applied before the scan is spread, so that
    it is pushed to the Parquet reader (row-group and file skipping).
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if where is not None:
        df = df.where(where)
    return spread(df) if spread_scan else df
