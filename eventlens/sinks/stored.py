"""The history of an archive table's versions: what each load wrote, and going back to one of them."""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.sinks.bulk_load import POINTER, STORED_CELLS, current_version
from eventlens.sinks.fs import exists, replace_atomically

RECORD = "version int, name string, load_day date, cells bigint, rejects bigint, published_ms bigint"


def _records(spark: SparkSession, table: str) -> DataFrame:
    folder = f"{table}/history"
    return spark.read.schema(RECORD).json(folder) if exists(spark, folder) else spark.createDataFrame([], RECORD)


def record_version(spark: SparkSession, table: str, name: str, load_day: str) -> int:
    """Add the complete version ``name`` of an archive table to its history; returns its number.

    One loader at a time writes to a table.  Rows are counted in the stored files, which
    reads only their footers.
    """
    cells = spark.read.schema(STORED_CELLS).parquet(f"{table}/{name}").count()
    rejects = spark.read.schema("line string").parquet(f"{table}/_rejects/{name}").count()
    last = _records(spark, table).agg(F.max("version").alias("version"), F.max("published_ms").alias("ms")).first()
    number = (last.version or 0) + 1
    record = {"version": number, "name": name, "load_day": load_day, "cells": cells, "rejects": rejects,
              "published_ms": max(int(time.time() * 1000), last.ms or 0)}
    replace_atomically(spark, f"{table}/history/{number:06d}.json", json.dumps(record), name)
    return number


def version_history(spark: SparkSession, table: str) -> DataFrame:
    """``version, load_day, cells, rejects, published_at, current`` of each recorded version."""
    return _records(spark, table).select(
        "version", "load_day", "cells", "rejects", F.timestamp_millis("published_ms").alias("published_at"),
        (F.col("name") == F.lit(current_version(spark, table))).alias("current"))


def read_version(spark: SparkSession, table: str, version: int) -> DataFrame:
    """The cells of one recorded version, current or not."""
    return spark.read.schema(STORED_CELLS).parquet(f"{table}/{_name(spark, table, version)}")


def make_current(spark: SparkSession, table: str, version: int) -> None:
    """Point ``table`` at an earlier (or later) recorded version, without loading it again."""
    name = _name(spark, table, version)
    replace_atomically(spark, f"{table}/{POINTER}", name, f"{name}-{uuid.uuid4().hex[:8]}")


def _name(spark: SparkSession, table: str, version: int) -> str:
    found = _records(spark, table).where(F.col("version") == version).first()
    if found is None:
        raise ValueError(f"{table} has no version {version}")
    return found.name
