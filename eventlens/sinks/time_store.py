"""A stored copy of timed rows that is split by time, for callers that read one range after another.

Every bucket of time that holds rows is a folder of its own, and the store knows which ones
there are.  A range is read from the folders it touches, without listing or opening others, so
its cost doesn't depend on how much is stored, and times without rows cost nothing.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.operators.windows import WindowSpec, int_div
from eventlens.sinks.fs import folder_names, read_text, replace_atomically

BUCKET = "__bucket"
STORED = "_stored"


@dataclass(frozen=True)
class TimeStore:
    """Rows by the step of ``spec`` that their time lies in; ``buckets`` lists the steps with rows, in order."""

    spark: SparkSession
    path: str
    schema: T.StructType
    time_col: str
    spec: WindowSpec
    buckets: list[int]

    @classmethod
    def of(cls, rows: DataFrame, folder: str, time_col: str, spec: WindowSpec) -> TimeStore:
        """The store that an earlier call finished in ``folder``, or else a new one of ``rows``.

        Rows without a time are left out.  A bucket of very many rows is written by several tasks.
        """
        spark = rows.sparkSession
        name = read_text(spark, f"{folder}/{STORED}")
        if name is None:
            name = f"rows-{uuid.uuid4().hex[:12]}"
            bucket = F.floor(int_div(F.col(time_col) - spec.origin - F.pmod(F.col(time_col) - spec.origin, F.lit(spec.step)), spec.step))
            (rows.where(F.col(time_col).isNotNull()).withColumn(BUCKET, bucket.cast("bigint")).hint("rebalance", BUCKET)
             .sortWithinPartitions(BUCKET, time_col).write.partitionBy(BUCKET).parquet(f"{folder}/{name}"))
            replace_atomically(spark, f"{folder}/{STORED}", name, name)
        path = f"{folder}/{name}"
        buckets = sorted(int(n.split("=")[1]) for n in folder_names(spark, path) if n.startswith(f"{BUCKET}="))
        return cls(spark, path, rows.schema, time_col, spec, buckets)

    def load(self, start: int, end: int) -> DataFrame:
        """The rows from ``start`` up to, but not including, ``end``."""
        first, last = ((t - self.spec.origin) // self.spec.step for t in (start, end - 1))
        found = self.buckets[bisect_left(self.buckets, first):bisect_left(self.buckets, last + 1)]
        if not found:
            return self.spark.createDataFrame([], self.schema)
        t = F.col(self.time_col)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.path}/{BUCKET}={b}" for b in found)).where((t >= start) & (t < end))

    def windows(self) -> list[int]:
        """The windows of the store's spec that may hold rows, in order; all others are empty."""
        reach = -(-self.spec.size // self.spec.step)
        return sorted({b - k for b in self.buckets for k in range(reach) if b >= k})
