"""Writing what a parser made of each line: its record, or the line set aside with a reason."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REJECTED = "rejected"


@dataclass(frozen=True)
class Parsed:
    """The stored records and rejects of one parse."""

    records: DataFrame
    rejects: DataFrame


def outcome(rows: DataFrame, record: Column, reject: Column) -> DataFrame:
    """Rows of a ``record`` or a ``reject``, of which one is null; rows with neither drop out.

    They come from a generator, so that later filters stay above the parse, which then runs once.
    """
    both = F.struct(record.alias("record"), reject.alias("reject"))
    return rows.select(F.inline(F.when(record.isNotNull() | reject.isNotNull(), F.array(both))))


def write_apart(outcomes: DataFrame, folder: str) -> Parsed:
    """Write records and rejects to folders of their own in one pass over the lines."""
    outcomes.withColumn(REJECTED, F.col("record").isNull()).write.partitionBy(REJECTED).parquet(folder)
    schema = T.StructType([*outcomes.schema.fields, T.StructField(REJECTED, T.BooleanType())])
    stored = outcomes.sparkSession.read.schema(schema).parquet(folder)
    return Parsed(stored.where(~F.col(REJECTED)).select("record.*"), stored.where(REJECTED).select("reject.*"))
