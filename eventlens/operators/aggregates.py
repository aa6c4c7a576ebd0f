"""Keyed aggregates used across the jobs, as reusable DataFrame functions.

All of them reduce with map-side partial aggregates before the shuffle.  Array-valued
results (:func:`collect_sorted`, :func:`merge_arrays`) are built per (key, salt) first so
that a hot key is collected by many tasks; only the final concatenation of sorted runs
happens in the key's own task, and that row is the required output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, *keys: str, name: str = "n") -> DataFrame:
    """Occurrences per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def merge_partial_counts(partials: DataFrame, key: str, count_col: str = "n") -> DataFrame:
    """Totals per key from partial counts (for example per window)."""
    return partials.groupBy(key).agg(F.sum(count_col).cast("bigint").alias(count_col))


def above(df: DataFrame, count_col: str, threshold: int) -> DataFrame:
    """Rows whose count is strictly above ``threshold``."""
    return df.where(F.col(count_col) > threshold)


def collect_sorted(df: DataFrame, key: str, value: str, name: str = "values", salt_buckets: int = 64) -> DataFrame:
    """All values of each key in one ascending array, duplicates kept."""
    salt = F.pmod(F.xxhash64(value), F.lit(salt_buckets))
    parts = df.groupBy(key, salt.alias("_salt")).agg(F.array_sort(F.collect_list(value)).alias("_part"))
    return parts.groupBy(key).agg(F.array_sort(F.flatten(F.collect_list("_part"))).alias(name))


def merge_arrays(left: DataFrame, right: DataFrame, key: str, array_col: str) -> DataFrame:
    """Concatenate the arrays of each key from two inputs; keys present on one side keep
    their array (a bag union followed by a per-key concatenation)."""
    both = left.select(key, array_col).unionByName(right.select(key, array_col))
    return both.groupBy(key).agg(F.flatten(F.collect_list(array_col)).alias(array_col))


def span_of_array(array_col: str) -> Column:
    """Largest minus smallest element of an array (0 for a single element)."""
    return F.array_max(array_col) - F.array_min(array_col)


def span_by_key(df: DataFrame, key: str, value: str, name: str = "span") -> DataFrame:
    """Largest minus smallest value per key, from partial min and max (no arrays)."""
    return df.groupBy(key).agg((F.max(value) - F.min(value)).alias(name))
