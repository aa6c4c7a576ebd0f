"""Event-time windows over stored data.

A :class:`WindowSpec` has a ``size`` and a ``step`` (unit-free longs, usually ms), an
``origin`` and an optional scope ``end``.  Window ``k >= 0`` starts at
``origin + k * step`` and is ``size`` long; no window starts before the origin, and
with an ``end`` only windows starting before it exist (the last one is not clipped).

* ``step == size``: tumbling; ``step < size``: sliding (a row is in several windows);
  ``step > size``: gapped (rows between windows belong to none).
* ``closed`` says which ends a window includes: ``left`` ``[s, s+size)``, ``both``
  ``[s, s+size]``, ``right`` ``(s, s+size]``.

With ``d = t - origin`` a row belongs to windows ``lo..hi`` (none when ``lo > hi``):

==========  ============  ===============================================  ==================
closed      rows          lo                                               hi
==========  ============  ===============================================  ==================
left        d >= 0        0 if d < size else (d - size) div step + 1       d div step
both        d >= 0        0 if d <= size else (d - size - 1) div step + 1  d div step
right       d > 0         as for both                                      (d - 1) div step
==========  ============  ===============================================  ==================

Assignment is pure arithmetic on the stored column, so a filter on the time range is
still pushed to the scan, and the plan is one pass whatever the number of windows.
Sliding windows fan each row out ``ceil(size / step)`` times; :func:`pane_aggregate`
avoids that by aggregating panes of ``gcd(size, step)`` first (Li et al., "No Pane, No
Gain", SIGMOD Record 2005), which matters when a row lies in hundreds of windows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def int_div(a: Column, b: int) -> Column:
    """Integral division (``div``); equal to floor division for non-negative ``a``."""
    return F.call_function("div", a, F.lit(b))


@dataclass(frozen=True)
class WindowSpec:
    size: int
    step: int
    origin: int
    closed: str = "left"
    end: int | None = None

    def __post_init__(self) -> None:
        if self.size <= 0 or self.step <= 0:
            raise ValueError(f"window size and step must be positive, got {self.size}, {self.step}")
        if self.closed not in ("left", "both", "right"):
            raise ValueError(f"closed must be left, both or right, got {self.closed!r}")
        if self.end is not None and self.end < self.origin:
            raise ValueError("scope end lies before the origin")

    @classmethod
    def tumbling(cls, size: int, origin: int, **kw) -> "WindowSpec":
        return cls(size, size, origin, **kw)

    @property
    def kind(self) -> str:
        return "tumbling" if self.size == self.step else ("sliding" if self.step < self.size else "gapped")

    @property
    def max_windows_per_row(self) -> int:
        extra = 1 if self.closed == "both" else 0
        return -(-self.size // self.step) + extra

    @property
    def last_window(self) -> int | None:
        """Largest window id in the scope, or None when unbounded."""
        if self.end is None:
            return None
        return -(-(self.end - self.origin) // self.step) - 1

    def start(self, k: int) -> int:
        return self.origin + k * self.step

    def window_start(self, k: Column) -> Column:
        return F.lit(self.origin).cast("bigint") + k.cast("bigint") * F.lit(self.step)

    def window_end(self, k: Column) -> Column:
        return self.window_start(k) + F.lit(self.size)

    def lo_hi(self, t: Column) -> tuple[Column, Column, Column]:
        """(eligible, lo, hi) column expressions for a time column (see module table)."""
        d = t - F.lit(self.origin)
        if self.closed == "left":
            eligible = d >= 0
            lo = F.when(d < self.size, F.lit(0)).otherwise(int_div(d - self.size, self.step) + 1)
            hi = int_div(d, self.step)
        else:
            eligible = d >= 0 if self.closed == "both" else d > 0
            lo = F.when(d <= self.size, F.lit(0)).otherwise(int_div(d - self.size - 1, self.step) + 1)
            hi = int_div(d, self.step) if self.closed == "both" else int_div(d - 1, self.step)
        if self.end is not None:
            hi = F.least(hi, F.lit(self.last_window))
        return eligible, lo.cast("bigint"), hi.cast("bigint")


def window_ids(t: Column, spec: WindowSpec) -> Column:
    """Array of the window ids a time belongs to (empty when none)."""
    eligible, lo, hi = spec.lo_hi(t)
    return F.when(eligible & (lo <= hi), F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))


def assign_windows(df: DataFrame, time_col: str, spec: WindowSpec, id_col: str = "window_id") -> DataFrame:
    """One row per (input row, window it belongs to), with ``id_col`` added.

    When a row can be in at most one window (tumbling or gapped, not closed at both
    ends) this is a filter plus a computed column; otherwise an ``explode`` of the
    short id range.
    """
    t = F.col(time_col)
    eligible, lo, hi = spec.lo_hi(t)
    if spec.size <= spec.step and spec.closed != "both":
        return df.where(eligible & (lo <= hi)).withColumn(id_col, hi)
    return (df.where(eligible & (lo <= hi))
            .withColumn(id_col, F.explode(F.sequence(lo, hi))))


def with_bounds(df: DataFrame, spec: WindowSpec, id_col: str = "window_id",
                start_col: str | None = "window_start", end_col: str | None = None) -> DataFrame:
    """Add window start (and optionally end) columns computed from the id."""
    k = F.col(id_col)
    if start_col:
        df = df.withColumn(start_col, spec.window_start(k))
    if end_col:
        df = df.withColumn(end_col, spec.window_end(k))
    return df


def first_empty_window(window_ids_df: DataFrame, id_col: str = "window_id") -> Column:
    """Scalar-subquery column: the smallest window id ``>= 0`` holding no row.

    ``window_ids_df`` may hold repeated ids.  Every present id marks itself present and
    its successor as a candidate; 0 is always a candidate.  The answer is the smallest
    candidate never marked present.  The input is referenced once and reduced by a
    map-side combined aggregate over ids, so it stays small whatever the number of rows.
    """
    spark = window_ids_df.sparkSession
    k = F.col(id_col).cast("bigint")
    marks = window_ids_df.select(F.inline(F.array(
        F.struct(k.alias("c"), F.lit(1).alias("present")),
        F.struct((k + 1).alias("c"), F.lit(0).alias("present")))))
    zero = spark.range(1).select(F.lit(0).cast("bigint").alias("c"), F.lit(0).alias("present"))
    per_id = marks.unionByName(zero).groupBy("c").agg(F.max("present").alias("present"))
    return per_id.where(F.col("present") == 0).agg(F.min("c")).scalar()


def until_first_empty(df: DataFrame, id_col: str = "window_id", ids_from: DataFrame | None = None) -> DataFrame:
    """Keep rows of windows before the first empty window.

    ``ids_from`` gives the rows that make a window non-empty (defaults to ``df``).
    """
    k = first_empty_window(ids_from if ids_from is not None else df, id_col)
    return df.where(F.col(id_col) < k)


def scope_windows(spark: SparkSession, spec: WindowSpec, id_col: str = "window_id") -> DataFrame:
    """Every window id of a bounded scope, as a frame (its size is fixed by the spec)."""
    if spec.end is None:
        raise ValueError("a scope end is needed to list every window")
    return spark.range(0, spec.last_window + 1).select(F.col("id").alias(id_col))


def fill_scope(counts: DataFrame, spec: WindowSpec, zero_fill: dict[str, object],
               id_col: str = "window_id") -> DataFrame:
    """Report every window of a bounded scope, with ``zero_fill`` values for empty ones.

    ``counts`` holds at most one row per window id of the scope.
    """
    all_windows = scope_windows(counts.sparkSession, spec, id_col)
    joined = all_windows.join(counts, id_col, "left")
    for name, value in zero_fill.items():
        joined = joined.withColumn(name, F.coalesce(F.col(name), F.lit(value)))
    return joined


def pane_aggregate(df: DataFrame, time_col: str, value_col: str, spec: WindowSpec,
                   id_col: str = "window_id") -> DataFrame:
    """Count, sum, min and max of ``value_col`` per window, through panes.

    Rows are first reduced to panes of ``g = gcd(size, step)`` (one partial aggregate
    per pane, combined map-side), and each pane's partials are then handed to the
    ``size / g`` windows covering it.  The fan-out applies to panes, not rows, so a
    one-hour window sliding every ten seconds costs one pass over the data.  Only
    half-open (``closed="left"``) windows are made of whole panes.

    Columns: ``id_col``, n, total, min_v, max_v.
    """
    if spec.closed != "left":
        raise ValueError("pane aggregation needs closed='left' windows")
    g = math.gcd(spec.size, spec.step)
    pane_spec = WindowSpec(g, g, spec.origin)
    panes = (assign_windows(df.select(time_col, value_col), time_col, pane_spec, "pane")
             .groupBy("pane")
             .agg(F.count(F.lit(1)).alias("n"), F.try_sum(value_col).alias("total"),
                  F.min(value_col).alias("min_v"), F.max(value_col).alias("max_v")))
    # pane p lies in windows k with k*s <= p <= k*s + z - 1 (s, z in panes).
    s, z = spec.step // g, spec.size // g
    p = F.col("pane")
    lo = F.when(p < z, F.lit(0)).otherwise(int_div(p - z, s) + 1).cast("bigint")
    hi = int_div(p, s).cast("bigint")
    if spec.end is not None:
        hi = F.least(hi, F.lit(spec.last_window).cast("bigint"))
    if z == 1 and s >= 1:
        fanned = panes.where(lo <= hi).withColumn(id_col, hi)
    else:
        fanned = panes.where(lo <= hi).withColumn(id_col, F.explode(F.sequence(lo, hi)))
    return (fanned.groupBy(id_col)
            .agg(F.sum("n").alias("n"), F.try_sum("total").alias("total"),
                 F.min("min_v").alias("min_v"), F.max("max_v").alias("max_v")))
