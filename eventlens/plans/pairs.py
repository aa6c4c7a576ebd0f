"""Value/time pair windows: tumbling, sliding, gapped, scoped, closed variants and ranges.

All jobs parse the lines once with :mod:`eventlens.sources.pairs` and assign windows by
arithmetic on the time column (:mod:`eventlens.operators.windows`).  Batch flushes put
about 1% of all pairs on one millisecond; that is one hot window, and it is absorbed by
the map-side partial aggregate before the shuffle.

A sum of values, or a window's end, that doesn't fit a signed 64-bit integer is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.windows import (
    WindowSpec, assign_windows, fill_scope, first_empty_window, pane_aggregate,
)
from eventlens.session import work_dir
from eventlens.sinks.apart import write_apart
from eventlens.sources import pairs as pair_source
from eventlens.sources.tables import read_table

# Origin of the pair windows: the start of the feed, 2019-04-30 06:30:00 UTC, in epoch ms.
PAIR_ORIGIN_MS = 1556605800000
MINUTE_MS = 60_000

TUMBLING = WindowSpec.tumbling(MINUTE_MS, PAIR_ORIGIN_MS)
SLIDING = WindowSpec(5 * MINUTE_MS, MINUTE_MS, PAIR_ORIGIN_MS)
GAPPED = WindowSpec(MINUTE_MS, 5 * MINUTE_MS, PAIR_ORIGIN_MS)
SCOPED = WindowSpec.tumbling(MINUTE_MS, PAIR_ORIGIN_MS, end=1556607600000)
TEN_SECONDS = WindowSpec.tumbling(10_000, PAIR_ORIGIN_MS)
CLOSED_BOTH = WindowSpec.tumbling(MINUTE_MS, PAIR_ORIGIN_MS, closed="both")
CLOSED_RIGHT = WindowSpec.tumbling(MINUTE_MS, PAIR_ORIGIN_MS, closed="right")
HOUR_EVERY_TEN_SECONDS = WindowSpec(3_600_000, 10_000, PAIR_ORIGIN_MS)

# Bounds of the time-range report, in epoch ms.
RANGE_A_MS = 1556609400000
RANGE_B_MS = 1556613000000


def valid_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pairs ``source, value, ts`` of the stored pair lines."""
    return pair_source.pairs(read_table(spark, data_dir, "pair_lines"))


def pair_lines_parse(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Valid pairs as two longs with their file: ``source, value, ts``.

    Pairs and rejects are written to ``folder`` (or a new one) and the pairs are returned.
    """
    lines = read_table(spark, data_dir, "pair_lines")
    return write_apart(pair_source.outcomes(lines), folder or work_dir(spark, "pair_lines_parse")).records


def pair_lines_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair lines that do not match the format, with source and reason."""
    return pair_source.rejects(read_table(spark, data_dir, "pair_lines"))


def window_stats(pairs: DataFrame, spec: WindowSpec, stats: tuple[str, ...] = ("n", "total")) -> DataFrame:
    """Per window holding a pair: ``window_id``, ``window_start`` and the chosen stats among
    n, total, min_v, max_v."""
    aggs = {"n": F.count(F.lit(1)), "total": F.try_sum("value"), "min_v": F.min("value"), "max_v": F.max("value")}
    w = assign_windows(pairs.select("value", "ts"), "ts", spec)
    return (w.groupBy("window_id").agg(*[aggs[s].alias(s) for s in stats])
            .select("window_id", spec.window_start(F.col("window_id")).alias("window_start"), *stats))


def pair_tumbling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute tumbling windows: ``window_id, window_start, window_end, n, total, min_v, max_v``."""
    s = window_stats(valid_pairs(spark, data_dir), TUMBLING, ("n", "total", "min_v", "max_v"))
    return s.select("window_id", "window_start", F.try_add("window_start", F.lit(TUMBLING.size)).alias("window_end"),
                    "n", "total", "min_v", "max_v")


def pair_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute windows sliding by one minute: ``window_id, window_start, n, total``."""
    agg = pane_aggregate(valid_pairs(spark, data_dir), "ts", "value", SLIDING)
    return agg.select("window_id", SLIDING.window_start(F.col("window_id")).alias("window_start"), "n", "total")


def pair_gapped_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute windows every five minutes; pairs between windows are skipped."""
    return window_stats(valid_pairs(spark, data_dir), GAPPED)


def pair_window_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every one-minute window starting in the scope, empty ones with n = total = 0."""
    pairs = valid_pairs(spark, data_dir).where(
        (F.col("ts") >= SCOPED.origin) & (F.col("ts") < SCOPED.end + SCOPED.size))
    counts = (assign_windows(pairs, "ts", SCOPED).groupBy("window_id")
              .agg(F.count(F.lit(1)).alias("n"), F.try_sum("value").alias("total")))
    filled = fill_scope(counts, SCOPED, {"n": 0, "total": 0})
    return filled.select("window_id", SCOPED.window_start(F.col("window_id")).alias("window_start"),
                         F.col("n").cast("bigint").alias("n"), F.col("total").cast("bigint").alias("total"))


def pair_windows_until_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-second tumbling windows from the origin up to the first empty one."""
    stats = window_stats(valid_pairs(spark, data_dir), TEN_SECONDS)
    first_empty = first_empty_window(stats.where(F.col("n") > 0))
    return stats.withColumn("counted", F.col("window_id") < first_empty) \
        .where(F.col("counted")).drop("counted")


def pair_windows_closed_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute windows including both ends; a boundary pair counts in two windows."""
    return window_stats(valid_pairs(spark, data_dir), CLOSED_BOTH)


def pair_windows_closed_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute windows excluding their start and including their end."""
    return window_stats(valid_pairs(spark, data_dir), CLOSED_RIGHT)


def sliding_window_stats_fine_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hour windows sliding every ten seconds: n, total, min_v, max_v through panes."""
    agg = pane_aggregate(valid_pairs(spark, data_dir), "ts", "value", HOUR_EVERY_TEN_SECONDS)
    return agg.select("window_id", HOUR_EVERY_TEN_SECONDS.window_start(F.col("window_id")).alias("window_start"),
                      "n", "total", "min_v", "max_v")


def pair_time_range(spark: SparkSession, data_dir: str, a: int = RANGE_A_MS, b: int = RANGE_B_MS) -> DataFrame:
    """Counts and sums under four predicates ``[a,b]``, ``(a,b]``, ``<=b``, ``>=a`` in one pass."""
    ts, v = F.col("ts"), F.col("value")
    variants = {"[a,b]": (ts >= a) & (ts <= b), "(a,b]": (ts > a) & (ts <= b), "<=b": ts <= b, ">=a": ts >= a}
    p = valid_pairs(spark, data_dir)
    row = p.agg(*[F.count_if(c).alias(f"n{i}") for i, c in enumerate(variants.values())],
                *[F.coalesce(F.try_sum(F.when(c, v)), F.lit(0)).cast("bigint").alias(f"t{i}")
                  for i, c in enumerate(variants.values())])
    stacked = F.inline(F.array(*[F.struct(F.lit(name).alias("variant"), F.col(f"n{i}").alias("n"),
                                          F.col(f"t{i}").alias("total"))
                                 for i, name in enumerate(variants)]))
    return row.select(stacked)


def approx_pair_value_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per UTC hour from the origin: exact count and approximate p50, p90 and p99 of values
    (Greenwald-Khanna sketches merged map-side; rank error about ``1 / accuracy``)."""
    p = valid_pairs(spark, data_dir).where(F.col("ts") >= PAIR_ORIGIN_MS)
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (p.withColumn("hour_start", F.col("ts") - F.pmod(F.col("ts"), F.lit(3_600_000)))
            .groupBy("hour_start").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("hour_start", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))
