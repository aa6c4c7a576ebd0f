"""Click-log analytics: daily users, spans, buckets, terms and previews.

Every job decodes the GBK lines once with :mod:`eventlens.sources.search_log`.  Jobs that
never read the result rank or click number accept lines whose only fault is in those two
fields, exactly as their definitions say.  One crawler cookie makes about 5% of all
clicks, so per-user work relies on map-side partial aggregates (min, max, count) rather
than on collecting a user's clicks in one place; the one job whose output *is* every
click of a user (:func:`user_click_times`) sorts and merges partial arrays per
(user, salt) first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.clock import seconds_of_day
from eventlens.functions.keys import line_digest
from eventlens.functions.numbers import lenient_long
from eventlens.functions.text import split_terms, strip_brackets
from eventlens.operators.windows import int_div
from eventlens.session import configure, work_dir
from eventlens.sinks.apart import write_apart
from eventlens.sources import search_log
from eventlens.sources.tables import read_table

# The chosen days of the daily line count: 2008-06-01 to 2008-06-29 without 06-10.
CHOSEN_DAYS = [f"2008-06-{d:02d}" for d in range(1, 30) if d != 10]

# Right-closed local-time cuts of the two buckets right after midnight.
MINUTE_CUTS = ("00:01:00", "00:02:00")
# Right-closed local-time cuts of the day's three buckets.
DAY_PART_CUTS = ("06:00:00", "12:00:00", "18:00:00")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "search_log")


def _clicks(spark: SparkSession, data_dir: str, require_numbers: bool = False) -> DataFrame:
    return search_log.clicks(_lines(spark, data_dir), require_numbers=require_numbers)


def search_log_parse(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Valid click records: ``day, access_time, user_id, query, result_rank, click_no, url, click_ms``.

    Records and rejects are written to ``folder`` (or a new one) and the records are returned.
    """
    parsed = write_apart(search_log.outcomes(_lines(spark, data_dir)), folder or work_dir(spark, "search_log_parse"))
    return parsed.records.drop("source")


def search_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid click-log lines with their source and reason."""
    return search_log.rejects(_lines(spark, data_dir))


def search_log_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily file: lines, valid, each rejection reason, and repeated lines."""
    c = search_log.checked(_lines(spark, data_dir))
    o = F.col("outcome")
    return (c.groupBy("source")
            .agg(F.count(F.lit(1)).alias("lines"),
                 *[F.count_if(o == r).alias(r) for r in ("valid",) + search_log.REASONS],
                 F.count_distinct(line_digest(F.col("line"))).alias("distinct_lines"))
            .select("source", "lines", "valid", *search_log.REASONS,
                    (F.col("lines") - F.col("distinct_lines")).alias("repeated")))


def daily_log_line_counts(spark: SparkSession, data_dir: str, days: list[str] | None = None) -> DataFrame:
    """Lines per chosen day (all lines, valid or not) and a total row with a null day."""
    chosen = [d.replace("-", "") for d in (days or CHOSEN_DAYS)]
    names = [f"access_log.{d}.decode.filter" for d in chosen]
    configure(spark)
    lines = read_table(spark, data_dir, "search_log", where=F.col("source").isin(names))
    per_day = (lines.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
               .select(search_log.date_from_source(F.col("source"), search_log.DAY_IN_NAME).alias("day"), "n"))
    total = per_day.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n")) \
        .select(F.lit(None).cast("date").alias("day"), "n")
    return per_day.unionByName(total)


def daily_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: valid clicks and distinct user ids."""
    return (_clicks(spark, data_dir).groupBy("day")
            .agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("user_id").alias("users")))


def approx_daily_distinct_users(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per day: estimated distinct users (HyperLogLog++) and exact valid clicks."""
    return (_clicks(spark, data_dir).groupBy("day")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users_est"),
                 F.count(F.lit(1)).alias("clicks")))


def clicks_by_rank_and_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (result_rank, click_no): clicks and distinct users."""
    return (_clicks(spark, data_dir, True).groupBy("result_rank", "click_no")
            .agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("user_id").alias("users")))


def user_daily_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (day, user): clicks and distinct query texts."""
    return (_clicks(spark, data_dir).groupBy("day", "user_id")
            .agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("query").alias("queries")))


def cut_bucket(clock: Column, cuts: tuple[str, ...]) -> Column:
    """Right-closed bucket of a local clock time: 0 up to and including the first cut,
    ``i`` after cut ``i-1`` up to cut ``i``; null after the last cut.  Clock texts are
    two-digit ``HH:mm:ss`` so they compare correctly as strings."""
    arr = F.array(*[F.lit(c) for c in cuts])
    n_before = F.size(F.filter(arr, lambda c: c < clock))
    return F.when(n_before < len(cuts), n_before.cast("int"))


def user_activity_span(spark: SparkSession, data_dir: str, cuts: tuple[str, ...] = MINUTE_CUTS, folder: str | None = None) -> DataFrame:
    """Per (day, user): ms between first and last click in the buckets up to the last cut.

    Invalid lines are set aside in ``folder`` (or a new one), beside the clicks that count.
    """
    wanted = F.when(F.col("record").isNotNull() & cut_bucket(F.col("record.access_time"), cuts).isNotNull(),
                    F.struct("record.day", "record.user_id", "record.click_ms"))
    lines = search_log.outcomes(_lines(spark, data_dir), require_numbers=False).select(wanted.alias("record"), "reject")
    c = write_apart(lines.where("record is not null or reject is not null"), folder or work_dir(spark, "user_activity_span")).records
    return (c.groupBy("day", "user_id")
            .agg((F.max("click_ms") - F.min("click_ms")).alias("span_ms")))


def click_cut_buckets(spark: SparkSession, data_dir: str, cuts: tuple[str, ...] = DAY_PART_CUTS) -> DataFrame:
    """Per (day, bucket): clicks and distinct users in right-closed local-time buckets."""
    c = _clicks(spark, data_dir).withColumn("bucket", cut_bucket(F.col("access_time"), cuts))
    return (c.where(F.col("bucket").isNotNull()).groupBy("day", "bucket")
            .agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("user_id").alias("users")))


def user_span_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (day, right-closed local hour bucket, user): clicks and span in ms."""
    secs = seconds_of_day(F.col("access_time"))
    bucket = F.when(secs <= 3600, F.lit(0)).otherwise(int_div(secs - 1, 3600)).cast("int")
    c = _clicks(spark, data_dir).withColumn("bucket", bucket)
    return (c.groupBy("day", "bucket", "user_id")
            .agg(F.count(F.lit(1)).alias("clicks"),
                 (F.max("click_ms") - F.min("click_ms")).alias("span_ms")))


def user_span_across_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user over all days: first and last click, span and number of active days."""
    return (_clicks(spark, data_dir).groupBy("user_id")
            .agg(F.min("click_ms").alias("first_ms"), F.max("click_ms").alias("last_ms"),
                 F.count_distinct("day").cast("int").alias("days"))
            .select("user_id", "first_ms", "last_ms", (F.col("last_ms") - F.col("first_ms")).alias("span_ms"),
                    "days"))


def user_click_times(spark: SparkSession, data_dir: str, salt_buckets: int = 64) -> DataFrame:
    """Per user: every click instant in one ascending array, repeats kept.

    Clicks are first gathered per (user, salt) with the salt taken from the instant, so
    a hot user's clicks are collected and sorted by many tasks; the final step only
    concatenates already sorted runs and sorts once more.
    """
    c = _clicks(spark, data_dir).select("user_id", "click_ms")
    salt = F.pmod(F.xxhash64("click_ms"), F.lit(salt_buckets))
    partial = (c.groupBy("user_id", salt.alias("salt"))
               .agg(F.array_sort(F.collect_list("click_ms")).alias("part")))
    return (partial.groupBy("user_id")
            .agg(F.array_sort(F.flatten(F.collect_list("part"))).alias("times")))


def query_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search term: occurrences over all queries and the number of clicks containing it.

    Each term occurrence is one exploded row; the first occurrence of a term within its
    query also counts the click, so no per-click grouping (and no click key) is needed.
    """
    terms = _clicks(spark, data_dir).select(split_terms(strip_brackets(F.col("query"))).alias("terms"))
    occ = terms.select("terms", F.posexplode("terms").alias("pos", "term"))
    first_in_click = F.array_position(F.col("terms"), F.col("term")) == F.col("pos") + 1
    return occ.groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.count_if(first_in_click).alias("clicks"))


def cookie_long_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct user id text of six-field lines: its value as a long when it fits."""
    ids = search_log.six_field_lines(_lines(spark, data_dir)).select(F.get(F.col("fields"), 1).alias("user_id")).distinct()
    as_long = lenient_long(F.col("user_id"))
    return ids.select("user_id", as_long.alias("as_long"), as_long.isNotNull().alias("fits"))


def search_log_head(spark: SparkSession, data_dir: str, limit: int = 200) -> DataFrame:
    """The first ``limit`` valid clicks ordered by day, access_time, user_id, query, url,
    result_rank and click_no, numbered from 1 (a top-k: each task keeps its best rows)."""
    c = _clicks(spark, data_dir, True)
    order = ["day", "access_time", "user_id", "query", "url", "result_rank", "click_no"]
    top = c.orderBy(*order).limit(limit)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("pos"), "day", "access_time", "user_id", "query",
                      "result_rank", "click_no", "url")


# Sessions end when the next click of the user comes more than this long after the last.
SESSION_GAP_MS = 30 * 60 * 1000


def sessions(clicks_df: DataFrame, gap_ms: int = SESSION_GAP_MS, keys: tuple[str, ...] = ("day", "user_id"),
             time_col: str = "click_ms") -> DataFrame:
    """Split each key's clicks into sessions at gaps longer than ``gap_ms``.

    Clicks are first reduced to one row per (key, chunk of ``gap_ms``): first, last and
    count, combined map-side, so a hot user is reduced by many tasks.  Two clicks in one
    chunk are less than ``gap_ms`` apart, so a session can only end between chunks; the
    ordered pass that finds those ends sees at most one row per chunk of a key (48 per
    user and day for 30-minute gaps), never the raw clicks.
    """
    t = F.col(time_col)
    chunks = (clicks_df.groupBy(*keys, F.floor(t / gap_ms).alias("chunk"))
              .agg(F.min(time_col).alias("first_ms"), F.max(time_col).alias("last_ms"),
                   F.count(F.lit(1)).alias("clicks")))
    by_key = Window.partitionBy(*keys).orderBy("chunk")
    starts = chunks.withColumn(
        "new_session",
        F.coalesce((F.col("first_ms") - F.lag("last_ms").over(by_key)) > gap_ms, F.lit(True)).cast("int"))
    numbered = starts.withColumn("session", F.sum("new_session").over(
        by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    return (numbered.groupBy(*keys, "session")
            .agg(F.min("first_ms").alias("start_ms"), F.max("last_ms").alias("end_ms"),
                 F.sum("clicks").cast("bigint").alias("clicks"))
            .withColumn("duration_ms", F.col("end_ms") - F.col("start_ms")))


def search_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and user, click sessions split at gaps over 30 minutes:
    ``day, user_id, session`` (from 1), ``start_ms, end_ms, clicks, duration_ms``."""
    return sessions(_clicks(spark, data_dir))
