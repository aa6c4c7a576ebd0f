"""Feed analytics over parsed statuses and deletion notices.

All jobs parse the raw lines once with :mod:`eventlens.sources.feed` and aggregate with
map-side combining.  Distinct counts per group (statuses per language, users per hour,
statuses per user) are planned by Spark as a two-level aggregate on (group, value), so a
hot language or a hot account is spread over many tasks rather than landing in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.clock import MS_PER_HOUR, utc_hour_label, date_from_source
from eventlens.functions.keys import line_digest
from eventlens.functions.numbers import digits_to_long
from eventlens.session import work_dir
from eventlens.sinks.apart import write_apart
from eventlens.sources import feed
from eventlens.sources.tables import read_table

# Feed files are named by arrival hour: feed/YYYY-MM-DD/HH.json (UTC).
FEED_FILE_HOUR = r"feed/([0-9]{4})-([0-9]{2})-([0-9]{2})/([0-9]{2})\.json\z"
FEED_FILE_DAY = r"feed/([0-9]{4}-[0-9]{2}-[0-9]{2})/[0-9]{2}\.json\z"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_feed")


def file_hour_ms(source) -> Column:
    """Epoch ms of the UTC hour named by a feed file path, or null."""
    day = F.try_to_date(F.regexp_extract(source, FEED_FILE_DAY, 1), "yyyy-MM-dd")
    hour = F.regexp_extract(source, FEED_FILE_HOUR, 4)
    return F.when(hour != "", F.unix_date(day).cast("bigint") * 86_400_000
                  + hour.cast("bigint") * MS_PER_HOUR)


def file_day(source) -> Column:
    """The arrival day named by a feed file path, as a date."""
    digits = F.regexp_replace(F.regexp_extract(source, FEED_FILE_DAY, 1), "-", "")
    return date_from_source(digits, r"^([0-9]{8})\z")


def post_feed_parse(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Typed status and deletion records that keep the raw line and its file:
    ``source, kind, id, user_id, t, lang, created_at, text, raw``.

    Records and rejects are written to ``folder`` (or a new one) and the records are returned.
    """
    parsed = write_apart(feed.outcomes(_lines(spark, data_dir)), folder or work_dir(spark, "post_feed_parse"))
    return parsed.records.select("source", *feed.RECORD_COLUMNS)


def post_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines :func:`post_feed_parse` sets aside: ``source, line, reason``."""
    return feed.rejects(_lines(spark, data_dir))


def feed_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file: lines, statuses, deletes, others, malformed, blank and repeated lines."""
    c = feed.classify(_lines(spark, data_dir))
    cls = F.col("line_class")
    counts = [F.count_if(cls == k).alias(name) for k, name in
              ((feed.STATUS, "statuses"), (feed.DELETE, "deletes"), (feed.OTHER, "others"),
               (feed.MALFORMED, "malformed"), (feed.BLANK, "blank"))]
    return (c.groupBy("source")
            .agg(F.count(F.lit(1)).alias("lines"), *counts, F.count_distinct(line_digest(F.col("line"))).alias("distinct_lines"))
            .select("source", "lines", "statuses", "deletes", "others", "malformed", "blank",
                    (F.col("lines") - F.col("distinct_lines")).alias("repeated")))


def post_lang_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses per language value as written: ``lang, lines, statuses`` (distinct ids)."""
    st = feed.statuses(_lines(spark, data_dir), keep=())
    return st.groupBy("lang").agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("id").alias("statuses"))


def feed_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC event hour: ``hour`` label, ``statuses``, ``deletions`` and distinct posting ``users``.

    Times outside the calendar (years 1 to 9999) belong to no hour.
    """
    r = feed.records(_lines(spark, data_dir), keep=()).where(F.col("t").isNotNull())
    is_status = F.col("kind") == feed.STATUS
    return (r.withColumn("hour", utc_hour_label(F.col("t")))
            .where(F.col("hour").isNotNull())
            .groupBy("hour")
            .agg(F.count_if(is_status).alias("statuses"),
                 F.count_if(~is_status).alias("deletions"),
                 F.count_distinct(F.when(is_status, F.col("user_id"))).alias("users")))


def feed_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file and whole hours of lateness (>= 1): lines that arrived late."""
    r = feed.records(_lines(spark, data_dir)).where(F.col("t").isNotNull())
    event_hour = F.col("t") - F.pmod(F.col("t"), F.lit(MS_PER_HOUR))
    late = F.floor((file_hour_ms(F.col("source")) - event_hour) / MS_PER_HOUR)
    return (r.select("source", late.alias("lateness_h"))
            .where(F.col("lateness_h") >= 1)
            .select("source", F.col("lateness_h").try_cast("int").alias("lateness_h"))
            .groupBy("source", "lateness_h").agg(F.count(F.lit(1)).alias("n")))


def _first_copy_per_id(st: DataFrame) -> DataFrame:
    """One row per status id: the smallest raw line (byte order) with its user and time,
    plus the number of lines carrying the id."""
    best = F.min(F.struct("raw", "user_id", "t")).alias("best")
    # few lines are copies: shuffled first, the raw lines are sorted once instead of twice
    return (st.repartition("id").groupBy("id").agg(best, F.count(F.lit(1)).alias("copies"))
            .select("id", F.col("best.user_id").alias("user_id"), F.col("best.t").alias("t"),
                    F.col("best.raw").alias("raw"), "copies"))


def feed_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per distinct status id: ``id, user_id, t, raw, copies``."""
    st = feed.statuses(_lines(spark, data_dir), keep=()).where(F.col("id").isNotNull())
    return _first_copy_per_id(st)


def deleted_status_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses a deletion notice withdrew, with the lag from posting to deletion:
    ``id, user_id, created_ms, deleted_ms, lag_ms``."""
    r = feed.records(_lines(spark, data_dir), keep=()).where(F.col("id").isNotNull() & F.col("t").isNotNull())
    return (r.groupBy("id")
            .agg(F.min(F.when(F.col("kind") == feed.STATUS, F.struct("t", "user_id"))).alias("first"),
                 F.min(F.when(F.col("kind") == feed.DELETE, F.col("t"))).alias("deleted_ms"))
            .where(F.col("first").isNotNull() & F.col("deleted_ms").isNotNull())
            .select("id", F.col("first.user_id").alias("user_id"), F.col("first.t").alias("created_ms"), "deleted_ms")
            .select("id", "user_id", "created_ms", "deleted_ms",
                    (F.col("deleted_ms") - F.col("created_ms")).alias("lag_ms")))


def posts_without_deletion(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per status id that no deletion notice withdraws: ``id, user_id, t, raw``."""
    r = feed.records(_lines(spark, data_dir), keep=()).where(F.col("id").isNotNull())
    return (r.groupBy("id")
            .agg(F.min(F.when(F.col("kind") == feed.STATUS, F.struct("raw", "user_id", "t"))).alias("best"),
                 F.max(F.col("kind") == feed.DELETE).alias("withdrawn"))
            .where(F.col("best").isNotNull() & ~F.col("withdrawn"))
            .select("id", F.col("best.user_id").alias("user_id"), F.col("best.t").alias("t"), F.col("best.raw").alias("raw")))


def post_user_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per posting user: ``user_id, first_ms, last_ms, span_ms, statuses`` (distinct ids)."""
    st = (feed.statuses(_lines(spark, data_dir), keep=())
          .where(F.col("user_id").isNotNull() & F.col("t").isNotNull()))
    return (st.groupBy("user_id")
            .agg(F.min("t").alias("first_ms"), F.max("t").alias("last_ms"),
                 F.count_distinct("id").alias("statuses"))
            .select("user_id", "first_ms", "last_ms", (F.col("last_ms") - F.col("first_ms")).alias("span_ms"),
                    "statuses"))


def approx_window_distinct_posters(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per one-minute window of status event time: estimated distinct posting users
    (HyperLogLog++, relative standard deviation ``rsd``) and the exact status count."""
    st = (feed.statuses(_lines(spark, data_dir), keep=())
          .where(F.col("user_id").isNotNull() & F.col("t").isNotNull()))
    return (st.withColumn("window_start", F.col("t") - F.pmod(F.col("t"), F.lit(60_000)))
            .groupBy("window_start")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users_est"),
                 F.count(F.lit(1)).alias("statuses")))


def feed_hot_accounts(spark: SparkSession, data_dir: str, min_share: float = 0.05) -> DataFrame:
    """Per UTC event hour, posting accounts whose status lines exceed ``min_share`` of that
    hour's status lines: ``hour, user_id, statuses, hour_statuses, share``.

    Lines per (hour, user) are combined map-side, so an automated account that writes a
    large part of the feed costs one partial count per task; the hour totals are a
    second small aggregate over those counts.
    """
    st = (feed.statuses(_lines(spark, data_dir), keep=())
          .where(F.col("user_id").isNotNull() & F.col("t").isNotNull()))
    per_user = (st.withColumn("hour", utc_hour_label(F.col("t"))).where(F.col("hour").isNotNull())
                .groupBy("hour", "user_id").agg(F.count(F.lit(1)).alias("statuses")))
    per_hour = per_user.groupBy("hour").agg(F.sum("statuses").cast("bigint").alias("hour_statuses"))
    return (per_user.join(per_hour, "hour")
            .withColumn("share", F.col("statuses") / F.col("hour_statuses"))
            .where(F.col("share") > min_share))


def feed_arrival_delay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per feed file, how long after their event its lines arrived: ``source, n, p50_ms, p90_ms, p99_ms``.

    Quantiles come from sketches merged map-side, with a rank error of about ``1 / accuracy``.
    """
    delay = F.col("received_ms") - digits_to_long(F.col("timestamp_ms"))
    receipts = read_table(spark, data_dir, "feed_receipts").select("source", delay.alias("delay")).where("delay is not null")
    return receipts.groupBy("source").agg(F.count("*").alias("n"), F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy).alias("q")) \
        .select("source", "n", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"), F.col("q")[2].alias("p99_ms"))


def feed_receipt_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file, the lines and the collector's receipts, and how many of each lack their counterpart:
    ``source, lines, receipts, lost, extra``.

    Lines and receipts of a file meet by the time as written, null included.  Both sides are
    counted per file and time before they meet, so repeated times cost nothing.
    """
    parsed = feed.parsed_lines(_lines(spark, data_dir))
    j = F.col("_j")
    stamp = F.when(F.col("line_class") == feed.STATUS, j["timestamp_ms"]).otherwise(j["delete"]["timestamp_ms"])
    lines = parsed.select("source", feed.json_text(stamp).alias("stamp"), F.lit(1).alias("line"), F.lit(0).alias("receipt"))
    receipts = read_table(spark, data_dir, "feed_receipts").select("source", F.col("timestamp_ms").alias("stamp"), F.lit(0), F.lit(1))
    both = lines.union(receipts).groupBy("source", "stamp").agg(F.sum("line").alias("lines"), F.sum("receipt").alias("receipts"))
    unmet = lambda a, b: F.sum(F.greatest(F.col(a) - F.col(b), F.lit(0)))
    return both.groupBy("source").agg(F.sum("lines").alias("lines"), F.sum("receipts").alias("receipts"),
                                      unmet("receipts", "lines").alias("lost"), unmet("lines", "receipts").alias("extra"))
