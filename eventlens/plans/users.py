"""What search users do over time: the sites they prefer, their query history, whether they come back, and who is alike."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.text import split_terms, strip_brackets
from eventlens.session import configure, work_dir
from eventlens.sinks.parted import PartedTable
from eventlens.sources import search_log
from eventlens.sources.tables import read_table

HISTORY = "user_id string, queries array<string>, first_ms array<bigint>"
USER_BUCKETS = 64
SEGMENTS = 20
TERM_SLOTS = 1 << 16  # terms are hashed to so many places of a user's vector


def _clicks(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    configure(spark)
    where = F.col("source") == source if source else None
    return search_log.clicks(read_table(spark, data_dir, "search_log", where=where), require_numbers=False)


def query_preferred_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query, the site that most of its users clicked: ``query, users, site, site_users``.

    Ties go to the smallest site name.  Clicks are reduced to distinct (query, site, user)
    first, so that a popular query is counted by many tasks.
    """
    query = F.trim(F.regexp_replace("query", r"^\[|\]\z", ""))
    seen = _clicks(spark, data_dir).select(query.alias("query"), F.substring_index("url", "/", 1).alias("site"), "user_id").distinct()
    users = seen.groupBy("query").agg(F.count_distinct("user_id").alias("users"))
    best = seen.groupBy("query", "site").agg(F.count("*").alias("n")) \
        .groupBy("query").agg(F.min(F.struct((-F.col("n")).alias("less"), "site")).alias("best"))
    return users.join(best, "query").select("query", "users", "best.site", (-F.col("best.less")).alias("site_users"))


def query_refinements(spark: SparkSession, data_dir: str, most: int = 10, gap_ms: int = 30 * 60_000) -> DataFrame:
    """For every query, the queries that most users typed next within half an hour: ``query, pos, next_query, users``.

    A user's clicks are ordered within slots as long as the gap, each slot starting with the last
    click of the one before, so that the clicks of a very busy user are ordered by many tasks.
    """
    query = F.trim(F.regexp_replace("query", r"^\[|\]\z", "")).alias("query")
    clicks = _clicks(spark, data_dir).where("click_ms is not null").select("user_id", "click_ms", query).distinct() \
        .withColumn("slot", F.floor(F.col("click_ms") / gap_ms))
    last = clicks.groupBy("user_id", "slot").agg(F.max(F.struct("click_ms", "query")).alias("last"))
    carried = last.select("user_id", "last.click_ms", "last.query", (F.col("slot") + 1).alias("slot"))
    order = Window.partitionBy("user_id", "slot").orderBy("click_ms", "query")
    steps = clicks.unionByName(carried).select("user_id", "click_ms", "query", F.lead(F.struct("click_ms", "query")).over(order).alias("next")) \
        .where((F.col("next.query") != F.col("query")) & (F.col("next.click_ms") - F.col("click_ms") <= gap_ms))
    counts = steps.select("query", F.col("next.query").alias("next_query"), "user_id").distinct() \
        .groupBy("query", "next_query").agg(F.count("*").alias("users"))
    pos = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("users"), "next_query"))
    return counts.withColumn("pos", pos).where(F.col("pos") <= most).select("query", "pos", "next_query", "users")


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users grouped by their first day, and how many of them are active on each later day:
    ``cohort_day, day, cohort_users, active_users``.

    A user's days travel as one array, whose length is at most the number of log files.
    """
    active = _clicks(spark, data_dir).where("day is not null").groupBy("user_id").agg(F.collect_set("day").alias("days")) \
        .select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day")) \
        .groupBy("cohort_day", "day").agg(F.count("*").alias("n"))
    all_days = active.agg(F.collect_set("day")).scalar()
    cohorts = active.groupBy("cohort_day").agg(F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("n")) \
        .withColumn("all_days", all_days)
    return cohorts.select("cohort_day", "n", F.explode(F.filter("all_days", lambda day: day >= F.col("cohort_day"))).alias("day")) \
        .select("cohort_day", "day", F.col("n")[F.col("cohort_day")].alias("cohort_users"),
                F.coalesce(F.col("n")[F.col("day")], F.lit(0)).alias("active_users"))


def merge_queries(history: DataFrame, first: DataFrame) -> DataFrame:
    """``history`` with first clicks (``user_id, query, first_ms``) merged in: each query once, at the user's first click for it.

    Stored histories are shuffled once, as arrays; what follows finds each user's queries together.
    """
    known = history.select("user_id", F.arrays_zip("queries", "first_ms").alias("q"))
    return known.union(first.select("user_id", F.array(F.struct("query", "first_ms")))).repartition("user_id") \
        .select("user_id", F.inline("q")).toDF("user_id", "query", "first_ms") \
        .groupBy("user_id", "query").agg(F.min("first_ms").alias("first_ms")) \
        .groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("first_ms", "query"))).alias("q")) \
        .select("user_id", F.col("q.query").alias("queries"), F.col("q.first_ms").alias("first_ms"))


def add_to_history(table: PartedTable, clicks: DataFrame, buckets: int = USER_BUCKETS) -> list[int]:
    """Merge clicks into the stored history; returns the buckets of users that were replaced.

    Users are dealt into ``buckets`` (a number that must not change for a table).  Only those
    with a click in ``clicks`` are read and written again.
    """
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(buckets))
    first = clicks.where("click_ms is not null").groupBy("user_id", "query").agg(F.min("click_ms").alias("first_ms"))
    new = table.stage(first, bucket)
    merged = merge_queries(table.read(new.parts), table.staged(new, "user_id string, query string, first_ms bigint"))
    table.replace(table.stage(merged, bucket), new.parts)
    table.remove_unused()
    return new.parts


def user_query_history(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Merge the daily log files one by one into a stored history of each user's queries, and return it.

    Neither the order of the files nor merging one again changes the result.
    """
    table = PartedTable(spark, folder or work_dir(spark, "user_query_history"), HISTORY)
    files = read_table(spark, data_dir, "search_log", spread_scan=False).select("source").distinct().collect()
    for name in sorted(row.source for row in files):
        add_to_history(table, _clicks(spark, data_dir, name))
    return table.read()


def search_user_segments(spark: SparkSession, data_dir: str, segments: int = SEGMENTS) -> DataFrame:
    """Users in groups of similar interests: ``user_id, segment``, from 0 to ``segments`` - 1.

    A user's vector counts the terms they searched for, scaled to length 1, and k-means groups the
    vectors.  Terms are hashed to a fixed number of places, so that neither a vector nor a group's centre
    grows with the vocabulary; a few rare terms share a place.  Counts are added up per user and
    place first, by many tasks.  Users without a term have no row.
    """
    terms = _clicks(spark, data_dir).select("user_id", F.explode(split_terms(strip_brackets(F.col("query")))).alias("term"))
    places = terms.groupBy("user_id", F.pmod(F.xxhash64("term"), F.lit(TERM_SLOTS)).cast("int").alias("place")) \
        .agg(F.count("*").cast("double").alias("n"))
    counted = places.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("place", "n"))).alias("terms"))
    length = F.sqrt(F.aggregate("terms", F.lit(0.0), lambda total, x: total + x["n"] * x["n"]))
    vector = F.udf(lambda at, values: Vectors.sparse(TERM_SLOTS, at, values), VectorUDT())
    scaled = counted.withColumn("length", length) \
        .select("user_id", vector("terms.place", F.transform("terms", lambda x: x["n"] / F.col("length"))).alias("features"))
    folder = work_dir(spark, "search_user_segments")
    scaled.write.parquet(folder)
    scaled = spark.read.schema(scaled.schema).parquet(folder)
    if scaled.isEmpty():
        return spark.createDataFrame([], "user_id string, segment int")
    model = KMeans(k=segments, maxIter=100, tol=1e-9, seed=1, predictionCol="segment").fit(scaled)
    return model.transform(scaled).select("user_id", "segment")
