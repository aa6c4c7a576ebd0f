"""How posts and their authors relate: reply threads, influence through replies, and rising hashtags."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.text import split_on_space
from eventlens.operators.graph import components
from eventlens.operators.windows import WindowSpec, assign_windows
from eventlens.plans.words import SAMPLE_SPEC
from eventlens.session import work_dir
from eventlens.sinks.time_store import TimeStore
from eventlens.sources import feed
from eventlens.sources.tables import read_table

TRENDING = 10
# One-hour windows, a new one every ten minutes.
INFLUENCE_SPEC = WindowSpec(3_600_000, 600_000, 1556605800000)
DAMPING = 0.85
STEPS_AT_ONCE = 6  # so many steps of a ranking run in one plan, before its state is written
LINKS_AT_ONCE = 50_000  # about so many links are in one partition of a step
SETTLED = 2e-10  # a ranking ends once no window's total grows by more than this share


def _posts(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Statuses with an id, stored once: ``id``, the id ``answered``, ``user_id`` and ``t``."""
    answered = F.from_json("raw", "in_reply_to_status_id bigint")["in_reply_to_status_id"]
    posts = feed.statuses(read_table(spark, data_dir, "post_feed"), keep=()).where("id is not null") \
        .select("id", answered.alias("answered"), "user_id", "t")
    posts.write.parquet(folder)
    return spark.read.schema(posts.schema).parquet(folder)


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reply thread: ``thread_id`` (its smallest status id, posted or only replied to),
    distinct ``statuses`` and ``users``, and the first and last time of its statuses."""
    posts = _posts(spark, data_dir, work_dir(spark, "reply_threads"))
    threads = components(posts.where("id != answered").select(F.col("id").alias("a"), F.col("answered").alias("b")))
    return posts.join(threads, F.col("id") == F.col("node")).groupBy(F.col("root").alias("thread_id")).agg(
        F.count_distinct("id").alias("statuses"), F.count_distinct("user_id").alias("users"),
        F.min("t").alias("first_ms"), F.max("t").alias("last_ms"))


def rank_by_links(links: DataFrame, folder: str, storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
                  max_partitions: int | None = None) -> DataFrame:
    """PageRank of the users of each window's ``links`` (``window_id``, ``a`` links to ``b``): ``window_id, user_id, rank``.

    Repeated links count once.  Users without links from them share their rank among all users of
    the window.  That only scales all ranks alike, so each user's weight is worked out without it, as
    1 plus what comes in through links, and divided by the window's total at the end.

    Users whom nobody links to weigh 1, and users who link to nobody pass nothing on.  So only links
    between users who do both are gone through step by step; one pass over all links then gives every
    weight.  What comes in only grows from step to step, and is exact once steps outnumber the
    longest chain of links; with circles of links it closes in on its limit.

    The links stay at ``storage_level`` for all steps, in at most ``max_partitions`` partitions.  Links of the steps
    lie where the sums of their ``a`` arrive, so a step shuffles one number for each and never the links
    themselves.  The sums are written to ``folder`` from time to time, so that a lost executor costs few steps.
    """
    spark = links.sparkSession
    links = links.select("window_id", "a", "b").distinct()
    ends = links.select("window_id", F.inline(F.array(
        F.struct(F.col("a").alias("user_id"), F.lit(1).alias("sent"), F.lit(0).alias("drawn")),
        F.struct(F.col("b").alias("user_id"), F.lit(0).alias("sent"), F.lit(1).alias("drawn")))))
    users = ends.groupBy("window_id", "user_id").agg(F.sum("sent").alias("sent"), F.max("drawn").alias("drawn")).where("sent > 0")
    shares = links.join(users.withColumnRenamed("user_id", "a"), ["window_id", "a"]) \
        .select("window_id", "a", "b", (DAMPING / F.col("sent")).alias("share"), "drawn")
    if max_partitions:
        shares = shares.coalesce(max_partitions)
    shares = shares.persist(storage_level)
    # what a user weighs before anything comes in from users who are linked to themselves
    own = shares.where("drawn = 0").groupBy("window_id", F.col("b").alias("a")).agg((1 + F.sum("share")).alias("own"))
    inner = shares.where("drawn = 1").join(users.select("window_id", F.col("user_id").alias("b")), ["window_id", "b"], "left_semi") \
        .join(own, ["window_id", "a"], "left").select("window_id", "a", "b", "share", F.coalesce("own", F.lit(1.0)).alias("own"))
    parts = 4 + shares.where("drawn = 1").count() // LINKS_AT_ONCE
    parts = min(parts, max_partitions or parts)
    inner = inner.repartition(parts, "window_id", "a").persist(storage_level)

    state = "window_id bigint, user_id bigint, got double"
    got, before, step = spark.createDataFrame([], state), {}, 0
    while True:
        got = got.repartition(parts, "window_id", "user_id")
        for _ in range(STEPS_AT_ONCE):
            got = inner.join(got.withColumnRenamed("user_id", "a").hint("shuffle_hash"), ["window_id", "a"], "left") \
                .select("window_id", F.col("b").alias("user_id"), (F.col("share") * (F.col("own") + F.coalesce("got", F.lit(0.0)))).alias("got")) \
                .repartition(parts, "window_id", "user_id").groupBy("window_id", "user_id").agg(F.sum("got").alias("got"))
        step += 1
        got.write.parquet(f"{folder}/{step}")
        got = spark.read.schema(state).parquet(f"{folder}/{step}")
        now = {r.window_id: r.total for r in got.groupBy("window_id").agg(F.sum("got").alias("total")).collect()}
        if all(total - before.get(k, 0.0) <= SETTLED * total for k, total in now.items()):
            break
        before = now
    sources = shares.join(own, ["window_id", "a"], "left").join(got.withColumnRenamed("user_id", "a"), ["window_id", "a"], "left")
    weights = sources.groupBy("window_id", F.col("b").alias("user_id")) \
        .agg((1 + F.sum(F.col("share") * (F.coalesce("own", F.lit(1.0)) + F.coalesce("got", F.lit(0.0))))).alias("weight")) \
        .unionByName(shares.where("drawn = 0").select("window_id", F.col("a").alias("user_id"), F.lit(1.0).alias("weight")).distinct())
    weights.write.parquet(f"{folder}/weights")
    shares.unpersist()
    inner.unpersist()
    weights = spark.read.schema("window_id bigint, user_id bigint, weight double").parquet(f"{folder}/weights")
    return weights.join(weights.groupBy("window_id").agg(F.sum("weight").alias("total")), "window_id") \
        .select("window_id", "user_id", (F.col("weight") / F.col("total")).alias("rank"))


def window_reply_influence(spark: SparkSession, data_dir: str, storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
                           keep: int = 144, max_partitions: int | None = None) -> DataFrame:
    """How much users are listened to, in each one-hour window: ``window_start, user_id, rank``.

    A reply in the window links its author to the author of the status it answers, whenever that one
    was written; answers to oneself don't count.  Users are ranked by the links they draw, weighted by the
    ranks of those who reply (see :func:`rank_by_links`).  Only users with a link have a row.

    ``keep`` neighbouring windows are held at ``storage_level`` and ranked together, in at most
    ``max_partitions`` partitions.  None of the three changes the result.
    """
    if keep < 1:
        raise ValueError("keep must be at least 1")
    folder = work_dir(spark, "reply_influence")
    posts = _posts(spark, data_dir, f"{folder}/posts").where("user_id is not null and t is not null")
    authors = posts.select(F.col("id").alias("answered"), F.col("user_id").alias("b")).distinct()
    replies = posts.where("answered is not null").select("t", F.col("user_id").alias("a"), "answered") \
        .join(authors, "answered").where("a != b").select("t", "a", "b")
    store = TimeStore.of(replies, f"{folder}/replies", "t", INFLUENCE_SPEC)
    windows = store.windows()
    for at in range(0, len(windows), keep):
        first, last = windows[at], windows[at:at + keep][-1]
        rows = store.load(INFLUENCE_SPEC.start(first), INFLUENCE_SPEC.start(last) + INFLUENCE_SPEC.size)
        links = assign_windows(rows, "t", INFLUENCE_SPEC).where(F.col("window_id").between(first, last))
        rank_by_links(links, f"{folder}/steps-{at}", storage_level, max_partitions) \
            .select(INFLUENCE_SPEC.window_start(F.col("window_id")).alias("window_start"), "user_id", "rank") \
            .write.mode("append").parquet(f"{folder}/ranks")
    ranks = "window_start bigint, user_id bigint, rank double"
    return spark.read.schema(ranks).parquet(f"{folder}/ranks") if windows else spark.createDataFrame([], ranks)


def trending_hashtags(spark: SparkSession, data_dir: str, top: int = TRENDING) -> DataFrame:
    """Per window, the hashtags whose number of users rises most over the window before:
    ``window_start, pos, hashtag, users, rise``.

    Each count is handed to its own window and, negated, to the next one, so a hashtag's
    rise is a sum and needs no pass over all its windows in one task.
    """
    posts = feed.statuses(read_table(spark, data_dir, "post_feed"), keep=()).where("user_id is not null and t is not null")
    tags = assign_windows(posts.select("t", "user_id", "text"), "t", SAMPLE_SPEC) \
        .select("window_id", "user_id", F.explode(split_on_space(F.col("text"))).alias("hashtag")) \
        .where(F.col("hashtag").startswith("#") & (F.char_length("hashtag") > 1)).distinct()
    used = tags.groupBy("window_id", "hashtag").agg(F.count("*").alias("n"))
    window, n = F.col("window_id"), F.col("n")
    rises = used.select("hashtag", F.inline(F.array(
        F.struct(window.alias("window_id"), n.alias("users"), n.alias("rise")),
        F.struct((window + 1).alias("window_id"), F.lit(0).cast("bigint").alias("users"), (-n).alias("rise"))))) \
        .groupBy("window_id", "hashtag").agg(F.sum("users").alias("users"), F.sum("rise").alias("rise")).where("window_id > 0 and rise > 0")
    order = Window.partitionBy("window_id").orderBy(F.desc("rise"), "hashtag")
    return rises.withColumn("pos", F.row_number().over(order)).where(F.col("pos") <= top) \
        .select(SAMPLE_SPEC.window_start(window).alias("window_start"), "pos", "hashtag", "users", "rise")
