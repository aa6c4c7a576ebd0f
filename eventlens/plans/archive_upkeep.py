"""Upkeep of the post archive: purge withdrawn statuses, look users up, compact, export in key order, keep a version history."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.plans.archive import POST_SALTS, POST_SPLITS, arrival_days, post_archive_load, post_cells
from eventlens.session import input_dir, work_dir
from eventlens.sinks.bulk_load import CELL_COLUMNS, STORED_CELLS, bulk_load, read_archive
from eventlens.sinks.parted import PartedTable
from eventlens.sinks.stored import record_version, version_history
from eventlens.sources import feed
from eventlens.sources.tables import read_table

SALT_LETTERS = [chr(97 + salt) for salt in range(POST_SALTS)]
MOST_FILES = 99_999


def without_withdrawn(cells: DataFrame) -> DataFrame:
    """``cells`` without the statuses whose id a deletion cell names.

    Statuses without an id stay.  They get a join key of their own, so that they don't meet
    in one task.
    """
    posts = feed.records(cells.withColumn("line", F.col("value").cast("string")), keep=(*CELL_COLUMNS, "region"))
    withdrawn = posts.where((F.col("kind") == feed.DELETE) & F.col("id").isNotNull()).select(F.col("id").alias("gone")).distinct()
    keyed = posts.withColumn("key", F.coalesce("id", F.xxhash64("row_key", "value")))
    is_named = (F.col("key") == F.col("gone")) & (F.col("kind") == feed.STATUS) & F.col("id").isNotNull()
    return keyed.join(withdrawn, is_named, "left_anti").select(*CELL_COLUMNS, "region")


def purge_withdrawn(spark: SparkSession, table: str) -> None:
    """Replace an archive table by one without its withdrawn statuses; a failure leaves the old one."""
    bulk_load(without_withdrawn(read_archive(spark, table)), POST_SPLITS, table)


def archive_deletion_purge(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Load the post archive, remove every status that a deletion notice withdraws, and return the rest."""
    table = table or work_dir(spark, "archive_purge")
    post_archive_load(spark, data_dir, table)
    purge_withdrawn(spark, table)
    return read_archive(spark, table)


def cells_of_users(cells: DataFrame, users: list[int]) -> DataFrame:
    """The archived cells of some users, found by key: ``user_id, row_key, version, value``.

    A key is a salt letter, the user's id and the cell's time.  For each letter a user's keys lie
    in one short range, so that Parquet's statistics skip all else.  Keys of longer ids in
    that range drop out as id and time must make up the whole key.
    """
    starts = [(user, f"{letter}{user}") for user in users for letter in SALT_LETTERS]
    in_range = reduce(or_, ((F.col("row_key") >= s) & (F.col("row_key") < s + ":") for _, s in starts), F.lit(False))  # ":" follows "9"
    user = F.expr("try_cast(substr(row_key, 2, length(row_key) - 1 - length(string(version))) as bigint)")
    return cells.where(in_range).select(user.alias("user_id"), "row_key", "version", "value") \
        .where(F.col("user_id").isin(users) & (F.substr("row_key", F.lit(2)) == F.concat(F.col("user_id").cast("string"), F.col("version").cast("string"))))


def archive_user_lookup(spark: SparkSession, data_dir: str, users: tuple[int, ...] = (1003244751886442496, 3141577026)) -> DataFrame:
    """Load the post archive and fetch all that it holds on the requested ``users``, repeated lines included."""
    return cells_of_users(post_archive_load(spark, data_dir), list(users))


def compact(table: PartedTable) -> None:
    """Store equal cells of an archive once, in fewer files, each sorted by key.

    Readers that opened the table with :meth:`PartedTable.reading` keep their files; if the
    compaction fails, the table stays as it was.
    """
    with table.reading() as cells:
        # equal cells have equal keys, so the tasks of this one shuffle can drop repeated ones on their own
        left = cells.repartitionByRange("region", "row_key").dropDuplicates()
        table.replace(table.stage(left, F.col("region"), ("row_key", "value"), arranged=True), table.parts())
    table.remove_unused()


def archive_compaction(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Append the feed to an archive one arrival day at a time, then compact the archive and return its cells.

    Days that an earlier run added are not added again.
    """
    table = PartedTable(spark, folder or input_dir(spark, "archive_compaction", data_dir), STORED_CELLS)
    for day in arrival_days(spark, data_dir):
        if day not in table.inputs():
            lines = read_table(spark, data_dir, "post_feed", where=F.col("source").startswith(f"feed/{day}/"))
            table.add(table.stage(post_cells(lines).cells, F.col("region")), [day])
    compact(table)
    return table.read()


def export_sorted(cells: DataFrame, folder: str) -> DataFrame:
    """Write cells in order of key and value as files whose name order is that order, and number them.

    Returns ``pos, row_key, version, value``.  A row's position is its place in its file plus
    the rows of all earlier files, so the rows are sorted and written once.
    """
    spark = cells.sparkSession
    many = int(spark.conf.get("spark.sql.shuffle.partitions")) > MOST_FILES  # longer file numbers would break the order of names
    # the number drawn for each row lets several tasks share rows that are equal in all columns
    cells.select("row_key", "version", "value").repartitionByRange(*([MOST_FILES] if many else []), "row_key", "value", F.rand(7)) \
        .sortWithinPartitions("row_key", "value").write.parquet(folder)
    rows = spark.read.schema("row_key string, version bigint, value binary").parquet(folder) \
        .select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("place"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file").agg(F.count("*").alias("rows")) \
        .select("file", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    # one small row for each file written
    return rows.join(F.broadcast(files), "file").select((F.col("before") + F.col("place") + 1).alias("pos"), "row_key", "version", "value")


def archive_sorted_export(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Export all post cells in global row-key order: ``pos`` from 1, ``row_key, version, value``."""
    cells = post_cells(read_table(spark, data_dir, "post_feed")).cells
    return export_sorted(cells, folder or work_dir(spark, "archive_export"))


def load_version(spark: SparkSession, data_dir: str, table: str, day: str) -> int:
    """Load the cells of one arrival day as the next version of ``table``; returns the version's number."""
    cells = post_cells(read_table(spark, data_dir, "post_feed", where=F.col("source").startswith(f"feed/{day}/")))
    return record_version(spark, table, bulk_load(cells.cells, POST_SPLITS, table, rejects=cells.rejects), day)


def archive_version_history(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Load the feed one arrival day at a time, each as a version of its own, and return the table's history."""
    table = table or work_dir(spark, "archive_versions")
    for day in arrival_days(spark, data_dir):
        load_version(spark, data_dir, table, day)
    return version_history(spark, table)
