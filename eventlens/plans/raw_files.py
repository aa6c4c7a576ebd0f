"""Import of raw files (JSON feed, GBK click log, plain text) into a stored table of lines.

Each kind of file has a folder.  Its files are read as a stream whose checkpoint lies beside
the table, so a later run imports only new files, and one that stopped half-way neither
loses nor repeats a line.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.sinks.fs import exists

KINDS = ("feed", "clicks", "text")
LINES = "kind string, path string, value binary"
FILES_PER_BATCH = 10_000
# Spark lists each file in a task of its own and reads a few small ones in the next; what tasks report then outgrows the files
SMALL_FILES = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "64", "spark.sql.files.openCostInBytes": "256k"}


@contextmanager
def settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """The session with ``conf``, and as it was afterwards."""
    before = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def path_below(folder: str) -> Column:
    """Path of the file being read, relative to ``folder``."""
    name = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.substr(name, F.instr(name, F.lit(folder)) + len(folder))


def import_new_files(spark: SparkSession, folder: str, table: str, kinds: tuple[str, ...] = KINDS) -> DataFrame:
    """Add the lines of all new files in ``<folder>/<kind>`` to ``table``; returns the whole table.

    A line ends at ``\\n``, ``\\r\\n`` or a lone ``\\r``; its bytes are kept as they are.  Files
    are known by name, so a file must not change once it is imported.
    """
    for kind in kinds:
        root = f"{folder.rstrip('/')}/{kind}/"
        lines = spark.readStream.option("maxFilesPerTrigger", FILES_PER_BATCH).option("maxFileAge", "36500d") \
            .text(root, recursiveFileLookup=True)
        rows = lines.select(F.lit(kind).alias("kind"), path_below(root).alias("path"), F.col("value").cast("binary").alias("value"))
        with settings(spark, SMALL_FILES):
            rows.writeStream.format("parquet").option("checkpointLocation", f"{table}/checkpoints/{kind}") \
                .trigger(availableNow=True).start(f"{table}/{kind}").awaitTermination()
    return read_lines(spark, table, kinds)


def read_lines(spark: SparkSession, table: str, kinds: tuple[str, ...] = KINDS) -> DataFrame:
    """``kind, path, value`` of all imported lines of the given kinds."""
    found = spark.createDataFrame([], LINES)
    for kind in kinds:
        if exists(spark, f"{table}/{kind}"):
            found = found.unionByName(spark.read.schema(LINES).parquet(f"{table}/{kind}"))
    return found


def feed_lines(spark: SparkSession, table: str) -> DataFrame:
    """Imported feed lines in the form that the feed jobs parse: ``source, line``."""
    return read_lines(spark, table, ("feed",)).select(F.col("path").alias("source"), F.col("value").cast("string").alias("line"))


def click_lines(spark: SparkSession, table: str) -> DataFrame:
    """Imported click-log lines in the form that the click-log jobs decode: ``source, line``."""
    return read_lines(spark, table, ("clicks",)).select(F.col("path").alias("source"), F.col("value").alias("line"))
