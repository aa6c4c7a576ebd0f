"""Word counts and line/split accounting over a corpus of text files.

The corpus is stored as one row per file (path, whole body).  Bodies are split into
lines with text-reader semantics, so results equal those of reading the files with a
line-based reader, without writing them out first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import split_lines, split_on_space
from eventlens.session import work_dir
from eventlens.sinks.text import write_run_output
from eventlens.sources.corpus import corpus_lines
from eventlens.sources.tables import read_table

# Split size of the split-based reader, in bytes.
SPLIT_BYTES = 65_536


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_files")


def corpus_lines_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line of each file: ``path, line_no, value``."""
    return corpus_lines(_files(spark, data_dir))


def word_counts(files: DataFrame, body_col: str = "body") -> DataFrame:
    """``word, n`` over every line of every body, split on single spaces."""
    lines = files.select(F.explode(split_lines(F.col(body_col))).alias("line"))
    return (lines.select(F.explode(split_on_space(F.col("line"))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def corpus_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every token over all lines of all corpus files, saved to a new
    per-run folder; returns the saved counts: ``word, n``."""
    return spark.read.parquet(corpus_word_count_job(spark, data_dir))


def corpus_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every token over all lines of all corpus files: ``word, n``."""
    return word_counts(_files(spark, data_dir))


def corpus_word_count_job(spark: SparkSession, data_dir: str, output_prefix: str | None = None) -> str:
    """Count the corpus words and save them to a new folder named with the run time.

    The write fails rather than overwrite when that folder already exists.  Without a
    prefix the folder goes under the session's shared work folder.
    """
    prefix = output_prefix or (work_dir(spark, "corpus_word_count", "runs") + "/counts-")
    return write_run_output(corpus_word_counts(spark, data_dir), prefix)


def corpus_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every word, the files that hold it and how often: ``word, paths, counts``, by path.

    A word lies between spaces and line ends.  Occurrences are counted per file first, so only
    one row for each word and file is shuffled into the lists.
    """
    words = _files(spark, data_dir).select("path", F.explode(F.split("body", "[ \n\r]+")).alias("word")).where("word != ''")
    counts = words.groupBy("word", "path").agg(F.count("*").alias("n"))
    return counts.groupBy("word").agg(F.array_sort(F.collect_list(F.struct("path", "n"))).alias("files")) \
        .select("word", F.col("files.path").alias("paths"), F.col("files.n").alias("counts"))


def _occurrences(text: Column, part: str) -> Column:
    return ((F.octet_length(text) - F.octet_length(F.replace(text, F.lit(part), F.lit("")))) / len(part)).cast("bigint")


def split_record_counts(spark: SparkSession, data_dir: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Lines per fixed-size byte split of each file, as a split-based reader assigns them.

    The first line belongs to split 0, and any other line to the split that holds the last
    byte before it.  So a split's lines are the line ends in it, but for one that ends the
    file, and they are counted in place, without a shuffle.
    """
    body = F.col("body").cast("binary")
    last = F.floor((F.octet_length("body") - 1) / split_bytes)

    def lines(split: Column) -> Column:
        start = (split * split_bytes + 1).cast("int")
        own = F.substr(body, start, F.lit(split_bytes)).cast("string")
        with_next = F.substr(body, start, F.lit(split_bytes + 1)).cast("string")
        return (_occurrences(own, "\n") + _occurrences(own, "\r") - _occurrences(with_next, "\r\n")
                + F.when(split == 0, 1).otherwise(0)
                - F.when((split == last) & F.col("body").rlike(r"[\r\n]\z"), 1).otherwise(0))

    counts = F.transform(F.sequence(F.lit(0).cast("bigint"), last), lines)
    return (_files(spark, data_dir).where(F.octet_length("body") > 0)
            .select("path", F.posexplode(counts).alias("split_no", "records"))
            .select("path", "split_no", (F.col("split_no").cast("bigint") * split_bytes).alias("split_start"), "records"))
