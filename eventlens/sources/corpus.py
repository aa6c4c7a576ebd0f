"""Plain-text corpus files stored as (path, body) rows, and files on disk.

:func:`corpus_lines` yields the lines a text-file reader would: a line ends at
``\\n``, ``\\r\\n`` or a lone ``\\r``; the terminator is dropped, a final terminator
starts no further line and an empty file has no lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import split_lines


def corpus_lines(files: DataFrame, path_col: str = "path", body_col: str = "body") -> DataFrame:
    """One row per line: ``path``, ``line_no`` (from 1) and ``value``."""
    return files.select(
        F.col(path_col).alias("path"),
        F.posexplode(split_lines(F.col(body_col))).alias("pos", "value"),
    ).select("path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "value")


def read_text_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of text files on storage, with the file name: ``path``, ``value``."""
    return (spark.read.text(paths)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value")))
