"""Caller-side cell source for the shared bulk-load path.

The caller makes its own cells from the pair lines (a letter from the value, then the
zero-padded time) and chooses its own split keys; the library's bulk-load path stages,
range-partitions, sorts, writes and publishes them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.keys import long_be_bytes, modulo_salt, split_keys
from eventlens.session import input_dir
from eventlens.sinks.bulk_load import bulk_load_source, read_archive
from eventlens.sources import pairs as pair_source
from eventlens.sources.tables import read_table


class ValueSaltedPairSource:
    """Pairs keyed by a letter from the value and the padded time, with four regions."""

    def __init__(self, lines: DataFrame, salts: int = 4):
        self.lines = lines
        self.salts = salts

    def cells(self) -> DataFrame:
        p = pair_source.pairs(self.lines)
        key = F.concat(F.char(F.lit(97) + modulo_salt(F.col("value"), self.salts)),
                       F.format_string("%013d", F.col("ts")))
        return p.select(key.alias("row_key"), F.lit("pairs").alias("family"), F.lit("by_value").alias("qualifier"),
                        F.col("ts").alias("version"), long_be_bytes(F.col("value")).alias("value"))

    def split_keys(self) -> list[str]:
        return split_keys("b", chr(ord("a") + self.salts - 1), 13)


def custom_bulk_load(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Load the caller's cells and split keys through the shared path; return the table."""
    table = table or input_dir(spark, "custom_bulk_load", data_dir)
    bulk_load_source(ValueSaltedPairSource(read_table(spark, data_dir, "pair_lines")), table)
    return read_archive(spark, table)
