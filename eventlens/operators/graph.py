"""Connected components of an undirected graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import work_dir


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (long columns ``a`` and ``b``) with the smallest node it reaches.

    Returns ``node, root``, one row per node.  Alternating star steps point all nodes at
    their smallest neighbour until nothing changes, which takes a number of rounds that is
    logarithmic in the longest path.  Each round is written to the shared work folder, so a
    lost executor costs one round at most.  Edges with a null end are ignored; an edge from
    a node to itself only names the node.
    """
    spark = edges.sparkSession
    folder = work_dir(spark, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    stars = stored(edges.where("a is not null and b is not null")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "0")
    before, step = None, 0
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, step = state, step + 1
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .unionByName(stars.where("a = b")).distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lower, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*").distinct()
        stars = stored(small, str(step))
    return stars.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
