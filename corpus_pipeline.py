"""Prepare a text corpus for training: from raw documents to token ids.

Each stage takes the documents that the one before left, stored as Parquet.  ``run`` applies
all stages to the table ``documents`` in a folder that also holds ``labels`` and ``benchmark``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import phrases, pieces, private, quality, similar
from eventlens.session import work_dir
from eventlens.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    trees = quality.fit_quality(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return quality.score_quality(docs, trees).where(F.col("score") >= quality.THRESHOLD).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: five-word shingles, similarity 0.8 or more."""
    return similar.one_of_each(docs, size=5, percent=80)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return phrases.without_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def hide_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of data in place of personal data and of words that disclose it."""
    return private.remove_private(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; returns ids with the document's id, language and source."""
    found = pieces.encode_pieces(docs, pieces.piece_model())
    return found.select("doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_of_each),
    ("benchmark leaks", drop_leaks),
    ("private data", hide_private),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each written and read again before the next."""
    folder = work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for k, (_, stage) in enumerate(STAGES):
        made = stage(spark, docs, sf_dir)
        made.write.parquet(f"{folder}/{k}")
        docs = spark.read.schema(made.schema).parquet(f"{folder}/{k}")
    return docs
