"""From the raw corpus to packed training sequences, in five stages.

Each stage reads what the stage before it kept, as a table in the shared
checkpoint folder, so a lost executor repeats tasks of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.llm import line_dedup, mixing, packing, quality, simhash
from quotewise.operators.joins import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that fail the base rules or their language's perplexity band."""
    return quality.passing_documents(spark, docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that many documents share out of every text, and bring `n_chars` up to date."""
    left = line_dedup.drop_shared_lines(spark, docs)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return simhash.without_near_duplicates(spark, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, cut or leave out documents so that sources have their target weights."""
    mixed = mixing.mixed_documents(spark, docs)
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every token of the mix in sequences that each hold the mixture of sources."""
    return packing.piece_digests(spark, docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of the corpus in `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs, _ = materialize(spark, stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
