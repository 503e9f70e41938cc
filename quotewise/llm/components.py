"""Connected components of a graph given as links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.operators.joins import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them; every u is above its v."""
    least = links.groupBy("u").agg(F.min("v").alias("low"))
    joined = links.join(least, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return joined.union(least.select("u", F.col("low").alias("v"))).distinct()


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest node it is connected to, for every node but the roots.

    `links` has columns `u` and `v` of one ordered type; repeated links, both
    directions and links of a node to itself are allowed. The number of rounds
    grows with the logarithm of the longest path. Each round is written to the
    shared checkpoint folder.
    """
    clean = links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    current, rows = materialize(spark, clean, "links")
    before = None
    while rows:
        current, rows = materialize(spark, _small_star(_large_star(current)), "links")
        state = rows, current.agg(F.bit_xor(F.xxhash64("u", "v"))).first()[0]
        if state == before:
            break
        before = state
    return current.select(F.col("u").alias("node"), F.col("v").alias("root"))
