"""Metrics of only those market-days that appended quotes touch.

A market-day is one (market, local date), NULL matching NULL. Appended quotes
touch their own market-days; the market's next date, whose first quote may get
another predecessor; and every market-day of a date with an appended benchmark
quote, since the close that gaps are measured against may change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotewise.config import BENCHMARK_MARKET
from quotewise.operators.joins import checked_broadcast, materialize, null_safe_on
from quotewise.operators.metrics import gold_metrics

MARKET_DAY = ("tipo_dolar", "fecha")


def touched_market_days(
    spark: SparkSession, silver: DataFrame, appended: DataFrame, benchmark: str = BENCHMARK_MARKET
) -> DataFrame:
    """The market-days of `silver` that a metrics update reads, with `touched` for those it replaces.

    `silver` holds the appended rows too. The others are read for their quotes
    alone: the market's date before a touched one, and the benchmark's quotes of
    touched dates. Dates are looked up in tables of one row per calendar date.
    """
    new = appended.select(*MARKET_DAY, F.lit(True).alias("new"))
    days = silver.select(*MARKET_DAY, F.lit(False).alias("new")).unionByName(new).groupBy(*MARKET_DAY).agg(F.max("new").alias("new"))
    series = Window.partitionBy("tipo_dolar").orderBy(F.col("fecha").asc_nulls_last())
    is_benchmark = F.coalesce(F.col("tipo_dolar") == benchmark, F.lit(False))
    in_series = F.col("tipo_dolar").isNotNull()
    days = days.withColumn("follows_new", in_series & F.lag("new", 1, False).over(series))
    days, _ = materialize(spark, days, "market-days")

    def on_dates_of(rows: DataFrame, found: str) -> DataFrame:
        return rows.where(F.col("fecha").isNotNull()).select("fecha").distinct().withColumn(found, F.lit(True))

    new_closes = on_dates_of(days.where(is_benchmark & F.col("new")), "new_close")
    days = days.join(F.broadcast(new_closes), "fecha", "left").select(
        *MARKET_DAY, (F.col("new") | F.col("follows_new") | F.col("new_close").isNotNull()).alias("touched")
    )
    touched_dates = on_dates_of(days.where("touched"), "touched_date")
    read = days.withColumn("precedes", in_series & F.lead("touched", 1, False).over(series))
    read = read.join(F.broadcast(touched_dates), "fecha", "left")
    read = read.where(F.col("touched") | F.col("precedes") | (is_benchmark & F.col("touched_date").isNotNull()))
    read, rows = materialize(spark, read.select(*[F.col(c).alias(f"_d_{c}") for c in MARKET_DAY], "touched"), "touched-days")
    return checked_broadcast(read, rows)[0]


def metrics_of_days(silver: DataFrame, days: DataFrame, benchmark: str = BENCHMARK_MARKET) -> DataFrame:
    """Metrics, as over the whole of `silver`, of every row of the touched market-days."""
    rows = silver.join(days, null_safe_on(silver, days, MARKET_DAY, "_d_"), "left_semi")
    return inside_days(gold_metrics(rows, benchmark), days)


def inside_days(metrics: DataFrame, days: DataFrame) -> DataFrame:
    """Metrics of the touched market-days."""
    touched = days.where("touched")
    return metrics.join(touched, null_safe_on(metrics, touched, MARKET_DAY, "_d_"), "left_semi")


def touched_keys(days: DataFrame) -> DataFrame:
    """Market and date of the touched market-days."""
    return days.where("touched").select(*[F.col(f"_d_{c}").alias(c) for c in MARKET_DAY])
