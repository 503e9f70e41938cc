"""Reports over the cleaned layer: daily closes, market board, gaps, repeated keys.

Each report picks one row per group (a market's close of a day, a market's
latest quote) with `max_by` over the series order, a partial aggregate, so a
market holding most of the rows still spreads over every map task. Metrics
are the gold layer's per-row formulas applied to the chosen row; none of them
depends on the previous quote, so no series scan is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewise.config import BENCHMARK_MARKET, QUOTE_KEY
from quotewise.functions import last_by_key
from quotewise.operators.metrics import DAY_ORDER, benchmark_gap, daily_benchmark_close, mid_price, spread

SERIES_ORDER_AFTER_MARKET = ("fecha", "hora", "moneda", "compra", "venta", "fuente")


def daily_market_close(silver: DataFrame) -> DataFrame:
    """Per (market, local date), both non-NULL: the day's last quote (moneda, compra, venta)."""
    rows = silver.where(F.col("tipo_dolar").isNotNull() & F.col("fecha").isNotNull())
    last = F.max_by(F.struct("moneda", "compra", "venta"), last_by_key(DAY_ORDER)).alias("_close")
    return rows.groupBy("tipo_dolar", "fecha").agg(last).select(
        "tipo_dolar", "fecha", "_close.moneda", "_close.compra", "_close.venta"
    )


def price_history(silver: DataFrame) -> DataFrame:
    """Closing buy, sell and mid price of each market on each local date."""
    closes = daily_market_close(silver)
    return closes.select(
        "tipo_dolar",
        "fecha",
        "moneda",
        "compra",
        "venta",
        mid_price(F.col("compra"), F.col("venta")).alias("precio_promedio"),
    )


def market_comparison(silver: DataFrame) -> DataFrame:
    """Each market's latest dated quote, ranked by sell price (ties share a rank).

    The ranking window runs over one row per market, a table the size of the
    market list, so its single partition is small.
    """
    rows = silver.where(F.col("tipo_dolar").isNotNull() & F.col("fecha").isNotNull())
    last = F.max_by(
        F.struct("moneda", "compra", "venta", "fecha", "hora"), last_by_key(SERIES_ORDER_AFTER_MARKET)
    ).alias("_last")
    latest = rows.groupBy("tipo_dolar").agg(last).select(
        "tipo_dolar", "_last.moneda", "_last.compra", "_last.venta", "_last.fecha", "_last.hora"
    )
    by_sell = Window.orderBy(F.col("venta").desc_nulls_last())
    return latest.select(
        "tipo_dolar",
        "moneda",
        "compra",
        "venta",
        spread(F.col("venta"), F.col("compra")).alias("spread"),
        "fecha",
        "hora",
        F.rank().over(by_sell).cast("int").alias("sell_rank"),
    )


def gap_history(silver: DataFrame, benchmark: str = BENCHMARK_MARKET) -> DataFrame:
    """Daily closing gap of each non-benchmark market to that day's benchmark close.

    The closes table has one row per date, a size bounded by the calendar, so
    it is broadcast.
    """
    closes = daily_market_close(silver.where(F.col("tipo_dolar") != F.lit(benchmark)))
    bench = daily_benchmark_close(silver, benchmark).withColumnRenamed("fecha", "_bench_fecha")
    joined = closes.join(F.broadcast(bench), closes["fecha"] == bench["_bench_fecha"], "left")
    return joined.select(
        "tipo_dolar", "fecha", benchmark_gap(F.col("venta"), F.col("venta_oficial")).alias("brecha_oficial")
    )


def duplicate_keys(silver: DataFrame) -> DataFrame:
    """Quote keys (NULL matching NULL) that the cleaned layer holds more than once."""
    grouped = silver.groupBy(*QUOTE_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("fecha_carga").alias("first_load"),
        F.max("fecha_carga").alias("last_load"),
        F.count_distinct(F.struct("compra", "venta")).alias("distinct_prices"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        *QUOTE_KEY,
        F.col("copies").cast("bigint"),
        "first_load",
        "last_load",
        F.col("distinct_prices").cast("bigint"),
    )


def revised_closes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Published daily closes whose sell price or benchmark gap differs between two metrics tables.

    One row per market and date of the old table; dates new to a market are no revisions.
    """

    def closes(metrics: DataFrame, name: str) -> DataFrame:
        rows = metrics.where(F.col("tipo_dolar").isNotNull() & F.col("fecha").isNotNull())
        last = F.max_by(F.struct("venta", "brecha_oficial"), last_by_key(DAY_ORDER))
        return rows.groupBy("tipo_dolar", "fecha").agg(last.alias(name))

    both = closes(old, "old").join(closes(new, "new"), ["tipo_dolar", "fecha"])
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "tipo_dolar",
        "fecha",
        F.col("old.venta").alias("venta_old"),
        F.col("new.venta").alias("venta_new"),
        F.col("old.brecha_oficial").alias("brecha_old"),
        F.col("new.brecha_oficial").alias("brecha_new"),
    )
