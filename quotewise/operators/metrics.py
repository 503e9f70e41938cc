"""Per-quote metrics of the gold layer and the daily benchmark close.

Ratios are fractions (0.02 is two percent), rounded like every metric to two
decimals with ties to even; a zero or missing divisor gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewise.config import BENCHMARK_MARKET, GOLD_SCHEMA, TREND_DOWN, TREND_FLAT, TREND_UP
from quotewise.functions import last_by_key, round_cents, safe_ratio
from quotewise.operators.series import series_scan

# Order of rows within one day of a market (the series order after the date).
DAY_ORDER = ("hora", "moneda", "compra", "venta", "fuente")

# Cleaned-layer columns the metrics are computed from.
SERIES_COLUMNS = ("moneda", "tipo_dolar", "compra", "venta", "fuente", "fecha", "hora")


def spread(venta: Column, compra: Column) -> Column:
    return round_cents(venta - compra)


def spread_ratio(venta: Column, compra: Column) -> Column:
    """Spread over the sell price."""
    return round_cents(safe_ratio(venta - compra, venta))


def change(current: Column, previous: Column) -> Column:
    return round_cents(current - previous)


def change_ratio(current: Column, previous: Column) -> Column:
    return round_cents(safe_ratio(current - previous, previous))


def mid_price(compra: Column, venta: Column) -> Column:
    return round_cents((compra + venta) / F.lit(2.0))


def trend(sell_change: Column) -> Column:
    """Up, down or unchanged by the sign of the rounded sell change; NULL counts as unchanged."""
    return F.when(sell_change > 0, F.lit(TREND_UP)).when(sell_change < 0, F.lit(TREND_DOWN)).otherwise(F.lit(TREND_FLAT))


def benchmark_gap(venta: Column, benchmark: Column) -> Column:
    """Relative gap of a sell price to the benchmark sell price."""
    return round_cents(safe_ratio(venta - benchmark, benchmark))


def daily_benchmark_close(silver: DataFrame, benchmark: str = BENCHMARK_MARKET) -> DataFrame:
    """Per local date: sell price of the benchmark market's last quote that day.

    The currency is ignored. A partial aggregate, so a busy benchmark costs one
    row per map task and date at the shuffle. One row per date.
    """
    official = benchmark_rows(silver, benchmark).where(F.col("fecha").isNotNull())
    return official.groupBy("fecha").agg(F.max_by("venta", last_by_key(DAY_ORDER)).alias("venta_oficial"))


def benchmark_rows(silver: DataFrame, benchmark: str = BENCHMARK_MARKET) -> DataFrame:
    """Rows of the benchmark market."""
    return silver.where(F.col("tipo_dolar") == F.lit(benchmark))


def with_benchmark_close(quotes: DataFrame, benchmark: str = BENCHMARK_MARKET) -> DataFrame:
    """Each quote with `venta_oficial`, the benchmark close of its date (NULL if none).

    The closes are one row per calendar date, so their size is bounded by the
    span of dates, not by the number of quotes, and they are broadcast.
    """
    closes = daily_benchmark_close(quotes, benchmark).withColumnRenamed("fecha", "_close_fecha")
    joined = quotes.join(F.broadcast(closes), quotes["fecha"] == closes["_close_fecha"], "left")
    return joined.drop("_close_fecha")


def gold_metrics(
    silver: DataFrame,
    benchmark: str = BENCHMARK_MARKET,
    ranges: int | None = None,
) -> DataFrame:
    """One metrics row per cleaned row, repeats included.

    Previous prices come from the series scan in `ranges` ranges; the day's benchmark
    close is joined by broadcast. That table is one row per calendar date, so
    its size is bounded by the span of dates, not by the number of quotes.
    """
    base = silver.select(*SERIES_COLUMNS)
    scanned = series_scan(base, "tipo_dolar", previous=True, ranges=ranges)
    closes = daily_benchmark_close(base, benchmark).withColumnRenamed("fecha", "_close_fecha")
    joined = scanned.join(F.broadcast(closes), scanned["fecha"] == closes["_close_fecha"], "left")

    in_series = F.col("tipo_dolar").isNotNull()
    venta, compra = F.col("venta"), F.col("compra")
    venta_prev = F.when(in_series, F.col("_prev_venta"))
    compra_prev = F.when(in_series, F.col("_prev_compra"))
    sell_change = change(venta, venta_prev)
    out = joined.select(
        "moneda",
        "tipo_dolar",
        "compra",
        "venta",
        "fuente",
        "fecha",
        "hora",
        spread(venta, compra).alias("spread"),
        spread_ratio(venta, compra).alias("spread_porcentual"),
        venta_prev.alias("venta_anterior"),
        sell_change.alias("variacion_absoluta"),
        change_ratio(venta, venta_prev).alias("variacion_porcentual"),
        compra_prev.alias("compra_anterior"),
        change(compra, compra_prev).alias("variacion_absoluta_compra"),
        change_ratio(compra, compra_prev).alias("variacion_porcentual_compra"),
        mid_price(compra, venta).alias("precio_promedio"),
        trend(sell_change).alias("tendencia"),
        benchmark_gap(venta, F.col("venta_oficial")).alias("brecha_oficial"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in GOLD_SCHEMA.fields])
