"""Gap of every quote to the benchmark quote in force at its own moment.

An as-of join without one task per currency, as one currency may hold most of
the rows: benchmark and other quotes are range-partitioned together by currency
and event time, each range is scanned on its own, and a table with one row per
currency and range carries the last benchmark quote of earlier ranges forward.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewise.config import BENCHMARK_MARKET
from quotewise.operators.joins import checked_broadcast, materialize, null_safe_on
from quotewise.operators.metrics import benchmark_gap


def intraday_gap(silver: DataFrame, benchmark: str = BENCHMARK_MARKET, ranges: int | None = None) -> DataFrame:
    """Each dated quote of another market with the benchmark quote in force and the gap to it.

    In force is the benchmark's last quote in the same currency at or before the
    quote's event time, however old. Quotes without a market or an event time
    are left out; those without a currency have no benchmark.
    """
    spark = silver.sparkSession
    official = F.col("tipo_dolar") == benchmark
    quote = F.struct("fechaActualizacion", "fecha_carga", "compra", "venta")
    rows = silver.where(F.col("fechaActualizacion").isNotNull() & F.col("tipo_dolar").isNotNull()).select(
        "tipo_dolar",
        "moneda",
        "fechaActualizacion",
        "fecha_carga",
        "venta",
        F.when(official & F.col("moneda").isNotNull(), quote).alias("_official"),
    )
    by = ("moneda", "fechaActualizacion")
    ranged = rows.repartitionByRange(ranges, *by) if ranges else rows.repartitionByRange(*by)
    # Written, because a range's number is only fixed once its rows are.
    ranged, _ = materialize(spark, ranged.withColumn("_range", F.spark_partition_id()), "quote-ranges")

    earlier = Window.partitionBy("moneda").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.groupBy("moneda", "_range").agg(F.max("_official").alias("_last"))
    carried = carried.select(
        F.col("moneda").alias("_b_moneda"), F.col("_range").alias("_b__range"), F.max("_last").over(earlier).alias("_carried")
    )
    carried, n = materialize(spark, carried, "quote-boundaries")
    carried, _ = checked_broadcast(carried, n)

    # The default frame takes in every quote of the same instant.
    so_far = Window.partitionBy("moneda", "_range").orderBy("fechaActualizacion")
    scanned = ranged.withColumn("_here", F.max("_official").over(so_far)).where(~official)
    in_force = F.coalesce("_here", "_carried")
    return scanned.join(carried, null_safe_on(scanned, carried, ("moneda", "_range"), "_b_")).select(
        "tipo_dolar",
        "moneda",
        "fechaActualizacion",
        "fecha_carga",
        "venta",
        in_force["venta"].alias("venta_oficial"),
        in_force["fechaActualizacion"].alias("oficial_desde"),
        benchmark_gap(F.col("venta"), in_force["venta"]).alias("brecha"),
    )
