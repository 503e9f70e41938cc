"""Quote-to-quote scans over market series without one task per market.

A market's series is all its rows in order `fecha, hora, moneda, compra,
venta, fuente` (ascending, NULLs last). A plain `Window.partitionBy(market)`
sorts a whole market's history in one task, and one market may hold a third
of all rows. Instead the rows are range-partitioned once by market and series
order and written with the number of their range, so a busy market spans many
ranges and a range holds many quiet markets. Each range is then scanned on its
own, and what a range has to know of earlier ones comes from a table with one
row per market and range: the last row before it and the number of rows
before it. That table grows with markets and ranges, not with quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewise.config import SERIES_ORDER
from quotewise.functions import asc_nulls_last, last_by_key
from quotewise.operators.joins import checked_broadcast, materialize, null_safe_on


def range_boundaries(ranged: DataFrame, market: str) -> DataFrame:
    """Per market and range: the market's last prices and its number of rows in earlier ranges."""
    parts = ranged.groupBy(market, "_range").agg(
        F.max_by(F.struct("compra", "venta"), last_by_key(SERIES_ORDER)).alias("_last"),
        F.count(F.lit(1)).alias("_rows"),
    )
    earlier = Window.partitionBy(market).orderBy("_range")
    return parts.select(
        F.col(market).alias(f"_b_{market}"),
        F.col("_range").alias("_b__range"),
        F.lag("_last").over(earlier).alias("_last_before"),
        (F.sum("_rows").over(earlier) - F.col("_rows")).alias("_rows_before"),
    )


def series_scan(
    df: DataFrame,
    market: str = "tipo_dolar",
    previous: bool = True,
    position: bool = False,
    ranges: int | None = None,
) -> DataFrame:
    """Add `_prev_compra`/`_prev_venta` (previous row of the series) and/or
    `_pos` (1-based position in the series) to every row of `df`.

    Rows that tie on the whole series order are interchangeable: they get
    consecutive positions, and as previous rows they carry equal prices.
    `ranges` defaults to the session's number of shuffle partitions.
    """
    spark = df.sparkSession
    order = asc_nulls_last(SERIES_ORDER)
    by = [F.col(market).asc_nulls_last(), *order]
    ranged = df.repartitionByRange(ranges, *by) if ranges else df.repartitionByRange(*by)
    # Written, because a range's number is only fixed once its rows are.
    ranged, _ = materialize(spark, ranged.withColumn("_range", F.spark_partition_id()), "series-ranges")
    boundaries, rows = materialize(spark, range_boundaries(ranged, market), "series-boundaries")
    boundaries, _ = checked_broadcast(boundaries, rows)

    in_range = Window.partitionBy(market, "_range").orderBy(*order)
    added = {}
    if previous:
        added["_prev"] = F.lag(F.struct("compra", "venta")).over(in_range)
    if position:
        added["_pos"] = F.row_number().over(in_range)
    scanned = ranged.withColumns(added)
    scanned = scanned.join(boundaries, null_safe_on(scanned, boundaries, (market, "_range"), "_b_"))
    out = list(df.columns)
    if previous:
        before = F.coalesce("_prev", "_last_before")
        out += [before["compra"].alias("_prev_compra"), before["venta"].alias("_prev_venta")]
    if position:
        out.append((F.col("_pos") + F.col("_rows_before")).alias("_pos"))
    return scanned.select(*out)
