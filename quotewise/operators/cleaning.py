"""From raw quotes to cleaned quotes: normalise, validate, deduplicate, localise.

The dedup keeps one row per quote key. It is an aggregate (`min_by` over the
keep-order), not a window: map-side partial aggregation collapses the copies
of a quote before the shuffle, so a quote polled millions of times costs the
reducer one row per map task rather than one task holding all copies.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.config import DEDUP_ORDER, LOCAL_ZONE, MARKET_ALIASES, QUOTE_KEY, SILVER_SCHEMA
from quotewise.functions import (
    coerce_price,
    last_by_key,
    local_date,
    local_time_of_day,
    normalize_currency,
    normalize_market,
)


def normalise_quotes(bronze: DataFrame, aliases: Mapping[str, str] = MARKET_ALIASES, keep_load_date: bool = False) -> DataFrame:
    """Raw rows to the cleaned column set: names normalised, `casa` renamed
    `tipo_dolar`, `nombre` dropped, NaN prices turned into NULL."""
    cols = [
        normalize_currency("moneda").alias("moneda"),
        normalize_market("casa", aliases).alias("tipo_dolar"),
        coerce_price("compra").alias("compra"),
        coerce_price("venta").alias("venta"),
        F.col("fechaActualizacion"),
        F.col("fecha_carga"),
        F.col("fuente"),
    ]
    if keep_load_date:
        cols.append(F.col("load_date"))
    return bronze.select(*cols)


def missing_price(df: DataFrame) -> F.Column:
    """True for rows lacking a buy or a sell price."""
    return df["compra"].isNull() | df["venta"].isNull()


def drop_missing_prices(df: DataFrame) -> DataFrame:
    """Keep rows with both prices; zero, negative and crossed prices stay."""
    return df.where(F.col("compra").isNotNull() & F.col("venta").isNotNull())


def first_per_key(df: DataFrame, keys: Sequence[str] = QUOTE_KEY, order: Sequence[str] = DEDUP_ORDER) -> DataFrame:
    """One row per key (NULL matching NULL): the first in `order`, ascending, NULLs last."""
    rest = [c for c in df.columns if c not in keys]
    picked = F.min_by(F.struct(*rest), last_by_key(order)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def localise(df: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Add `fecha` and `hora`, the local date and time of day of the event."""
    return df.withColumns(
        {
            "fecha": local_date("fechaActualizacion", zone),
            "hora": local_time_of_day("fechaActualizacion", zone),
        }
    )


def clean_quotes(
    bronze: DataFrame,
    zone: str = LOCAL_ZONE,
    aliases: Mapping[str, str] = MARKET_ALIASES,
    keep_load_date: bool = False,
) -> DataFrame:
    """The cleaned layer's rows from raw rows: normalise, drop missing prices,
    keep the first row per quote key, then add local date and time."""
    rows = drop_missing_prices(normalise_quotes(bronze, aliases, keep_load_date))
    rows = localise(first_per_key(rows), zone)
    extra = ["load_date"] if keep_load_date else []
    return rows.select(*SILVER_SCHEMA.fieldNames(), *extra)


def clean_without_dedup(bronze: DataFrame, zone: str = LOCAL_ZONE, aliases: Mapping[str, str] = MARKET_ALIASES) -> DataFrame:
    """Normalised, validated and localised rows, every copy kept."""
    rows = localise(drop_missing_prices(normalise_quotes(bronze, aliases)), zone)
    return rows.select(*SILVER_SCHEMA.fieldNames())


def cleaning_counts(bronze: DataFrame, zone: str = LOCAL_ZONE, aliases: Mapping[str, str] = MARKET_ALIASES) -> DataFrame:
    """Per load day: raw rows, rows missing a price, copies the dedup drops, rows kept.

    A kept row counts at the load day of the raw row the dedup chose; a dropped
    copy counts at its own load day. Both sides are one row per day, so the
    final join is between two small tables.
    """
    normalised = normalise_quotes(bronze, aliases, keep_load_date=True)
    per_day = normalised.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(missing_price(normalised), 1)).alias("missing_price"),
    )
    kept = (
        first_per_key(drop_missing_prices(normalised))
        .groupBy("load_date")
        .agg(F.count(F.lit(1)).alias("kept_rows"))
    )
    kept = kept.withColumnRenamed("load_date", "_kept_date")
    out = per_day.join(kept, per_day["load_date"].eqNullSafe(kept["_kept_date"]), "left")
    kept_rows = F.coalesce(F.col("kept_rows"), F.lit(0)).cast("bigint")
    return out.select(
        "load_date",
        F.col("raw_rows").cast("bigint").alias("raw_rows"),
        F.col("missing_price").cast("bigint").alias("missing_price"),
        (F.col("raw_rows") - F.col("missing_price") - kept_rows).cast("bigint").alias("duplicate_rows"),
        kept_rows.alias("kept_rows"),
    )
