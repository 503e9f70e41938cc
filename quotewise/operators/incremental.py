"""Incremental maintenance of the cleaned layer.

The cleaned layer grows by appends. A refresh reads only the raw rows loaded
after the layer's high-water mark, cleans and deduplicates them within that
increment, and drops those whose prices repeat today's latest stored quote of
the same market and currency (the snapshot). `merge_new_quotes` is the
idempotent alternative: it inserts only quote keys not yet stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewise.config import LOCAL_ZONE, QUOTE_KEY, SILVER_SCHEMA, SNAPSHOT_KEY, SNAPSHOT_ORDER
from quotewise.functions import last_by_key, local_date
from quotewise.operators.joins import null_safe_on


def high_water_mark_frame(silver: DataFrame) -> DataFrame:
    """One row: the greatest load time in the cleaned layer (NULL when empty)."""
    return silver.agg(F.max("fecha_carga").alias("mark"))


def high_water_mark(silver: DataFrame | None) -> dt.datetime | None:
    """The mark as a value, for a literal filter on the raw log; None if no rows."""
    if silver is None:
        return None
    return high_water_mark_frame(silver).first()["mark"]


def incremental_scan(bronze: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """Raw rows loaded strictly after `mark`; all rows when there is no mark.

    The mark is a literal, so the filter reaches the Parquet scan, and the
    added `load_date` bound (the load day of a row is the date of its load
    time) lets a day-partitioned raw log skip whole days.
    """
    if mark is None:
        return bronze
    mark_lit = F.lit(mark.isoformat(sep=" ")).cast("timestamp_ntz")
    return bronze.where((F.col("load_date") >= F.lit(mark.date())) & (F.col("fecha_carga") > mark_lit))


def stored_today(silver: DataFrame, today: dt.date) -> DataFrame:
    """Stored cleaned rows of the local date `today`; a partition filter on the
    date-partitioned layer."""
    return silver.where(F.col("fecha") == F.lit(today))


def latest_quote_today(silver: DataFrame, today: dt.date) -> DataFrame:
    """Per (market, currency), NULL matching NULL: prices of today's newest stored quote.

    A partial aggregate: each map task reduces its rows to one per series.
    """
    rows = stored_today(silver, today)
    last = F.max_by(F.struct("compra", "venta"), last_by_key(SNAPSHOT_ORDER)).alias("_last")
    return rows.groupBy(*SNAPSHOT_KEY).agg(last).select(*SNAPSHOT_KEY, "_last.compra", "_last.venta")


def _prefixed(snapshot: DataFrame, prefix: str) -> DataFrame:
    return snapshot.select(*[F.col(c).alias(f"{prefix}{c}") for c in snapshot.columns])


def join_last_quote(batch: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Each cleaned row beside the snapshot's prices for its series (NULL if none)."""
    snap = _prefixed(snapshot, "_s_")
    joined = batch.join(snap, null_safe_on(batch, snap, SNAPSHOT_KEY, "_s_"), "left")
    return joined.select(
        *SILVER_SCHEMA.fieldNames(),
        F.col("_s_compra").alias("compra_anterior"),
        F.col("_s_venta").alias("venta_anterior"),
    )


def _repeat_condition(batch: DataFrame, snap: DataFrame) -> F.Column:
    return (
        null_safe_on(batch, snap, SNAPSHOT_KEY, "_s_")
        & (batch["compra"] == snap["_s_compra"])
        & (batch["venta"] == snap["_s_venta"])
    )


def suppress_unchanged(batch: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Rows whose prices differ from the snapshot's for their series, or whose series
    has no snapshot row. One anti join: the snapshot holds one row per series."""
    snap = _prefixed(snapshot, "_s_")
    return batch.join(snap, _repeat_condition(batch, snap), "left_anti")


def suppressed_rows(batch: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The complement of `suppress_unchanged`: rows repeating the snapshot's prices."""
    snap = _prefixed(snapshot, "_s_")
    return batch.join(snap, _repeat_condition(batch, snap), "left_semi")


def stored_on_dates_of(silver: DataFrame, quotes: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Stored cleaned rows of the local dates that `quotes` have events on.

    Equal quote keys have equal event times and so the same date. The dates, one
    value a calendar day, are literals: a partition filter on the layer.
    """
    dates = [r["fecha"] for r in quotes.select(local_date("fechaActualizacion", zone).alias("fecha")).distinct().collect()]
    undated = F.col("fecha").isNull() if None in dates else F.lit(False)
    return silver.where(F.col("fecha").isin([d for d in dates if d is not None]) | undated)


def merge_new_quotes(cleaned: DataFrame, silver: DataFrame | None) -> DataFrame:
    """Cleaned rows whose quote key (NULL matching NULL) the cleaned layer lacks."""
    if silver is None:
        return cleaned
    stored = silver.select(*[F.col(k).alias(f"_s_{k}") for k in QUOTE_KEY]).distinct()
    return cleaned.join(stored, null_safe_on(cleaned, stored, QUOTE_KEY, "_s_"), "left_anti")
