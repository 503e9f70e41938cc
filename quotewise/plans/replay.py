"""Every job and report over a folder of quote tables, as `f(spark, tables_dir)`.

`tables_dir` holds `quote_responses.parquet`, `bronze_quotes.parquet` and
`silver_quotes.parquet`: landed responses, the raw log and the cleaned layer
as they stood before a run. Those inputs are read-only; a job that writes
builds its layers in a fresh folder under the shared checkpoint folder, with
the given tables as the layers' history, and returns what it wrote, read back.

Runs replay the clock `REPLAY_NOW` (15:00 local time on 2024-03-13), right
after the cleaned layer's last load, so results are reproducible; pass `now`
to run at another instant.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotewise.config import BRONZE_SCHEMA, DEFAULT_SOURCE, RESPONSE_SCHEMA, SILVER_SCHEMA
from quotewise.functions.clock import local_today, parse_instant
from quotewise.operators import cleaning, incremental, intraday, market_days, metrics, reports, series
from quotewise.plans import layers
from quotewise.session import fresh_folder, pin_utc
from quotewise.sources import responses as resp
from quotewise.sources.tables import BATCH, RUN_LOG_SCHEMA, QuoteStore, read_parquet_if_exists

REPLAY_NOW = "2024-03-13T18:00:00Z"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    pin_utc(spark)
    df = read_parquet_if_exists(spark, table_path(tables_dir, name), schema)
    if df is None:
        return spark.createDataFrame([], schema)
    return df


def read_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "quote_responses", RESPONSE_SCHEMA)


def read_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "bronze_quotes", BRONZE_SCHEMA)


def read_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "silver_quotes", SILVER_SCHEMA)


def _store(spark: SparkSession, tables_dir: str, label: str, bronze: bool = True, silver: bool = True) -> QuoteStore:
    return QuoteStore(
        root=fresh_folder(spark, label),
        bronze_history=(table_path(tables_dir, "bronze_quotes"),) if bronze else (),
        silver_history=(table_path(tables_dir, "silver_quotes"),) if silver else (),
    )


def _today(now: str | dt.datetime) -> dt.date:
    return local_today(parse_instant(now))


# Landed responses and the raw load.


def response_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses with status exactly 200, whatever their body."""
    return resp.response_gate(read_responses(spark, tables_dir)).select("response_id", "received_at", "body")


def ingest_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat quote rows of every accepted response, with its response_id."""
    return resp.ingest_json(read_responses(spark, tables_dir))


def rejected_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused responses with the reason; also written, with body, to a quarantine folder."""
    path = fresh_folder(spark, "quarantine")
    layers.quarantine(read_responses(spark, tables_dir), path)
    schema = "response_id long, received_at timestamp, status int, body string, reason string"
    back = spark.read.schema(schema).parquet(path)  # no file to infer it from if nothing was refused
    return back.select("response_id", "received_at", "status", "reason")


def bronze_load(spark: SparkSession, tables_dir: str, now: str | dt.datetime = REPLAY_NOW, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Load all landed responses into a new raw log; returns the rows appended."""
    store = _store(spark, tables_dir, "bronze-load", bronze=False, silver=False)
    layers.bronze_load(spark, store, read_responses(spark, tables_dir), now, source)
    return store.bronze.read_or_empty(spark)


# The cleaned layer.


def silver_bootstrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the cleaned layer from the whole raw log; returns the rows written."""
    store = _store(spark, tables_dir, "silver-bootstrap", silver=False)
    layers.silver_bootstrap(spark, store)
    return store.silver.read_or_empty(spark)


def cleaning_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load day of the raw log: rows kept and dropped by the cleaning."""
    return cleaning.cleaning_counts(read_bronze(spark, tables_dir))


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greatest load time in the cleaned layer, as one row."""
    return incremental.high_water_mark_frame(read_silver(spark, tables_dir))


def incremental_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows loaded strictly after the cleaned layer's high-water mark."""
    mark = incremental.high_water_mark(read_silver(spark, tables_dir))
    return incremental.incremental_scan(read_bronze(spark, tables_dir), mark)


def bootstrap_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw rows a refresh reads when there is no cleaned layer yet: with no
    mark, the whole raw log."""
    return incremental.incremental_scan(read_bronze(spark, tables_dir), incremental.high_water_mark(None))


def latest_quote_today(spark: SparkSession, tables_dir: str, now: str | dt.datetime = REPLAY_NOW) -> DataFrame:
    """Today's newest stored prices per market and currency."""
    return incremental.latest_quote_today(read_silver(spark, tables_dir), _today(now))


def _refresh_plan(spark: SparkSession, tables_dir: str, now: str | dt.datetime) -> layers.RefreshPlan:
    return layers.plan_refresh(spark, read_bronze(spark, tables_dir), read_silver(spark, tables_dir), _today(now))


def join_last_quote(spark: SparkSession, tables_dir: str, now: str | dt.datetime = REPLAY_NOW) -> DataFrame:
    """The cleaned increment beside today's stored prices of each row's series."""
    plan = _refresh_plan(spark, tables_dir, now)
    return incremental.join_last_quote(plan.cleaned, plan.snapshot)


def suppressed_quotes(spark: SparkSession, tables_dir: str, now: str | dt.datetime = REPLAY_NOW) -> DataFrame:
    """Cleaned increment rows the refresh drops as repeats of today's stored prices."""
    return _refresh_plan(spark, tables_dir, now).suppressed()


def silver_refresh(spark: SparkSession, tables_dir: str, now: str | dt.datetime = REPLAY_NOW) -> DataFrame:
    """Run the incremental refresh; returns exactly the rows appended."""
    store = _store(spark, tables_dir, "silver-refresh")
    layers.silver_refresh(spark, store, now)
    appended = read_parquet_if_exists(spark, store.silver.path, SILVER_SCHEMA)
    return appended if appended is not None else spark.createDataFrame([], SILVER_SCHEMA)


def merge_new_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the idempotent merge of the raw log; returns the rows inserted."""
    store = _store(spark, tables_dir, "silver-merge")
    layers.merge_into_silver(spark, store)
    inserted = read_parquet_if_exists(spark, store.silver.path, SILVER_SCHEMA)
    return inserted if inserted is not None else spark.createDataFrame([], SILVER_SCHEMA)


def silver_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote keys the cleaned layer holds more than once."""
    return reports.duplicate_keys(read_silver(spark, tables_dir))


# Single steps of the raw load and the refresh, each over the whole tables.


def stamp_metadata(spark: SparkSession, tables_dir: str, now: str | dt.datetime = REPLAY_NOW, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Quotes of the accepted responses stamped with one load time and the source
    label: the rows a raw load appends, without writing them."""
    return layers.bronze_rows(read_responses(spark, tables_dir), parse_instant(now), source)


def drop_invalid_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised raw rows that have both prices, every copy kept."""
    return cleaning.drop_missing_prices(cleaning.normalise_quotes(read_bronze(spark, tables_dir)))


def dedup_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first normalised raw row with both prices per quote key."""
    rows = drop_invalid_prices(spark, tables_dir)
    return cleaning.first_per_key(rows).select(*rows.columns)


def to_local_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised raw rows with both prices, given the local date and time of
    day of their event; copies are kept."""
    return cleaning.clean_without_dedup(read_bronze(spark, tables_dir))


def filter_today(spark: SparkSession, tables_dir: str, now: str | dt.datetime = REPLAY_NOW) -> DataFrame:
    """Stored cleaned rows whose local date is today's local date."""
    return incremental.stored_today(read_silver(spark, tables_dir), _today(now))


def suppress_unchanged(spark: SparkSession, tables_dir: str, now: str | dt.datetime = REPLAY_NOW) -> DataFrame:
    """The cleaned increment minus rows repeating today's stored prices of their
    series: what the refresh appends, without writing it."""
    return _refresh_plan(spark, tables_dir, now).kept()


def scan_except(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned layer without its event and load times: the metrics input."""
    return read_silver(spark, tables_dir).drop("fecha_carga", "fechaActualizacion")


# Metrics and reports.


def gold_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the metrics layer from the whole cleaned layer; returns it read back."""
    store = _store(spark, tables_dir, "gold-rebuild", bronze=False)
    layers.gold_rebuild(spark, store)
    return store.gold.read_or_empty(spark)


def daily_benchmark_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The official rate's closing sell price per local date."""
    return metrics.daily_benchmark_close(read_silver(spark, tables_dir))


def filter_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows of the benchmark market, the source of the daily close."""
    return metrics.benchmark_rows(read_silver(spark, tables_dir))


def join_daily_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned quote beside the official close of its local date."""
    return metrics.with_benchmark_close(scan_except(spark, tables_dir))


def lag_sell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned quote with the sell price of the previous quote of its market."""
    return _previous(spark, tables_dir, "venta")


def lag_buy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned quote with the buy price of the previous quote of its market."""
    return _previous(spark, tables_dir, "compra")


def _previous(spark: SparkSession, tables_dir: str, price: str) -> DataFrame:
    base = read_silver(spark, tables_dir).select(*metrics.SERIES_COLUMNS)
    scanned = series.series_scan(base, previous=True)
    previous = F.when(F.col("tipo_dolar").isNotNull(), F.col(f"_prev_{price}"))
    return scanned.select(*metrics.SERIES_COLUMNS, previous.alias(f"{price}_anterior"))


def sort_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned quote numbered by its position in its market's series."""
    silver = read_silver(spark, tables_dir).select("tipo_dolar", "fecha", "hora", "moneda", "compra", "venta", "fuente")
    scanned = series.series_scan(silver, previous=False, position=True)
    return scanned.select(
        "tipo_dolar", F.col("_pos").cast("bigint").alias("pos"), "fecha", "hora", "moneda", "compra", "venta", "fuente"
    )


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing buy, sell and mid price of each market per local date."""
    return reports.price_history(read_silver(spark, tables_dir))


def market_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each market's latest quote and spread, ranked by sell price."""
    return reports.market_comparison(read_silver(spark, tables_dir))


def gap_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily closing gap of each non-official market to the official close."""
    return reports.gap_history(read_silver(spark, tables_dir))


def intraday_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quote's gap to the official rate in force at that moment, weekends included."""
    return intraday.intraday_gap(read_silver(spark, tables_dir))


def gold_incremental(spark: SparkSession, tables_dir: str, now: str | dt.datetime = REPLAY_NOW) -> DataFrame:
    """Refresh the cleaned layer and update only the metrics of the market-days it
    touches; returns the updated metrics rows, read from the metrics layer."""
    store = _store(spark, tables_dir, "gold-incremental")
    layers.gold_rebuild(spark, store, now=now)
    appended, _ = layers.append_refreshed(spark, store, now)
    layers.gold_update(spark, store, appended, now=now)
    days = market_days.touched_market_days(spark, store.silver.read_or_empty(spark), appended)
    return market_days.inside_days(store.gold.read_or_empty(spark), days)


def metrics_revisions(spark: SparkSession, tables_dir: str, now: str | dt.datetime = REPLAY_NOW) -> DataFrame:
    """Refresh the cleaned layer, replace the metrics, and return the published
    daily closes and official gaps that late quotes revised."""
    store = _store(spark, tables_dir, "metrics-revisions")
    layers.gold_rebuild(spark, store)
    old = store.gold.read_or_empty(spark)
    layers.silver_refresh(spark, store, now)
    layers.gold_rebuild(spark, store)
    return reports.revised_closes(old, store.gold.read_or_empty(spark))


# The full run.


# Clocks of three scheduled runs; the last one finds every landed response.
SCHEDULE = ("2024-03-13T15:00:00Z", "2024-03-31T15:00:00Z", "2024-04-01T00:00:00Z")


def scheduled_runs(spark: SparkSession, tables_dir: str, schedule: tuple[str, ...] = SCHEDULE) -> DataFrame:
    """Full runs on a schedule, from an empty store: each loads the responses landed
    since the run before. Returns the metrics after the last run."""
    store = _store(spark, tables_dir, "scheduled-runs", bronze=False, silver=False)
    for now in schedule:
        layers.run_all_layers(spark, store, _landed_by(spark, tables_dir, now, schedule), now)
    return store.gold.read_or_empty(spark)


def _landed_by(spark: SparkSession, tables_dir: str, now: str, schedule: tuple[str, ...]) -> DataFrame:
    """The responses that the run at `now` finds: those received by then, or all in the last run."""
    landed = read_responses(spark, tables_dir)
    return landed if now == schedule[-1] else landed.where(F.col("received_at") <= F.lit(parse_instant(now)))


class Stopped(Exception):
    """Raised where a recovery drill stops a run."""


@dataclass(frozen=True)
class StoppingStore(QuoteStore):
    """A store in which the stage `stops_in` breaks off when all it writes is there but not yet published."""

    stops_in: str = ""

    @contextmanager
    def batch(self, spark: SparkSession) -> Iterator[str]:
        with super().batch(spark) as name:
            yield name
            written = read_parquet_if_exists(spark, f"{self.run_log.path}/{BATCH.name}={name}", RUN_LOG_SCHEMA)
            if written is not None and written.first()["stage"] == self.stops_in:
                raise Stopped(self.stops_in)


def interrupted_runs(
    spark: SparkSession,
    tables_dir: str,
    schedule: tuple[str, ...] = SCHEDULE,
    stops: tuple[str, ...] = ("bronze", "silver", "gold"),
) -> DataFrame:
    """A recovery drill: the scheduled runs, each stopped in one stage and started again.

    Returns the run log: what each stage of each run wrote, as if nothing had stopped.
    """
    store = _store(spark, tables_dir, "interrupted-runs", bronze=False, silver=False)
    for now, stage in zip(schedule, stops, strict=True):
        landed = _landed_by(spark, tables_dir, now, schedule)
        try:
            layers.run_all_layers(spark, StoppingStore(store.root, stops_in=stage), landed, now)
        except Stopped:
            layers.run_all_layers(spark, store, landed, now)
    return numbered_runs(store.run_log.read_or_empty(spark))


def numbered_runs(log: DataFrame) -> DataFrame:
    """`run` (from 1, by clock), `stage` and `rows_written` of a store's run log."""
    number = F.dense_rank().over(Window.partitionBy(F.lit(0)).orderBy("run_at"))  # three rows a run
    return layers.rows_per_run(log).select(number.alias("run"), "stage", "rows_written")


def _full_run(spark: SparkSession, tables_dir: str, now: str | dt.datetime) -> tuple[QuoteStore, layers.RunCounts]:
    store = _store(spark, tables_dir, "full-run")
    counts = layers.run_all_layers(spark, store, read_responses(spark, tables_dir), now)
    return store, counts


def run_all_layers(spark: SparkSession, tables_dir: str, now: str | dt.datetime = REPLAY_NOW) -> DataFrame:
    """Raw load, incremental refresh and metrics rebuild; returns the metrics layer."""
    store, _ = _full_run(spark, tables_dir, now)
    return store.gold.read_or_empty(spark)


def run_counts(spark: SparkSession, tables_dir: str, now: str | dt.datetime = REPLAY_NOW) -> DataFrame:
    """Rows written by each stage of one full run."""
    _, counts = _full_run(spark, tables_dir, now)
    return spark.createDataFrame(counts.as_rows(), "stage string, rows_written bigint")
