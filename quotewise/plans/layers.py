"""The layer jobs: raw load, cleaned-layer bootstrap and refresh, metrics rebuild.

Each job reads its inputs from a `QuoteStore`, writes its layer, and reports
the rows it wrote. The run clock (`now`) is an argument, resolved once per
run, so a run can be replayed exactly.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quotewise.config import BENCHMARK_MARKET, DEFAULT_SOURCE, LOCAL_ZONE, SILVER_SCHEMA
from quotewise.functions.clock import local_today, local_wall_clock, parse_instant
from quotewise.operators.cleaning import clean_quotes, drop_missing_prices, normalise_quotes
from quotewise.operators.incremental import (
    high_water_mark,
    incremental_scan,
    latest_quote_today,
    merge_new_quotes,
    stored_on_dates_of,
    suppress_unchanged,
    suppressed_rows,
)
from quotewise.operators.joins import checked_broadcast, materialize, temporary_tables
from quotewise.operators.market_days import metrics_of_days, touched_keys, touched_market_days
from quotewise.operators.metrics import gold_metrics
from quotewise.session import pin_utc
from quotewise.sources.responses import accepted, judge_responses, quotes_of, refused
from quotewise.sources.catalog import register_store
from quotewise.sources.tables import RUN_LOG_SCHEMA, QuoteStore


def stamp_rows(quotes: DataFrame, now: str | dt.datetime | None, source: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """Raw-log rows: quotes stamped with one load time (local wall clock, whole
    seconds) and the source label; `load_date` is the date of the stamp."""
    stamp = local_wall_clock(now, zone)
    return quotes.select(
        "moneda",
        "casa",
        "nombre",
        "compra",
        "venta",
        "fechaActualizacion",
        F.lit(stamp.isoformat(sep=" ")).cast("timestamp_ntz").alias("fecha_carga"),
        F.lit(source).alias("fuente"),
        F.lit(stamp.date()).alias("load_date"),
    )


def bronze_rows(responses: DataFrame, now: str | dt.datetime | None, source: str = DEFAULT_SOURCE, zone: str = LOCAL_ZONE) -> DataFrame:
    """Every quote of every accepted response as a stamped raw-log row."""
    return stamped_rows_of(judge_responses(responses), now, source, zone)


def stamped_rows_of(judged: DataFrame, now: str | dt.datetime | None, source: str = DEFAULT_SOURCE, zone: str = LOCAL_ZONE) -> DataFrame:
    """Stamped raw-log rows of the accepted responses of a judged frame."""
    return stamp_rows(quotes_of(accepted(judged), keep=()), now, source, zone)


def quarantine(responses: DataFrame, path: str) -> int:
    """Append refused responses, with body and reason, to the quarantine folder,
    partitioned by reason. Returns the number of responses refused."""
    return quarantine_judged(judge_responses(responses), path)


def quarantine_judged(judged: DataFrame, path: str) -> int:
    """Append the refused rows of a judged frame to the quarantine folder."""
    obs = Observation()
    rejected = refused(judged).observe(obs, F.count(F.lit(1)).alias("rows"))
    rejected.write.mode("append").partitionBy("reason").parquet(path)
    return int(obs.get["rows"])


def log_stage(spark: SparkSession, store: QuoteStore, stage: str, rows: int, now: dt.datetime, batch: str) -> None:
    """Add what a stage wrote to the store's run log, as part of the stage's batch. `now` names the run."""
    entry = spark.createDataFrame([(now, stage, rows, dt.datetime.now(dt.timezone.utc))], RUN_LOG_SCHEMA)
    store.run_log.append(entry.coalesce(1), batch)


def rows_per_run(log: DataFrame) -> DataFrame:
    """`run_at`, `stage` and `rows_written` of every run in a store's log.

    A run that was stopped and started again with the same clock is one run. Its
    appends add up; of its metrics, the last ones count.
    """
    last = F.max_by("rows_written", "logged_at")
    rows = F.when(F.col("stage") == "gold", last).otherwise(F.sum("rows_written"))
    return log.groupBy("run_at", "stage").agg(rows.alias("rows_written"))


@dataclass(frozen=True)
class BronzeLoad:
    rows_loaded: int
    responses_rejected: int


def bronze_load(
    spark: SparkSession,
    store: QuoteStore,
    responses: DataFrame,
    now: str | dt.datetime | None = None,
    source: str = DEFAULT_SOURCE,
    zone: str = LOCAL_ZONE,
) -> BronzeLoad:
    """Create the day-partitioned raw log if absent, quarantine refused responses,
    and append one stamped row per quote of every accepted response.

    Responses that an earlier load into this store handled are passed over, so a
    scheduled run can be given the whole landing table. The rows, the refused
    responses, the ids and the log entry are one batch: they show up together, and
    a load that breaks off leaves none of them to readers and is simply repeated.

    All writes read one judged frame, kept (memory, then local disk) for the
    three of them, so each body is deduplicated and parsed once; a lost cached
    partition is recomputed from the landed responses.
    """
    pin_utc(spark)
    now = parse_instant(now)
    store.bronze.ensure(spark)
    handled = store.handled.read(spark)
    if handled is not None:
        responses = responses.join(handled, "response_id", "left_anti")
    judged = judge_responses(responses).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with store.batch(spark) as batch:
            rejected = store.quarantine.append(refused(judged), batch)
            loaded = store.bronze.append(stamped_rows_of(judged, now, source, zone), batch)
            if loaded or rejected:
                store.handled.append(judged, batch)
            log_stage(spark, store, "bronze", loaded, now, batch)
    finally:
        judged.unpersist()
    return BronzeLoad(loaded, rejected)


def silver_bootstrap(spark: SparkSession, store: QuoteStore, zone: str = LOCAL_ZONE) -> int:
    """First build of the cleaned layer from the whole raw log, with no suppression.

    The table is created by the first write; nothing is written, and no table
    created, when no row survives the cleaning. The dedup keeps at least one
    row per key, so that is exactly when no raw row has both prices: a check
    that stops at the first such row. The batch reads only the raw log, so it
    is written straight to the cleaned layer. Returns the rows written.
    """
    pin_utc(spark)
    bronze = store.bronze.read_or_empty(spark)
    if drop_missing_prices(normalise_quotes(bronze)).isEmpty():
        return 0
    return store.silver.append(clean_quotes(bronze, zone))


@dataclass(frozen=True)
class RefreshPlan:
    """The pieces of one incremental refresh, before anything is written."""

    cleaned: DataFrame
    snapshot: DataFrame | None

    def kept(self) -> DataFrame:
        if self.snapshot is None:
            return self.cleaned
        return suppress_unchanged(self.cleaned, self.snapshot)

    def suppressed(self) -> DataFrame:
        if self.snapshot is None:
            return self.cleaned.limit(0)
        return suppressed_rows(self.cleaned, self.snapshot)


_READ_MARK = object()


def plan_refresh(
    spark: SparkSession,
    bronze: DataFrame,
    silver: DataFrame | None,
    today: dt.date,
    zone: str = LOCAL_ZONE,
    mark: dt.datetime | None | object = _READ_MARK,
) -> RefreshPlan:
    """Mark, increment, cleaning and snapshot of a refresh.

    The mark is one small aggregate brought to the driver as a literal, so the
    raw-log filter is pushed into the scan. The snapshot (one row per market
    and currency quoted today) is written out before use: it is read from the
    table the refresh appends to, and its size is then checked before it is
    broadcast. A caller that already knows the mark passes it as `mark`.
    """
    pin_utc(spark)
    if mark is _READ_MARK:
        mark = high_water_mark(silver)
    cleaned = clean_quotes(incremental_scan(bronze, mark), zone)
    if silver is None:
        return RefreshPlan(cleaned, None)
    snapshot, rows = materialize(spark, latest_quote_today(silver, today), "snapshot")
    snapshot, _ = checked_broadcast(snapshot, rows)
    return RefreshPlan(cleaned, snapshot)


def silver_refresh(
    spark: SparkSession,
    store: QuoteStore,
    now: str | dt.datetime | None = None,
    zone: str = LOCAL_ZONE,
) -> int:
    """Append the cleaned increment minus rows repeating today's stored prices.

    With no cleaned layer yet this is the bootstrap. Returns the rows appended;
    nothing is written when no row is kept.
    """
    with temporary_tables(spark):
        return append_refreshed(spark, store, now, zone)[1]


def append_refreshed(
    spark: SparkSession, store: QuoteStore, now: str | dt.datetime | None = None, zone: str = LOCAL_ZONE
) -> tuple[DataFrame, int]:
    """The refresh itself; returns the rows appended, as a written table, and their number."""
    now = parse_instant(now)
    today = local_today(now, zone)
    plan = plan_refresh(spark, store.bronze.read_or_empty(spark), store.silver.read(spark), today, zone)
    kept, rows = materialize(spark, plan.kept().select(*SILVER_SCHEMA.fieldNames()), "silver-batch")
    with store.batch(spark) as batch:
        if rows:
            store.silver.append(kept, batch)
        log_stage(spark, store, "silver", rows, now, batch)
    return kept, rows


def merge_into_silver(
    spark: SparkSession, store: QuoteStore, zone: str = LOCAL_ZONE, loaded_from: dt.date | None = None
) -> int:
    """Idempotent load: insert cleaned raw quotes whose key the cleaned layer lacks.

    With `loaded_from`, only raw rows loaded on that day or later are merged, and
    only the cleaned layer's folders of their local dates are read.
    """
    pin_utc(spark)
    bronze, silver = store.bronze.read_or_empty(spark), store.silver.read(spark)
    if loaded_from is not None:
        bronze = bronze.where(F.col("load_date") >= F.lit(loaded_from))
        silver = silver if silver is None else stored_on_dates_of(silver, bronze, zone)
    with temporary_tables(spark):
        batch, rows = materialize(spark, merge_new_quotes(clean_quotes(bronze, zone), silver), "merge-batch")
        return store.silver.append(batch) if rows else 0


def gold_rebuild(
    spark: SparkSession,
    store: QuoteStore,
    benchmark: str = BENCHMARK_MARKET,
    now: str | dt.datetime | None = None,
) -> int:
    """Replace the metrics layer with metrics of the whole cleaned layer.

    An absent cleaned layer gives an empty metrics table. The old metrics stay
    readable until the new ones are complete. Returns rows written.
    """
    pin_utc(spark)
    with temporary_tables(spark), store.batch(spark) as batch:
        rows = store.gold.replace(gold_metrics(store.silver.read_or_empty(spark), benchmark))
        log_stage(spark, store, "gold", rows, parse_instant(now), batch)
    return rows


def gold_update(
    spark: SparkSession,
    store: QuoteStore,
    appended: DataFrame,
    benchmark: str = BENCHMARK_MARKET,
    now: str | dt.datetime | None = None,
) -> int:
    """Bring the metrics up to date with the cleaned rows `appended` since they were built.

    Only the market-days that those rows touch are computed and written again.
    The old metrics stay readable until then. Returns the rows written.
    """
    pin_utc(spark)
    with temporary_tables(spark):
        silver = store.silver.read_or_empty(spark)
        days = touched_market_days(spark, silver, appended, benchmark)
        with store.batch(spark) as batch:
            rows = store.gold.update(metrics_of_days(silver, days, benchmark), touched_keys(days))
            log_stage(spark, store, "gold", rows, parse_instant(now), batch)
    return rows


@dataclass(frozen=True)
class RunCounts:
    bronze: int
    silver: int
    gold: int
    rejected: int

    def as_rows(self) -> list[tuple[str, int]]:
        return [("bronze", self.bronze), ("silver", self.silver), ("gold", self.gold)]


def run_all_layers(
    spark: SparkSession,
    store: QuoteStore,
    responses: DataFrame,
    now: str | dt.datetime | None = None,
    source: str = DEFAULT_SOURCE,
    zone: str = LOCAL_ZONE,
    benchmark: str = BENCHMARK_MARKET,
    database: str | None = None,
) -> RunCounts:
    """One full run: raw load, incremental refresh, metrics rebuild.

    `now` is resolved once, so the three stages share one clock. An error in a
    stage raises and stops the later stages; the metrics are rebuilt even when
    the refresh appends nothing. With `database`, the layers are then named in
    the session catalog under that schema.
    """
    if now is None:
        now = dt.datetime.now(dt.timezone.utc)
    loaded = bronze_load(spark, store, responses, now, source, zone)
    appended = silver_refresh(spark, store, now, zone)
    written = gold_rebuild(spark, store, benchmark, now)
    if database:
        register_store(spark, store, database)
    return RunCounts(loaded.rows_loaded, appended, written, loaded.responses_rejected)

