"""Stream jobs over a folder of quote tables, as `f(spark, tables_dir)`.

Each reads its source table as a stream (in file order), runs until all
available data is processed, and returns what it wrote, read back. Sinks and
checkpoints live in a fresh folder under the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quotewise.config import BRONZE_SCHEMA, SILVER_SCHEMA
from quotewise.operators.cleaning import clean_without_dedup
from quotewise.plans.replay import REPLAY_NOW, table_path
from quotewise.session import fresh_folder, pin_utc, use_rocksdb_state
from quotewise.sources.tables import SILVER_CLUSTER, Layer, read_parquet_if_exists
from quotewise.streaming import ingest, refresh, stateful


def _only(tables_dir: str, name: str) -> str:
    """A glob naming exactly one table file, as stream sources list folders or globs."""
    return table_path(tables_dir, name).replace(".parquet", "[.]parquet")


def _read_back(spark: SparkSession, path: str, schema) -> DataFrame:
    df = read_parquet_if_exists(spark, path, schema)
    return df if df is not None else spark.createDataFrame([], schema)


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed responses streamed into a new raw log; returns its rows."""
    pin_utc(spark)
    root = fresh_folder(spark, "stream-ingest")
    queries = ingest.start_ingest(
        spark, _only(tables_dir, "quote_responses"), f"{root}/bronze_quotes", f"{root}/quarantine", f"{root}/_checkpoints"
    )
    queries.await_termination()
    return _read_back(spark, f"{root}/bronze_quotes", BRONZE_SCHEMA)


def _run_to_file(df: DataFrame, path: str, checkpoint: str) -> None:
    use_rocksdb_state(df.sparkSession)
    query = (
        df.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(path)
    )
    query.awaitTermination()


def stream_dedup(spark: SparkSession, tables_dir: str, delay_hours: float = 24.0) -> DataFrame:
    """The raw log streamed, cleaned, and its repeated quote keys dropped across
    micro-batches (a key returns only for a row loaded over `delay_hours` later)."""
    pin_utc(spark)
    root = fresh_folder(spark, "stream-dedup")
    raw = refresh.read_raw_stream(spark, _only(tables_dir, "bronze_quotes"))
    _run_to_file(stateful.stream_dedup(clean_without_dedup(raw), delay_hours), f"{root}/out", f"{root}/_checkpoint")
    return _read_back(spark, f"{root}/out", SILVER_SCHEMA)


def stream_changes_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw log streamed and cleaned; a quote passes only when its prices
    differ from the last one passed for its market, currency and local day."""
    pin_utc(spark)
    root = fresh_folder(spark, "stream-changes")
    raw = refresh.read_raw_stream(spark, _only(tables_dir, "bronze_quotes"))
    _run_to_file(stateful.stream_changes_only(clean_without_dedup(raw)), f"{root}/out", f"{root}/_checkpoint")
    return _read_back(spark, f"{root}/out", SILVER_SCHEMA)


def stream_silver_refresh(spark: SparkSession, tables_dir: str, now: str | dt.datetime = REPLAY_NOW) -> DataFrame:
    """The raw log streamed through the incremental refresh into the cleaned layer
    (given rows as its history); returns the rows appended."""
    pin_utc(spark)
    root = fresh_folder(spark, "stream-refresh")
    silver = Layer(
        f"{root}/silver_quotes", SILVER_SCHEMA, ("fecha",), (table_path(tables_dir, "silver_quotes"),), SILVER_CLUSTER
    )
    query = refresh.start_refresh(spark, _only(tables_dir, "bronze_quotes"), silver, f"{root}/_checkpoint", now)
    query.awaitTermination()
    return _read_back(spark, silver.path, SILVER_SCHEMA)
