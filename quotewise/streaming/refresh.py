"""The raw-to-cleaned refresh run continuously over the raw log read as a stream.

The stream takes over where the batch refreshes ended: raw rows loaded after the
cleaned layer's high-water mark at the first start are cleaned and deduplicated,
rows repeating today's stored prices are dropped, the rest is appended. That mark
is saved beside the checkpoint and never moves, so neither the rest of a poll
that was cut in two nor a late load is lost.

The rows of each micro-batch are saved under its id before they are appended. If
the stream stops between the append and its commit, the batch comes again with
the same id; the saved rows are then appended only where the layer lacks them.
"""

from __future__ import annotations

import datetime as dt
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quotewise.config import BRONZE_SCHEMA, LOCAL_ZONE, SILVER_SCHEMA
from quotewise.functions.clock import local_today, parse_instant
from quotewise.operators.joins import materialize, null_safe_on
from quotewise.operators.incremental import high_water_mark
from quotewise.plans.layers import plan_refresh
from quotewise.session import pin_utc
from quotewise.sources.tables import Layer, path_exists, read_parquet_if_exists


def read_raw_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw log as a stream, in file order."""
    reader = spark.readStream.schema(BRONZE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


MARK_SCHEMA = T.StructType([T.StructField("mark", T.TimestampNTZType())])


def starting_mark(spark: SparkSession, silver: Layer, checkpoint: str) -> dt.datetime | None:
    """The cleaned layer's high-water mark when the stream with this checkpoint first started."""
    path = f"{checkpoint.rstrip('/')}-starting-mark"
    saved = read_parquet_if_exists(spark, path, MARK_SCHEMA)
    row = saved.first() if saved is not None else None
    if row is None:
        row = spark.createDataFrame([(high_water_mark(silver.read(spark)),)], MARK_SCHEMA).first()
        spark.createDataFrame([row], MARK_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return row["mark"]


def missing_rows(rows: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The rows that `stored` does not hold, comparing every column and matching NULLs."""
    if stored is None:
        return rows
    names = rows.columns
    have = stored.select(*[F.col(c).alias(f"have_{c}") for c in names])
    return rows.join(have, null_safe_on(rows, have, names, "have_"), "left_anti")


def refresh_batch(
    spark: SparkSession,
    batch: DataFrame,
    silver: Layer,
    now: str | dt.datetime | None,
    mark: dt.datetime | None,
    saved: str,
    zone: str = LOCAL_ZONE,
) -> int:
    """Refresh the cleaned layer with one micro-batch of raw rows; returns rows appended.

    The rows to append are saved in the folder `saved`-0, or the next number if
    an earlier attempt broke off while writing it.
    """
    stored = silver.read(spark)
    for attempt in count():
        path = f"{saved}-{attempt}"
        if path_exists(spark, f"{path}/_SUCCESS"):
            kept = missing_rows(spark.read.schema(SILVER_SCHEMA).parquet(path), stored)
            kept, rows = materialize(spark, kept, "stream-refresh-batch")
            return silver.append(kept) if rows else 0
        if not path_exists(spark, path):
            break
    today = local_today(parse_instant(now), zone)
    kept = plan_refresh(spark, batch, stored, today, zone, mark).kept().select(*SILVER_SCHEMA.fieldNames())
    kept.write.parquet(path)
    kept = spark.read.schema(SILVER_SCHEMA).parquet(path)
    return 0 if kept.isEmpty() else silver.append(kept)


def start_refresh(
    spark: SparkSession,
    source: str,
    silver: Layer,
    checkpoint: str,
    now: str | dt.datetime | None = None,
    zone: str = LOCAL_ZONE,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the continuous refresh. With `now` None each micro-batch uses the
    current time for "today"; a fixed `now` replays a given day."""
    pin_utc(spark)
    stream = read_raw_stream(spark, source, max_files_per_trigger)
    mark = starting_mark(spark, silver, checkpoint)

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        refresh_batch(batch.sparkSession, batch, silver, now, mark, f"{checkpoint.rstrip('/')}-batches/{epoch_id}", zone)

    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()
