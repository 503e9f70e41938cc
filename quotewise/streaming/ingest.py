"""Stream landed poll responses into the raw log, each response exactly once.

Two queries read the landing folder: one appends the quotes of accepted
responses to the raw log, the other appends refused responses to the
quarantine. Both drop a response_id already seen, keeping the seen ids in
their checkpoints, so a response that lands again, in a later micro-batch or
after a restart, adds nothing. The file sink commits each micro-batch
atomically in its metadata log, and `current_timestamp()` is the
micro-batch's recorded time, so a replayed batch writes the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotewise.config import DEFAULT_SOURCE, LOCAL_ZONE, RESPONSE_SCHEMA
from quotewise.functions import stamp_from_instant
from quotewise.session import pin_utc, use_rocksdb_state
from quotewise.sources.responses import quotes_of, with_verdict


def read_landed(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed responses as a stream, in file order."""
    reader = spark.readStream.schema(RESPONSE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def judged_stream(responses: DataFrame) -> DataFrame:
    """Each response_id once across the stream, with its verdict."""
    return with_verdict(responses.dropDuplicates(["response_id"]))


def stamped_quotes(judged: DataFrame, source: str = DEFAULT_SOURCE, zone: str = LOCAL_ZONE) -> DataFrame:
    """Raw-log rows of accepted responses, stamped with the micro-batch's local time."""
    quotes = quotes_of(judged.where(F.col("reason").isNull()), keep=())
    stamp = stamp_from_instant(F.current_timestamp(), zone)
    return quotes.select(
        "moneda",
        "casa",
        "nombre",
        "compra",
        "venta",
        "fechaActualizacion",
        stamp.alias("fecha_carga"),
        F.lit(source).alias("fuente"),
        stamp.cast("date").alias("load_date"),
    )


@dataclass
class IngestQueries:
    raw: StreamingQuery
    quarantine: StreamingQuery

    def await_termination(self) -> None:
        self.raw.awaitTermination()
        self.quarantine.awaitTermination()

    def stop(self) -> None:
        self.raw.stop()
        self.quarantine.stop()


def start_ingest(
    spark: SparkSession,
    landing: str,
    raw_path: str,
    quarantine_path: str,
    checkpoint: str,
    source: str = DEFAULT_SOURCE,
    zone: str = LOCAL_ZONE,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> IngestQueries:
    """Start both queries. `available_now` processes what has landed and stops;
    otherwise they run every `processing_time`. A raw-log folder written by this
    stream carries a commit log, so batch loads must use another folder."""
    pin_utc(spark)
    use_rocksdb_state(spark)
    judged = judged_stream(read_landed(spark, landing, max_files_per_trigger))

    def _start(df: DataFrame, path: str, part: str, name: str) -> StreamingQuery:
        writer = (
            df.writeStream.format("parquet")
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .partitionBy(part)
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
        return writer.start(path)

    raw = _start(stamped_quotes(judged, source, zone), raw_path, "load_date", "raw")
    refused = judged.where(F.col("reason").isNotNull()).select("response_id", "received_at", "status", "reason", "body")
    quarantine = _start(refused, quarantine_path, "reason", "quarantine")
    return IngestQueries(raw, quarantine)
