"""The quote layers as Parquet tables.

A layer is a folder the jobs append to or whose rows they replace plus, optionally,
read-only Parquet paths holding earlier rows of the same layer, such as a
snapshot delivered by another system. Reading a layer unions them all in the
layer's column order. Writes report the number of rows written through an
`Observation`, so counting costs no extra pass.

Every append is a batch, a folder `batch=<id>` inside the layer's. The layers of a
store share a folder of unfinished batches: a batch named there is left out by
readers. So what a job appends to several layers under one batch shows up in all
of them at once, or not at all if the job breaks off (`QuoteStore.batch`).
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from quotewise.config import BRONZE_SCHEMA, GOLD_SCHEMA, RESPONSE_SCHEMA, SILVER_SCHEMA


_GLOB = set("*?[{")
# Updates of a versioned layer that readers put together before they are merged.
MERGED_UPDATES = 24


def path_exists(spark: SparkSession, path: str) -> bool | None:
    """Whether `path` exists on the file system that Spark resolves it to; None for a glob.

    A path without a scheme lies on the session's default file system. A file
    system that cannot be asked raises its error: only a confirmed absence counts.
    """
    if _GLOB & set(path):
        return None
    files, hadoop = file_system(spark, path)
    return files.exists(hadoop)


def file_system(spark: SparkSession, path: str) -> tuple:
    """The file system that Spark resolves `path` to, and the path as it takes it."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), hadoop


def new_batch_id() -> str:
    """An id that sorts by time."""
    return f"{time.time_ns():020d}"


def read_parquet_if_exists(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet data at `path` in `schema`'s column order, or None if the path is absent."""
    if path_exists(spark, path) is False:
        return None
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


@dataclass(frozen=True)
class Layer:
    """One table: the folder written by jobs plus read-only history paths.

    A `versioned` layer is replaced as a whole, or updated where some keys have
    new rows. Either is a new folder inside the layer's, a version. Readers take
    the newest complete replacement and the updates since, so the old rows stay
    readable until the new ones are all written, and after a failure. Versions
    before that replacement are left for the owner of the storage to remove
    (`obsolete_folders`).
    """

    path: str
    schema: T.StructType
    partition_by: tuple[str, ...] = ()
    history: tuple[str, ...] = field(default=())
    cluster_by: tuple[str, ...] = ()
    versioned: bool = False
    unfinished: str | None = None

    @property
    def _replaced(self) -> str:
        """The folder that holds, for every update, the keys whose earlier rows it replaces."""
        return f"{self.path}_replaced_keys"

    def versions(self, spark: SparkSession) -> list[str]:
        """The versions that make up a versioned layer now: a replacement, then the updates since."""
        current: list[str] = []
        for name in reversed(_folders(spark, self.path)):
            if path_exists(spark, f"{self.path}/{name}/_SUCCESS"):
                current.insert(0, name)
                if not path_exists(spark, f"{self._replaced}/{name}"):
                    break
        return current

    def obsolete_folders(self, spark: SparkSession) -> list[str]:
        """Folders of a versioned layer that no reader opens from now on.

        They can be removed once the jobs that began before the newest replacement have ended.
        """
        current = self.versions(spark)
        places = [(place, name) for place in (self.path, self._replaced) for name in _folders(spark, place)]
        return [f"{place}/{name}" for place, name in places if current and name < current[0]]

    def _current_version(self, spark: SparkSession) -> DataFrame | None:
        """The rows of a versioned layer, each update's in place of the earlier ones with its keys."""
        current = self.versions(spark)
        parts = [spark.read.schema(self.schema).parquet(f"{self.path}/{v}").withColumn("_version", F.lit(v)) for v in current]
        if len(parts) < 2:
            return parts[0].drop("_version") if parts else None
        updates = [v for v in current if path_exists(spark, f"{self._replaced}/{v}")]
        keys = reduce(
            DataFrame.unionByName,
            [spark.read.parquet(f"{self._replaced}/{v}").withColumn("_since", F.lit(v)) for v in updates],
        )
        names = [c for c in keys.columns if c != "_since"]
        newest = keys.groupBy(*[F.col(c).alias(f"_k_{c}") for c in names]).agg(F.max("_since").alias("_since"))
        rows = reduce(DataFrame.unionByName, parts)
        same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in names])
        outdated = same & (F.col("_version") < F.col("_since"))
        return rows.join(newest, outdated, "left_anti").drop("_version")

    def read(self, spark: SparkSession) -> DataFrame | None:
        """All rows of the layer, or None when neither the folder nor any history exists."""
        parts = [read_parquet_if_exists(spark, p, self.schema) for p in self.history]
        parts = [p for p in (*parts, self._own_rows(spark)) if p is not None]
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def _own_rows(self, spark: SparkSession) -> DataFrame | None:
        """The rows in the layer's folder, without those of unfinished batches."""
        if self.versioned:
            return self._current_version(spark)
        hidden = self.hidden_batches(spark)
        if not hidden:
            return read_parquet_if_exists(spark, self.path, self.schema)
        rows = read_parquet_if_exists(spark, self.path, T.StructType([*self.schema.fields, BATCH]))
        return None if rows is None else rows.where(~F.coalesce(F.col(BATCH.name).isin(hidden), F.lit(False))).drop(BATCH.name)

    def hidden_batches(self, spark: SparkSession) -> list[str]:
        """Ids of the unfinished batches, one for each job that runs now or has broken off."""
        if not self.unfinished or not path_exists(spark, self.unfinished):
            return []
        files, folder = file_system(spark, self.unfinished)
        return [f.getPath().getName() for f in files.listStatus(folder)]

    def read_or_empty(self, spark: SparkSession) -> DataFrame:
        df = self.read(spark)
        return df if df is not None else empty_frame(spark, self.schema)

    def exists(self, spark: SparkSession) -> bool:
        return self.read(spark) is not None

    def ensure(self, spark: SparkSession) -> bool:
        """Create the table folder, empty and partitioned, if absent. True if it was created."""
        if read_parquet_if_exists(spark, self.path, self.schema) is not None:
            return False
        writer = empty_frame(spark, self.schema).write.mode("append")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(self.path)
        return True

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Range-partition a write on the partition columns then `cluster_by`, if set.

        Each task then holds a contiguous range, so a folder gets few files and
        their min/max statistics prune reads of one day or market;
        the trailing fine-grained columns let a busy (day, market) span several
        tasks instead of one.
        """
        df = df.select(*self.schema.fieldNames())
        if not self.cluster_by:
            return df
        return df.repartitionByRange(*self.partition_by, *self.cluster_by)

    def append(self, df: DataFrame, batch: str | None = None) -> int:
        """Append rows, partitioned as the layer is; returns the number of rows written.

        Without a `batch`, the rows are one of their own and show up once all are written.
        """
        return _write(self._clustered(df), f"{self.path}/{BATCH.name}={batch or new_batch_id()}", "append", self.partition_by)

    def replace(self, df: DataFrame) -> int:
        """Make these rows the versioned layer's new version; returns the number of rows written."""
        return _write(self._clustered(df), f"{self.path}/{new_batch_id()}", "errorifexists", self.partition_by)

    def update(self, df: DataFrame, keys: DataFrame) -> int:
        """Put these rows in place of a versioned layer's rows with the same `keys`; returns the number of rows written.

        `keys` has some columns of the layer, NULL matching NULL, the same ones in
        every update. Nothing else is written again. After MERGED_UPDATES updates,
        the layer is first written as one version, so that reading stays fast.
        """
        if len(self.versions(df.sparkSession)) > MERGED_UPDATES:
            self.merge_updates(df.sparkSession)
        version = new_batch_id()
        keys.write.parquet(f"{self._replaced}/{version}")
        return _write(self._clustered(df), f"{self.path}/{version}", "errorifexists", self.partition_by)

    def merge_updates(self, spark: SparkSession) -> str | None:
        """Write a versioned layer with updates as one version; returns the folder of its rows, None if it has none."""
        if len(self.versions(spark)) > 1:
            self.replace(self._current_version(spark))
        current = self.versions(spark)
        return f"{self.path}/{current[0]}" if current else None


def _folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in `path`, in order; none if it is absent."""
    if not path_exists(spark, path):
        return []
    files, folder = file_system(spark, path)
    return sorted(f.getPath().getName() for f in files.listStatus(folder) if f.isDirectory())


def _write(df: DataFrame, path: str, mode: str, partition_by: Sequence[str]) -> int:
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


# The folder level that names the batch of a row; not a column of any layer.
BATCH = T.StructField("batch", T.StringType())

QUARANTINE_SCHEMA = T.StructType([*RESPONSE_SCHEMA.fields, T.StructField("reason", T.StringType())])
RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_at", T.TimestampType()),
        T.StructField("stage", T.StringType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)
HANDLED_SCHEMA = T.StructType([T.StructField("response_id", T.LongType())])

# Order of cleaned rows within a date folder: by market, currency and event time.
SILVER_CLUSTER = ("tipo_dolar", "moneda", "fechaActualizacion")


@dataclass(frozen=True)
class QuoteStore:
    """The namespace of one pipeline: raw log, cleaned layer, metrics and quarantine."""

    root: str
    bronze_history: tuple[str, ...] = ()
    silver_history: tuple[str, ...] = ()

    @property
    def _unfinished(self) -> str:
        return f"{self.root}/unfinished_batches"

    @contextmanager
    def batch(self, spark: SparkSession) -> Iterator[str]:
        """A batch id for appends to several layers, which readers see together when the block ends.

        If the block fails or the job dies, they are never seen. The marker that hides
        them is then left behind, with the rows.
        """
        name = new_batch_id()
        files, marker = file_system(spark, f"{self._unfinished}/{name}")
        files.create(marker, False).close()
        yield name
        files.delete(marker, False)

    @property
    def bronze(self) -> Layer:
        # A raw load is one load day, so its rows need no clustering.
        return Layer(f"{self.root}/bronze_quotes", BRONZE_SCHEMA, ("load_date",), self.bronze_history, unfinished=self._unfinished)

    @property
    def silver(self) -> Layer:
        return Layer(
            f"{self.root}/silver_quotes",
            SILVER_SCHEMA,
            ("fecha",),
            self.silver_history,
            SILVER_CLUSTER,
            unfinished=self._unfinished,
        )

    @property
    def gold(self) -> Layer:
        return Layer(f"{self.root}/gold_quotes", GOLD_SCHEMA, cluster_by=("fecha", "tipo_dolar", "hora"), versioned=True)

    @property
    def handled(self) -> Layer:
        """Ids of the landed responses that earlier raw loads loaded or refused."""
        return Layer(f"{self.root}/handled_responses", HANDLED_SCHEMA, unfinished=self._unfinished)

    @property
    def quarantine(self) -> Layer:
        """Refused responses with their bodies and the reason."""
        return Layer(f"{self.root}/quarantine", QUARANTINE_SCHEMA, ("reason",), unfinished=self._unfinished)

    @property
    def run_log(self) -> Layer:
        """What each stage of each run wrote, in one row an attempt that finished."""
        return Layer(f"{self.root}/run_log", RUN_LOG_SCHEMA, unfinished=self._unfinished)
