"""Join helpers: NULL-safe key conditions, written intermediates and broadcasts behind a size check."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quotewise.session import fresh_folder

# Largest side, in rows, that a join may broadcast after a runtime check.
BROADCAST_ROW_LIMIT = 2_000_000


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str], right_prefix: str) -> Column:
    """Equality of `keys` with NULL matching NULL; the right side's keys carry a prefix."""
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(right[f"{right_prefix}{k}"])
        cond = part if cond is None else cond & part
    return cond


# Folders written inside the innermost `temporary_tables` block, if there is one.
_temporary: ContextVar[list[str] | None] = ContextVar("temporary_tables", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete, at the end of the block, the tables that `materialize` wrote in it.

    For jobs that have written their result by then; a lazy result that still
    reads an intermediate must leave the block unused.
    """
    folders: list[str] = []
    token = _temporary.set(folders)
    try:
        yield
    finally:
        _temporary.reset(token)
        for folder in folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def materialize(spark: SparkSession, df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Write `df` to a fresh folder under the shared checkpoint folder and read it back.

    Cuts the lineage, so the result survives lost executors and is not
    recomputed; it also fixes the rows before a job appends to a table that
    `df` was read from. Returns the rows read back and their number, counted
    during the write.
    """
    path = fresh_folder(spark, label)
    if (folders := _temporary.get()) is not None:
        folders.append(path)
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path), int(obs.get["rows"])


def checked_broadcast(df: DataFrame, rows: int, limit: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, bool]:
    """Mark a materialised side of `rows` rows for broadcast only if `rows <= limit`.

    Beyond the limit the side is left to a shuffle join, where adaptive
    execution splits skewed partitions. Returns the side and whether it is
    broadcast.
    """
    if rows <= limit:
        return F.broadcast(df), True
    return df, False
