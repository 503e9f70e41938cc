"""Memory of the Python workers that read texts."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Bytes of one Arrow batch. Texts can be long, so rows alone would not bound it.
BATCH_BYTES = 4 << 20


def in_small_batches(docs: DataFrame) -> DataFrame:
    """`docs`, with the session's Arrow batches limited to BATCH_BYTES, beside their limit in rows."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return docs


def unused_name(docs: DataFrame, name: str) -> str:
    """`name`, with underscores added until no column of `docs` is called so."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name
