"""Name a store's layers in the session catalog, for SQL users.

`register_store` creates the schema and one table per layer over the layer's
folder (`CREATE ... IF NOT EXISTS`, so existing ones are left alone) and
recovers the partitions written since the last call, after which
`SELECT ... FROM quotes.silver_quotes` sees every finished append. The tables of
appended layers have one more column, `batch`, that names a row's append.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from quotewise.sources.tables import BATCH, Layer, QuoteStore


def _columns_ddl(layer: Layer) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in layer.schema.fields)


def register_layer(spark: SparkSession, database: str, name: str, layer: Layer) -> str:
    """Create (if absent) a Parquet table over the layer's folder; returns its name.

    The table of a versioned layer is pointed to the version that is newest now,
    after its updates are merged into one.
    """
    table = f"{database}.{name}"
    path = (layer.merge_updates(spark) if layer.versioned else None) or layer.path
    levels = () if layer.versioned else (BATCH.name, *layer.partition_by)
    partitioned = f" PARTITIONED BY ({', '.join(levels)})" if levels else ""
    batch = "" if layer.versioned else f", `{BATCH.name}` string"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({_columns_ddl(layer)}{batch}) USING parquet{partitioned} LOCATION '{path}'"
    )
    if layer.versioned:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    if levels:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        for hidden in layer.hidden_batches(spark):  # forgets the partitions; the table is external, so no file is removed
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({BATCH.name} = '{hidden}')")
    spark.sql(f"REFRESH TABLE {table}")
    return table


def register_store(spark: SparkSession, store: QuoteStore, database: str = "quotes") -> list[str]:
    """Create the schema and the three layer tables; bring their partitions up to date."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {database} LOCATION '{store.root}/_catalog'")
    return [
        register_layer(spark, database, "bronze_quotes", store.bronze),
        register_layer(spark, database, "silver_quotes", store.silver),
        register_layer(spark, database, "gold_quotes", store.gold),
    ]
