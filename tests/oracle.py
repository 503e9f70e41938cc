"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from importlib import resources

import duckdb
import pandas as pd

TABLES = ("quote_responses", "bronze_quotes", "silver_quotes")


def load_sql(package: str, name: str) -> str:
    return resources.files(package).joinpath(f"{name}.sql").read_text()


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    table = con.sql(sql).to_arrow_table()
    return table.to_pandas(date_as_object=True)


def _cell(v):
    if v is None:
        return "NULL"
    if isinstance(v, float):
        if math.isnan(v):
            return "NULL"
        return repr(round(v, 9) + 0.0)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return "NULL"
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if v is pd.NaT or (not isinstance(v, str) and pd.isna(v)):
        return "NULL"
    if hasattr(v, "item"):
        return _cell(v.item())
    return str(v)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_cell(v) for v in rec))
    out.sort()
    return out


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()


def assert_same_rows(spark_df, tables_dir: str, sql: str) -> int:
    """Fail with a sample of differences unless both results hold the same rows."""
    left = spark_frame(spark_df)
    right = duckdb_frame(tables_dir, sql)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    cols = list(left.columns)
    a, b = rows_of(left, cols), rows_of(right, cols)
    if a != b:
        from collections import Counter

        ca, cb = Counter(a), Counter(b)
        only_spark = list((ca - cb).elements())[:5]
        only_duck = list((cb - ca).elements())[:5]
        raise AssertionError(
            f"rows differ: spark={len(a)} duckdb={len(b)}\n"
            f"columns={cols}\nonly in spark: {only_spark}\nonly in duckdb: {only_duck}"
        )
    return len(a)
