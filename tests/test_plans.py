"""Physical plans: pushdown, pruning, partial aggregation, broadcasts, no Python."""

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from quotewise.operators import incremental, metrics, reports
from quotewise.operators.cleaning import clean_quotes
from quotewise.operators.series import range_boundaries
from quotewise.plans import replay


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_incremental_scan_pushes_mark_and_day_bound(spark, data_root):
    bronze = replay.read_bronze(spark, f"{data_root}/sf0.001")
    plan = _plan(incremental.incremental_scan(bronze, dt.datetime(2024, 3, 13, 12, 0)))
    assert "PushedFilters" in plan
    assert "GreaterThan(fecha_carga" in plan
    assert "GreaterThanOrEqual(load_date" in plan


def test_cleaning_dedups_with_partial_aggregate(spark, data_root):
    bronze = replay.read_bronze(spark, f"{data_root}/sf0.001")
    plan = _plan(clean_quotes(bronze))
    assert "partial_min_by" in plan
    assert "Window" not in plan
    assert "ReadSchema" in plan and "nombre" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_gold_broadcasts_daily_close_and_stays_on_jvm(spark, data_root):
    silver = replay.read_silver(spark, f"{data_root}/sf0.001")
    plan = _plan(metrics.gold_metrics(silver))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "partial_max_by" in plan


def test_reports_prune_columns(spark, data_root):
    silver = replay.read_silver(spark, f"{data_root}/sf0.001")
    plan = _plan(metrics.daily_benchmark_close(silver))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "fecha_carga" not in read_schema and "fechaActualizacion" not in read_schema
    assert "EqualTo(tipo_dolar,oficial)" in plan
    history = _plan(reports.price_history(silver))
    assert "partial_max_by" in history and "Window" not in history


def test_series_window_is_not_keyed_by_market_alone(spark, data_root):
    """The rows are shuffled by market and range; only the boundaries between
    ranges are shuffled by market alone."""
    silver = replay.read_silver(spark, f"{data_root}/sf0.001")
    plan = _plan(metrics.gold_metrics(silver))
    shuffles = [line.split("hashpartitioning(")[1] for line in plan.splitlines() if "hashpartitioning(" in line]
    assert any("tipo_dolar" in keys and "_range" in keys for keys in shuffles)
    assert not any("tipo_dolar" in keys and "_range" not in keys for keys in shuffles)


def test_series_boundaries_grow_with_markets_and_ranges(spark, data_root):
    silver = replay.read_silver(spark, f"{data_root}/sf0.01")
    ranged = silver.repartitionByRange(8, "tipo_dolar", "fecha", "hora").withColumn("_range", F.spark_partition_id())
    markets = silver.select("tipo_dolar").distinct().count()
    assert range_boundaries(ranged, "tipo_dolar").count() <= markets + 8
