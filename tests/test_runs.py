"""Jobs run again and again over one store: nothing is loaded twice or lost."""

import datetime as dt
import os
import re
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotewise.config import RESPONSE_SCHEMA
from quotewise.operators.incremental import stored_on_dates_of
from quotewise.plans import layers, replay
from quotewise.sources import tables
from quotewise.sources.tables import QuoteStore
from tests.oracle import load_sql, rows_of, spark_frame

NOON = dt.datetime(2024, 3, 13, 12, 0)


def _store() -> QuoteStore:
    return QuoteStore(root=tempfile.mkdtemp(prefix="runs-"))


def _responses(spark, *rows):
    """Responses made up for the test, from (id, status, market, sell price, event time)."""
    body = '[{{"moneda":"USD","casa":"{}","nombre":"x","compra":1,"venta":{},"fechaActualizacion":"{}"}}]'
    return spark.createDataFrame([(i, NOON, status, body.format(*quote)) for i, status, *quote in rows], RESPONSE_SCHEMA)


def test_runs_load_only_new_responses(spark):
    store = _store()
    first = [(1, 200, "blue", 1000, "2024-03-13T12:00:00Z"), (2, 500, "blue", 1, "2024-03-13T12:00:00Z")]
    counts = layers.run_all_layers(spark, store, _responses(spark, *first), "2024-03-13T13:00:00Z")
    assert (counts.bronze, counts.silver, counts.gold, counts.rejected) == (1, 1, 1, 1)
    # Response 3 repeats today's stored prices; 4 changes them.
    later = [(3, 200, "blue", 1000, "2024-03-13T13:00:00Z"), (4, 200, "blue", 1010, "2024-03-13T13:30:00Z")]
    counts = layers.run_all_layers(spark, store, _responses(spark, *first, *later), "2024-03-13T14:00:00Z")
    assert (counts.bronze, counts.silver, counts.gold, counts.rejected) == (2, 1, 2, 0)
    counts = layers.run_all_layers(spark, store, _responses(spark, *first, *later), "2024-03-13T15:00:00Z")
    assert (counts.bronze, counts.silver, counts.gold, counts.rejected) == (0, 0, 2, 0)
    assert layers.merge_into_silver(spark, store) == 1  # the suppressed quote's key is not stored
    assert layers.merge_into_silver(spark, store) == 0


def test_scheduled_runs_match_sql_run_by_run(spark, data_root):
    tables = f"{data_root}/sf0.001"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("bronze_quotes", "silver_quotes"):
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet') LIMIT 0")
    landed = f"read_parquet('{tables}/quote_responses.parquet')"
    con.execute(f"CREATE TABLE handled AS SELECT response_id FROM {landed} LIMIT 0")
    runs = [("2024-03-13", "12:00:00", "2024-03-13 15:00:00"), ("2024-03-31", "12:00:00", "2024-03-31 15:00:00"),
            ("2024-03-31", "21:00:00", "2999-01-01 00:00:00")]
    for day, time, until in runs:
        con.execute(
            f"CREATE OR REPLACE TABLE quote_responses AS SELECT * FROM {landed} "
            f"WHERE received_at <= TIMESTAMPTZ '{until}+00' AND response_id NOT IN (SELECT response_id FROM handled)"
        )
        for target, sql in (
            ("bronze_quotes", load_sql("quotewise.plans", "loaded_bronze_rows")),
            ("silver_quotes", load_sql("quotewise.operators", "refreshed_quotes")),
        ):
            sql = sql.replace("2024-03-13 15:00:00", f"{day} {time}").replace("DATE '2024-03-13'", f"DATE '{day}'")
            con.execute(f"INSERT INTO {target} BY NAME ({sql})")
        con.execute("INSERT INTO handled SELECT response_id FROM quote_responses")
    want = con.sql(load_sql("quotewise.operators", "gold_metrics")).to_arrow_table().to_pandas(date_as_object=True)
    got = spark_frame(replay.scheduled_runs(spark, tables))
    assert len(got) > 0 and rows_of(got, list(got.columns)) == rows_of(want, list(got.columns))


def test_metrics_update_equals_rebuild(spark, data_root):
    """Putting the touched market-days in place gives the metrics of a full rebuild."""
    tables = f"{data_root}/odd"
    store = QuoteStore(_store().root, (f"{tables}/bronze_quotes.parquet",), (f"{tables}/silver_quotes.parquet",))
    layers.gold_rebuild(spark, store)
    appended, rows = layers.append_refreshed(spark, store, replay.REPLAY_NOW)
    assert 0 < rows <= layers.gold_update(spark, store, appended)
    updated = spark_frame(store.gold.read(spark))
    layers.gold_rebuild(spark, store)
    rebuilt = spark_frame(store.gold.read(spark))
    assert rows_of(updated, list(updated.columns)) == rows_of(rebuilt, list(updated.columns))


def test_updates_write_only_their_keys(spark, monkeypatch):
    monkeypatch.setattr(tables, "MERGED_UPDATES", 3)
    layer = tables.Layer(_store().root + "/metrics", StructType.fromDDL("market string, day int, price int"), versioned=True)

    def frame(*rows):
        return spark.createDataFrame(rows, "market string, day int, price int")

    def stored():
        return sorted(map(tuple, layer.read(spark).collect()), key=str)

    layer.replace(frame(("a", 1, 10), ("a", 2, 20), (None, 1, 30), (None, None, 40)))
    assert layer.update(frame(("a", 1, 11), ("b", 1, 50)), frame(("a", 1, 0), ("b", 1, 0)).select("market", "day")) == 2
    layer.update(frame((None, 1, 31)), frame((None, 1, 0), (None, None, 0)).select("market", "day"))  # one key has no new row
    expected = sorted([("a", 1, 11), ("a", 2, 20), ("b", 1, 50), (None, 1, 31)], key=str)
    assert stored() == expected and len(layer.versions(spark)) == 3 and layer.obsolete_folders(spark) == []
    broken = frame(("a", 2, 0)).withColumn("price", F.raise_error(F.lit("stopped")).cast("int"))
    with pytest.raises(Exception, match="stopped"):
        layer.update(broken, frame(("a", 2, 0)).select("market", "day"))
    assert stored() == expected
    for price in range(3):  # the last of them finds too many updates and merges them first
        layer.update(frame(("a", 1, price)), frame(("a", 1, 0)).select("market", "day"))
    assert stored() == sorted([("a", 1, 2), *expected[1:]], key=str)
    assert len(layer.versions(spark)) < 4 and len(layer.obsolete_folders(spark)) > 4
    files = layer.read(spark).inputFiles()
    assert not [f for f in files for folder in layer.obsolete_folders(spark) if f"{folder}/" in f]


def test_merge_of_recent_loads_reads_their_dates_only(spark):
    store = _store()
    old = [(1, 200, "blue", 1000, "2024-03-10T12:00:00Z")]
    layers.run_all_layers(spark, store, _responses(spark, *old), "2024-03-10T13:00:00Z")
    new = [(2, 200, "blue", 1000, "2024-03-13T12:00:00Z"), (3, 200, "blue", 1000, "2024-03-10T12:00:00Z")]
    layers.bronze_load(spark, store, _responses(spark, *new), "2024-03-13T13:00:00Z")
    only_new = store.bronze.read(spark).where("fechaActualizacion > '2024-03-12'")
    read = stored_on_dates_of(store.silver.read(spark), only_new)
    assert re.search(r"PartitionFilters: \[[^\]]*fecha", read._jdf.queryExecution().toString()) and read.count() == 0
    assert layers.merge_into_silver(spark, store, loaded_from=dt.date(2024, 3, 14)) == 0
    assert layers.merge_into_silver(spark, store, loaded_from=dt.date(2024, 3, 13)) == 1
    assert layers.merge_into_silver(spark, store) == 0


def test_failed_rebuild_leaves_the_old_metrics(spark, data_root):
    store = QuoteStore(_store().root, silver_history=(f"{data_root}/sf0.001/silver_quotes.parquet",))
    assert store.gold.read(spark) is None
    written = layers.gold_rebuild(spark, store)
    broken = store.gold.read(spark).withColumn("moneda", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        store.gold.replace(broken)
    assert store.gold.read(spark).count() == written


def test_jobs_leave_no_intermediate_tables(spark, data_root):
    tables = f"{data_root}/sf0.001"
    store = QuoteStore(_store().root, (f"{tables}/bronze_quotes.parquet",), (f"{tables}/silver_quotes.parquet",))
    layers.silver_refresh(spark, store, replay.REPLAY_NOW)
    before = set(os.listdir(_shared(spark)))
    layers.silver_refresh(spark, store, replay.REPLAY_NOW)
    layers.gold_rebuild(spark, store)
    assert set(os.listdir(_shared(spark))) == before


def _shared(spark) -> str:
    return spark.sparkContext.getCheckpointDir().removeprefix("file:")


def test_absent_layers(spark):
    store = _store()
    assert layers.gold_rebuild(spark, store) == 0
    assert store.gold.read(spark).count() == 0
    assert layers.silver_bootstrap(spark, store) == 0
    assert store.silver.read(spark) is None


def _layers_of(spark, store):
    frames = [layer.read_or_empty(spark) for layer in (store.bronze, store.silver, store.gold, store.quarantine, store.handled)]
    return [rows_of(spark_frame(df), df.columns) for df in frames]


@pytest.mark.parametrize("stops", [("bronze", "silver", "gold"), ("gold", "bronze", "silver")])
def test_stopped_runs_end_like_runs_that_never_stopped(spark, data_root, monkeypatch, stops):
    tables = f"{data_root}/odd"
    stores = []
    monkeypatch.setattr(replay, "_store", lambda *args, **kwargs: stores.append(_store()) or stores[-1])
    replay.scheduled_runs(spark, tables)
    log = {(r.run, r.stage): r.rows_written for r in replay.interrupted_runs(spark, tables, stops=stops).collect()}
    whole, stopped = stores
    assert _layers_of(spark, whole) == _layers_of(spark, stopped)
    assert log == {(r.run, r.stage): r.rows_written for r in replay.numbered_runs(whole.run_log.read(spark)).collect()}
    assert len(log) == 9 and log[3, "gold"] == stopped.gold.read(spark).count()
    assert sum(n for (_, stage), n in log.items() if stage == "bronze") == stopped.bronze.read(spark).count()


def test_a_batch_shows_up_in_all_layers_at_once(spark):
    store = _store()
    ids = spark.createDataFrame([(1,), (2,)], "response_id long")
    store.handled.append(ids)
    with store.batch(spark) as batch:
        store.handled.append(ids, batch)
        assert store.handled.read(spark).count() == 2
    assert store.handled.read(spark).count() == 4
    with pytest.raises(ValueError), store.batch(spark) as batch:
        store.handled.append(ids, batch)
        raise ValueError("stopped")
    assert store.handled.read(spark).count() == 4
