"""Stream jobs: restart safety, brute-force equivalence and dedup guarantees."""

import datetime as dt
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotewise.config import BRONZE_SCHEMA, RESPONSE_SCHEMA, SILVER_SCHEMA
from quotewise.operators.cleaning import clean_quotes, clean_without_dedup
from quotewise.plans import replay
from quotewise.plans.layers import bronze_rows
from quotewise.streaming import ingest, jobs, refresh, stateful
from quotewise.sources.tables import Layer


def _key_rows(df, columns):
    return sorted(tuple("NULL" if pd.isna(v) else str(v) for v in row) for row in df[columns].itertuples(index=False))


def test_ingest_restart_loads_each_response_once(spark, data_root):
    responses = replay.read_responses(spark, f"{data_root}/sf0.001")
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="ingest-")
    ordered = responses.orderBy("received_at", "response_id")
    pdf = ordered.toPandas()
    thirds = [pdf.iloc[: len(pdf) // 3], pdf.iloc[len(pdf) // 3 : 2 * len(pdf) // 3], pdf.iloc[2 * len(pdf) // 3 :]]
    # a response that lands a second time, in a later file
    thirds[2] = pd.concat([thirds[2], pdf.iloc[:1]])

    def land(i):
        spark.createDataFrame(thirds[i], RESPONSE_SCHEMA).coalesce(1).write.parquet(f"{landing}/part-{i}")

    def run():
        q = ingest.start_ingest(
            spark, f"{landing}/*", f"{out}/raw", f"{out}/quarantine", f"{out}/ck", max_files_per_trigger=1
        )
        q.await_termination()

    land(0)
    land(1)
    run()
    land(2)
    run()
    run()

    got = spark.read.schema(BRONZE_SCHEMA).parquet(f"{out}/raw").drop("fecha_carga", "load_date").toPandas()
    expected = bronze_rows(responses, "2024-03-13T18:00:00Z").drop("fecha_carga", "load_date").toPandas()
    cols = list(expected.columns)
    assert _key_rows(got, cols) == _key_rows(expected, cols)
    stamps = spark.read.schema(BRONZE_SCHEMA).parquet(f"{out}/raw").select("fecha_carga", "load_date").distinct()
    assert stamps.where(F.to_date("fecha_carga") != F.col("load_date")).count() == 0
    quarantined = spark.read.parquet(f"{out}/quarantine").select("response_id").distinct().count()
    assert quarantined == replay.rejected_responses(spark, f"{data_root}/sf0.001").count()


def _changes_only_by_hand(cleaned: pd.DataFrame) -> pd.DataFrame:
    """The changes-only rule applied row by row, per (market, currency, day)."""
    kept = []
    order = ["fecha_carga", "fechaActualizacion", "compra", "venta"]
    keys = ["tipo_dolar", "moneda", "fecha"]
    for _, group in cleaned.groupby(keys, dropna=False, sort=False):
        state = None
        for _, row in group.sort_values(order, na_position="last", kind="mergesort").iterrows():
            if pd.isna(row["fechaActualizacion"]):
                kept.append(row)
            elif state is None:
                kept.append(row)
                state = row
            elif row["fechaActualizacion"] > state["fechaActualizacion"]:
                if row["compra"] != state["compra"] or row["venta"] != state["venta"]:
                    kept.append(row)
                    state = row
            else:
                kept.append(row)
    return pd.DataFrame(kept, columns=cleaned.columns)


def test_changes_only_matches_row_by_row_rule(spark, data_root):
    for folder in ("sf0.001", "odd"):
        tables = f"{data_root}/{folder}"
        got = jobs.stream_changes_only(spark, tables).toPandas()
        cleaned = clean_quotes(replay.read_bronze(spark, tables)).toPandas()
        expected = _changes_only_by_hand(cleaned)
        cols = SILVER_SCHEMA.fieldNames()
        assert _key_rows(got, cols) == _key_rows(expected, cols), folder


def test_stream_dedup_keeps_every_key_and_spaces_repeats(spark, data_root):
    tables = f"{data_root}/odd"
    got = jobs.stream_dedup(spark, tables).toPandas()
    cleaned = clean_without_dedup(replay.read_bronze(spark, tables)).toPandas()
    key = ["tipo_dolar", "moneda", "fechaActualizacion"]
    assert set(_key_rows(got, key)) == set(_key_rows(cleaned, key))
    for _, group in got.groupby(key, dropna=False):
        loads = group["fecha_carga"].sort_values()
        assert (loads.diff().dropna() > pd.Timedelta(hours=24)).all()


def test_stream_dedup_state_spans_micro_batches(spark):
    folder = tempfile.mkdtemp(prefix="dedup-")
    t0 = dt.datetime(2024, 3, 1, 12, 0)
    base = dict(moneda="USD", casa="blue", nombre="Blue", compra=1.0, venta=2.0, fuente="t", load_date=t0.date())
    event = dt.datetime(2024, 3, 1, 14, 0, tzinfo=dt.timezone.utc)
    batches = [
        [dict(base, fechaActualizacion=event, fecha_carga=t0)],
        [dict(base, fechaActualizacion=event, fecha_carga=t0 + dt.timedelta(hours=1))],
        [dict(base, fechaActualizacion=event, fecha_carga=t0 + dt.timedelta(hours=30))],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(pd.DataFrame(rows)[BRONZE_SCHEMA.fieldNames()], BRONZE_SCHEMA).write.parquet(
            f"{folder}/in/{i}"
        )
    raw = refresh.read_raw_stream(spark, f"{folder}/in/*", max_files_per_trigger=1)
    q = (
        stateful.stream_dedup(clean_without_dedup(raw))
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{folder}/ck")
        .trigger(availableNow=True)
        .start(f"{folder}/out")
    )
    q.awaitTermination()
    loads = sorted(r.fecha_carga for r in spark.read.schema(SILVER_SCHEMA).parquet(f"{folder}/out").collect())
    assert loads[0] == t0
    assert all(b - a > dt.timedelta(hours=24) for a, b in zip(loads, loads[1:]))


def test_stream_refresh_equals_batch_refresh_and_replays_nothing(spark, data_root):
    tables = f"{data_root}/sf0.001"
    streamed = jobs.stream_silver_refresh(spark, tables).toPandas()
    batch = replay.silver_refresh(spark, tables).toPandas()
    cols = SILVER_SCHEMA.fieldNames()
    assert _key_rows(streamed, cols) == _key_rows(batch, cols)

    root = tempfile.mkdtemp(prefix="refresh-")
    silver = Layer(f"{root}/silver", SILVER_SCHEMA, ("fecha",), (f"{tables}/silver_quotes.parquet",))
    bronze = replay.read_bronze(spark, tables)
    mark = refresh.starting_mark(spark, silver, f"{root}/ck")
    first, again = (refresh.refresh_batch(spark, bronze, silver, replay.REPLAY_NOW, mark, f"{root}/batch") for _ in range(2))
    assert first == len(batch)
    assert again == 0


def test_stream_refresh_over_many_batches_appends_each_row_once(spark, data_root):
    tables = f"{data_root}/sf0.001"
    root = tempfile.mkdtemp(prefix="refresh-many-")
    bronze = replay.read_bronze(spark, tables)
    mark = spark.read.parquet(f"{tables}/silver_quotes.parquet").agg(F.max("fecha_carga")).first()[0]
    days = sorted(r.load_date for r in bronze.select("load_date").distinct().collect())
    late_days = [d for d in days if d >= mark.date()]
    for i, day in enumerate(late_days):
        bronze.where(F.col("load_date") == day).coalesce(1).write.parquet(f"{root}/raw/{i:03d}")
    silver = Layer(f"{root}/silver", SILVER_SCHEMA, ("fecha",), (f"{tables}/silver_quotes.parquet",))

    def run():
        q = refresh.start_refresh(
            spark, f"{root}/raw/*", silver, f"{root}/ck", replay.REPLAY_NOW, max_files_per_trigger=1
        )
        q.awaitTermination()

    run()
    first = spark.read.schema(SILVER_SCHEMA).parquet(silver.path).count()
    run()
    appended = spark.read.schema(SILVER_SCHEMA).parquet(silver.path)
    assert appended.count() == first > 0
    key = ["tipo_dolar", "moneda", "fechaActualizacion", "fecha_carga"]
    assert appended.groupBy(*key).count().where("count > 1").count() == 0
    assert appended.where(F.col("fecha_carga") <= F.lit(mark)).count() == 0


def _log_in_files(spark, folder, files):
    """Write made-up raw rows, given as (market, event time, load time), one file a list."""
    for i, rows in enumerate(files):
        full = [
            dict(moneda="USD", casa=m, nombre=m, compra=1.0, venta=2.0, fuente="t", load_date=load.date(), fecha_carga=load, fechaActualizacion=event)
            for m, event, load in rows
        ]
        table = pd.DataFrame(full)[BRONZE_SCHEMA.fieldNames()]
        spark.createDataFrame(table, BRONZE_SCHEMA).coalesce(1).write.parquet(f"{folder}/in/{i}")
    return f"{folder}/in/*"


def test_stream_refresh_keeps_cut_polls_and_late_loads(spark):
    folder = tempfile.mkdtemp(prefix="refresh-cut-")
    load, event = dt.datetime(2024, 3, 5, 12, 0), dt.datetime(2024, 3, 1, 14, 0, tzinfo=dt.timezone.utc)
    files = [[("blue", event, load)], [("bolsa", event, load)], [("cripto", event, load - dt.timedelta(hours=40))]]
    source = _log_in_files(spark, folder, files)
    silver = Layer(f"{folder}/silver", SILVER_SCHEMA, ("fecha",))
    for _ in range(2):
        refresh.start_refresh(spark, source, silver, f"{folder}/ck", replay.REPLAY_NOW, max_files_per_trigger=1).awaitTermination()
        assert sorted(r.tipo_dolar for r in silver.read(spark).collect()) == ["blue", "bolsa", "cripto"]


def _stream_files(spark, operator, folder, source):
    raw = refresh.read_raw_stream(spark, source, max_files_per_trigger=1)
    jobs._run_to_file(operator(clean_without_dedup(raw)), f"{folder}/out", f"{folder}/ck")
    return spark.read.schema(SILVER_SCHEMA).parquet(f"{folder}/out").collect()


def test_stream_dedup_passes_on_late_loads(spark):
    folder = tempfile.mkdtemp(prefix="dedup-late-")
    load, event = dt.datetime(2024, 3, 5, 12, 0), dt.datetime(2024, 3, 1, 14, 0, tzinfo=dt.timezone.utc)
    late = load - dt.timedelta(hours=41)
    source = _log_in_files(spark, folder, [[("blue", event, load)], [("bolsa", event, load)], [("cripto", event, late)]])
    found = _stream_files(spark, stateful.stream_dedup, folder, source)
    assert sorted(r.tipo_dolar for r in found) == ["blue", "bolsa", "cripto"]


def test_a_stale_quote_polled_for_days_passes_once(spark):
    folder = tempfile.mkdtemp(prefix="changes-stale-")
    event = dt.datetime(2024, 3, 1, 14, 0, tzinfo=dt.timezone.utc)
    source = _log_in_files(spark, folder, [[("blue", event, dt.datetime(2024, 3, 2 + 2 * d, 12, 0))] for d in range(5)])
    assert len(_stream_files(spark, stateful.stream_changes_only, folder, source)) == 1


@pytest.mark.parametrize("operator", [stateful.stream_changes_only, stateful.stream_dedup])
def test_streams_pass_on_loads_of_any_lateness(spark, operator):
    folder = tempfile.mkdtemp(prefix="late-")
    load, event = dt.datetime(2024, 3, 15, 12, 0), dt.datetime(2024, 3, 1, 14, 0, tzinfo=dt.timezone.utc)
    late = {f"m{hours}": load - dt.timedelta(hours=hours) for hours in (0, 0.5, 41, 80, 300)}
    source = _log_in_files(spark, folder, [[(market, event, at)] for market, at in late.items()])
    for _ in range(2):  # the second run resumes from the checkpoint and adds nothing
        found = _stream_files(spark, operator, folder, source)
        assert sorted(r.tipo_dolar for r in found) == sorted(late)


def test_a_day_of_many_series_has_few_states(spark):
    folder = tempfile.mkdtemp(prefix="changes-many-")
    load, event = dt.datetime(2024, 3, 1, 12, 0), dt.datetime(2024, 3, 1, 14, 0, tzinfo=dt.timezone.utc)
    hour = dt.timedelta(hours=1)
    source = _log_in_files(spark, folder, [[(f"m{n}", event + k * hour, load + k * hour) for n in range(300)] for k in range(2)])
    raw = refresh.read_raw_stream(spark, source, max_files_per_trigger=1)
    changes = stateful.stream_changes_only(clean_without_dedup(raw)).writeStream.format("parquet")
    query = changes.option("checkpointLocation", f"{folder}/ck").trigger(availableNow=True).start(f"{folder}/out")
    query.awaitTermination()
    found = spark.read.schema(SILVER_SCHEMA).parquet(f"{folder}/out").collect()
    assert sorted(r.tipo_dolar for r in found) == sorted(f"m{n}" for n in range(300))
    assert {r.fechaActualizacion.hour for r in found} == {found[0].fechaActualizacion.hour}
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) <= stateful.DAY_GROUPS


def test_changes_only_is_the_same_over_many_batches(spark, data_root):
    folder = tempfile.mkdtemp(prefix="changes-batches-")
    bronze = replay.read_bronze(spark, f"{data_root}/odd")
    days = [r.load_date for r in bronze.select("load_date").sort("load_date").collect()]
    first, second = days[len(days) // 3], days[2 * len(days) // 3]
    day = F.col("load_date")
    for n, part in enumerate([day <= first, (day > first) & (day <= second), day > second]):
        bronze.where(part).coalesce(1).write.parquet(f"{folder}/in/{n}")
    _stream_files(spark, stateful.stream_changes_only, folder, f"{folder}/in/*")
    found = spark.read.schema(SILVER_SCHEMA).parquet(f"{folder}/out").toPandas()
    expected = _changes_only_by_hand(clean_quotes(bronze).toPandas())
    cols = SILVER_SCHEMA.fieldNames()
    assert _key_rows(found, cols) == _key_rows(expected, cols)
