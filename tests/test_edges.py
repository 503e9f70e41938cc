"""Edge values of the column functions, the cleaning and the response checks.

All rows here are made up for the test.
"""

import datetime as dt

from pyspark.sql import functions as F

from quotewise.config import BRONZE_SCHEMA, RESPONSE_SCHEMA
from quotewise.functions import local_date, local_time_of_day, normalize_currency, normalize_market, round_cents
from quotewise.operators.cleaning import clean_quotes
from quotewise.operators.metrics import gold_metrics
from quotewise.sources.responses import ingest_json, rejected_responses, response_gate

UTC = dt.timezone.utc


def test_round_half_even_on_scaled_double(spark):
    df = spark.createDataFrame([(0.125,), (0.025,), (1.015,), (2.675,), (-0.004,), (None,)], "x double")
    got = [r.y for r in df.select(round_cents("x").alias("y")).collect()]
    assert got[:5] == [0.12, 0.02, 1.01, 2.68, 0.0]
    assert str(got[4]) == "0.0"
    assert got[5] is None


def test_name_normalisation(spark):
    names = ["\tblue\n", " Blue　", "ContadoConLiqui", " contadoconliqui2", " OFICIAL\r\n", None, ""]
    df = spark.createDataFrame([(n,) for n in names], "c string")
    got = [r.m for r in df.select(normalize_market("c").alias("m")).collect()]
    assert got == ["blue", "blue", "ccl", "contadoconliqui2", "oficial", None, ""]
    cur = spark.createDataFrame([("\tusd ",), (" Eur ",)], "c string")
    assert [r.m for r in cur.select(normalize_currency("c").alias("m")).collect()] == ["USD", "EUR"]


def test_local_date_and_time(spark):
    times = [dt.datetime(2024, 1, 16, 2, 59, 59, tzinfo=UTC), dt.datetime(2024, 1, 16, 3, 0, tzinfo=UTC),
             dt.datetime(2008, 1, 15, 2, 30, tzinfo=UTC), None]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp")
    rows = df.select(local_date("t").alias("d"), local_time_of_day("t").alias("h")).collect()
    assert [(r.d, r.h) for r in rows] == [
        (dt.date(2024, 1, 15), "23:59:59.000000"),
        (dt.date(2024, 1, 16), "00:00:00.000000"),
        (dt.date(2008, 1, 15), "00:30:00.000000"),
        (None, None),
    ]


def _bronze(spark, rows):
    load = dt.datetime(2024, 1, 15, 12)
    full = [(m, c, "n", b, s, e, load + dt.timedelta(minutes=i), "t", load.date()) for i, (m, c, b, s, e) in enumerate(rows)]
    return spark.createDataFrame(full, BRONZE_SCHEMA)


def test_cleaning_edges(spark):
    e1 = dt.datetime(2024, 1, 15, 13, tzinfo=UTC)
    e2 = dt.datetime(2024, 1, 15, 14, tzinfo=UTC)
    rows = [
        ("USD", "blue", None, 10.0, e1),          # missing price: the next copy survives
        ("USD", "blue", 9.0, 10.0, e1),
        ("USD", "blue", 8.0, 11.0, e1),           # a later copy of the same key
        ("USD", "bolsa", float("nan"), 5.0, e1),  # NaN counts as missing
        ("USD", None, 1.0, 2.0, e1),
        ("USD", None, 1.5, 2.5, e2),
        ("USD", "cripto", 0.0, 0.0, e1),          # zero prices stay
        ("USD", "tarjeta", 12.0, 11.0, e1),       # crossed prices stay
    ]
    cleaned = clean_quotes(_bronze(spark, rows))
    got = sorted((r.tipo_dolar or "", r.compra, r.venta) for r in cleaned.collect())
    assert got == [("", 1.0, 2.0), ("", 1.5, 2.5), ("blue", 9.0, 10.0), ("cripto", 0.0, 0.0), ("tarjeta", 12.0, 11.0)]
    gold = {(r.tipo_dolar, r.compra): r for r in gold_metrics(cleaned).collect()}
    assert gold[(None, 1.5)].venta_anterior is None and gold[(None, 1.0)].venta_anterior is None
    zero = gold[("cripto", 0.0)]
    assert zero.spread_porcentual is None and zero.spread == 0.0


def test_lag_crosses_currencies_of_a_market(spark):
    rows = [("USD", "blue", 1.0, 2.0, dt.datetime(2024, 1, 15, 13, tzinfo=UTC)),
            ("EUR", "blue", 3.0, 4.0, dt.datetime(2024, 1, 15, 14, tzinfo=UTC))]
    gold = {r.moneda: r for r in gold_metrics(clean_quotes(_bronze(spark, rows))).collect()}
    assert gold["EUR"].venta_anterior == 2.0 and gold["USD"].venta_anterior is None


def test_response_checks(spark):
    received = dt.datetime(2024, 1, 15, 12, tzinfo=UTC)
    ok = '{"moneda":"USD","casa":" Blue ","nombre":"Blue","compra":980,"venta":"10.5","fechaActualizacion":"2024-01-15T10:00:00.000-03:00"}'
    bodies = [
        (1, 200, f"[{ok}]"),
        (2, 200, "[]"),
        (3, 200, '[{"moneda":"USD"}]'),
        (4, 200, '[{"moneda":"USD","extra":1}]'),
        (5, 200, '[{"moneda":"USD","compra":"1,5"}]'),
        (6, 200, '[{"moneda":"USD","fechaActualizacion":"2024-01-15 10:00"}]'),
        (7, 200, '[{"moneda":"USD"'),
        (8, 200, '{"moneda":"USD"}'),
        (9, 200, None),
        (10, 200, ""),
        (11, 200, "[1, 2]"),
        (12, 204, None),
        (13, 404, '{"error":"not found"}'),
        (14, 500, "[]"),
        (1, 200, f"[{ok}]"),  # the first response landed twice
        (15, 200, "[null]"),
        (16, 200, "[{}] trailing"),
    ]
    df = spark.createDataFrame([(i, received, s, b) for i, s, b in bodies], RESPONSE_SCHEMA)
    reasons = {r.response_id: r.reason for r in rejected_responses(df).collect()}
    assert reasons == {4: "schema", 5: "schema", 6: "schema", 7: "malformed", 8: "malformed", 9: "malformed",
                       10: "malformed", 11: "malformed", 12: "status", 13: "status", 14: "status",
                       15: "malformed", 16: "malformed"}
    assert sorted(r.response_id for r in response_gate(df).collect()) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 15, 16]
    quotes = ingest_json(df).orderBy("response_id").collect()
    assert [q.response_id for q in quotes] == [1, 3]
    first = quotes[0]
    assert (first.casa, first.compra, first.venta) == (" Blue ", 980.0, 10.5)
    assert first.fechaActualizacion.astimezone(UTC) == dt.datetime(2024, 1, 15, 13, tzinfo=UTC)
    assert quotes[1].casa is None and quotes[1].compra is None
