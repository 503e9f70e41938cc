import datetime as dt

import pytest

from quotewise.config import SILVER_SCHEMA
from quotewise.sources import responses
from quotewise.sources.tables import Layer, path_exists

QUOTE = '{"moneda":"USD","casa":"blue","nombre":"Blue","compra":1,"venta":2,"fechaActualizacion":"2024-03-01T12:00:00.000Z"}'

# Deliberately corrupted bodies beside sound ones.
BODIES = {
    "[{'moneda':'USD'}]": "malformed",
    f"[{QUOTE}] []": "malformed",
    f"[{QUOTE}] x]": "malformed",
    f"[{QUOTE}],[{QUOTE}]": "malformed",
    '[{"compra":NaN}]': "malformed",
    f"[{QUOTE}": "malformed",
    QUOTE: "malformed",
    '[{"color":"red"}]': "schema",
    "[]": None,
    f" \n[{QUOTE}, {QUOTE}]\t": None,
}


def test_only_json_arrays_are_accepted(spark):
    rows = [(i, dt.datetime(2024, 3, 1), 200, body) for i, body in enumerate(BODIES)]
    landed = spark.createDataFrame(rows, "response_id long, received_at timestamp, status int, body string")
    found = {r.body: r.reason for r in responses.judge_responses(landed).collect()}
    assert found == BODIES


def test_absence_is_asked_of_the_file_system_that_spark_uses(spark, tmp_path):
    assert path_exists(spark, f"{tmp_path}") and path_exists(spark, f"file:{tmp_path}")
    assert path_exists(spark, f"{tmp_path}/none") is False
    assert Layer(f"{tmp_path}/none", SILVER_SCHEMA).read(spark) is None
    with pytest.raises(Exception, match="nosuchscheme"):
        path_exists(spark, "nosuchscheme:/warehouse/quotes")
