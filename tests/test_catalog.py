"""A full run named in the session catalog: SQL sees every layer's rows."""

import tempfile

from quotewise.plans import layers, replay
from quotewise.sources.catalog import register_store
from quotewise.sources.tables import QuoteStore


def test_run_registers_layers(spark, data_root):
    tables = f"{data_root}/sf0.001"
    store = QuoteStore(root=tempfile.mkdtemp(prefix="catalog-"))
    counts = layers.run_all_layers(
        spark, store, replay.read_responses(spark, tables), replay.REPLAY_NOW, database="quotes_test"
    )
    assert spark.table("quotes_test.bronze_quotes").count() == counts.bronze
    assert spark.table("quotes_test.silver_quotes").count() == counts.silver
    assert spark.table("quotes_test.gold_quotes").count() == counts.gold
    again = layers.run_all_layers(spark, store, replay.read_responses(spark, tables), "2024-03-13T19:00:00Z")
    assert (again.bronze, again.silver, again.rejected) == (0, 0, 0)
    register_store(spark, store, "quotes_test")
    assert spark.table("quotes_test.bronze_quotes").count() == counts.bronze
    assert spark.table("quotes_test.gold_quotes").count() == again.gold == counts.silver
