"""Eight raw quotes through cleaning and metrics, against hand-computed results.

The quotes are made up for the test; they exercise normalisation, the alias,
dedup, a missing price, rounding ties, a sub-cent move, local dates and a day
without an official quote.
"""

import datetime as dt

import pytest

from quotewise.config import BRONZE_SCHEMA
from quotewise.operators.cleaning import clean_quotes
from quotewise.operators.metrics import gold_metrics

UTC = dt.timezone.utc


def _bronze(spark):
    def row(moneda, casa, compra, venta, event, load):
        return (moneda, casa, "n", compra, venta, event.replace(tzinfo=UTC), load, "fixture", load.date())

    d = dt.datetime
    rows = [
        row("USD", "oficial", 980.0, 1000.0, d(2024, 1, 15, 13), d(2024, 1, 15, 10, 5)),
        row(" usd ", " Blue\t", 1180.0, 1200.0, d(2024, 1, 15, 13), d(2024, 1, 15, 10, 5)),
        row("USD", "ContadoConLiqui", 1100.02, 1100.03, d(2024, 1, 15, 13), d(2024, 1, 15, 10, 5)),
        row("USD", "cripto", None, 1250.0, d(2024, 1, 15, 13), d(2024, 1, 15, 10, 5)),
        row("USD", "blue", 1185.0, 1205.0, d(2024, 1, 15, 13), d(2024, 1, 15, 15, 5)),
        row("USD", "oficial", 1020.0, 1040.0, d(2024, 1, 15, 18), d(2024, 1, 15, 15, 5)),
        row("USD", "blue", 1150.0, 1170.0, d(2024, 1, 16, 1, 30), d(2024, 1, 15, 22, 35)),
        row("USD", "blue", 1160.0, 1170.004, d(2024, 1, 16, 13), d(2024, 1, 16, 10, 5)),
    ]
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


# (tipo_dolar, compra) -> expected metrics
EXPECTED = {
    ("blue", 1180.0): dict(fecha=dt.date(2024, 1, 15), hora="10:00:00.000000", spread=20.0, spread_porcentual=0.02,
                           precio_promedio=1190.0, tendencia="Sin cambios", brecha_oficial=0.15,
                           venta_anterior=None, variacion_absoluta=None, variacion_porcentual=None,
                           compra_anterior=None, variacion_absoluta_compra=None, variacion_porcentual_compra=None),
    ("blue", 1150.0): dict(fecha=dt.date(2024, 1, 15), hora="22:30:00.000000", spread=20.0, spread_porcentual=0.02,
                           precio_promedio=1160.0, tendencia="Baja", brecha_oficial=0.12,
                           venta_anterior=1200.0, variacion_absoluta=-30.0, variacion_porcentual=-0.02,
                           compra_anterior=1180.0, variacion_absoluta_compra=-30.0, variacion_porcentual_compra=-0.03),
    ("blue", 1160.0): dict(fecha=dt.date(2024, 1, 16), hora="10:00:00.000000", spread=10.0, spread_porcentual=0.01,
                           precio_promedio=1165.0, tendencia="Sin cambios", brecha_oficial=None,
                           venta_anterior=1170.0, variacion_absoluta=0.0, variacion_porcentual=0.0,
                           compra_anterior=1150.0, variacion_absoluta_compra=10.0, variacion_porcentual_compra=0.01),
    ("ccl", 1100.02): dict(fecha=dt.date(2024, 1, 15), hora="10:00:00.000000", spread=0.01, spread_porcentual=0.0,
                           precio_promedio=1100.03, tendencia="Sin cambios", brecha_oficial=0.06,
                           venta_anterior=None, variacion_absoluta=None, variacion_porcentual=None,
                           compra_anterior=None, variacion_absoluta_compra=None, variacion_porcentual_compra=None),
    ("oficial", 980.0): dict(fecha=dt.date(2024, 1, 15), hora="10:00:00.000000", spread=20.0, spread_porcentual=0.02,
                             precio_promedio=990.0, tendencia="Sin cambios", brecha_oficial=-0.04,
                             venta_anterior=None, variacion_absoluta=None, variacion_porcentual=None,
                             compra_anterior=None, variacion_absoluta_compra=None, variacion_porcentual_compra=None),
    ("oficial", 1020.0): dict(fecha=dt.date(2024, 1, 15), hora="15:00:00.000000", spread=20.0, spread_porcentual=0.02,
                              precio_promedio=1030.0, tendencia="Sube", brecha_oficial=0.0,
                              venta_anterior=1000.0, variacion_absoluta=40.0, variacion_porcentual=0.04,
                              compra_anterior=980.0, variacion_absoluta_compra=40.0, variacion_porcentual_compra=0.04),
}


@pytest.mark.parametrize("ranges", [1, 2, 7])
def test_golden_metrics(spark, ranges):
    silver = clean_quotes(_bronze(spark))
    rows = gold_metrics(silver, ranges=ranges).collect()
    assert len(rows) == 6
    got = {(r.tipo_dolar, r.compra): r for r in rows}
    assert set(got) == set(EXPECTED)
    for key, expected in EXPECTED.items():
        r = got[key]
        assert r.moneda == "USD" and r.fuente == "fixture"
        for col, value in expected.items():
            actual = getattr(r, col)
            assert actual == value, (key, col, actual, value)
            if isinstance(actual, float):
                assert str(actual) != "-0.0"
