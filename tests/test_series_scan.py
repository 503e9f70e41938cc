"""The series scan in ranges equals one window over each whole market series."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotewise.config import SERIES_ORDER
from quotewise.functions import asc_nulls_last
from quotewise.operators.series import series_scan

SCHEMA = "tipo_dolar string, fecha date, hora string, moneda string, compra double, venta double, fuente string"

rows = st.lists(
    st.tuples(
        st.sampled_from(["oficial", "blue", None]),
        st.sampled_from([dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 5), None]),
        st.sampled_from(["00:00:01.000000", "00:00:59.000000", "00:01:00.000000", "23:59:59.999999", None]),
        st.sampled_from(["USD", "EUR", None]),
        st.sampled_from([1.0, 1.5, 2.0]),
        st.sampled_from([2.0, 3.0]),
        st.sampled_from(["a", "b", None]),
    ),
    min_size=0,
    max_size=40,
)


def _by_window(df):
    w = Window.partitionBy("tipo_dolar").orderBy(*asc_nulls_last(SERIES_ORDER))
    return df.select(
        "*",
        F.lag("compra").over(w).alias("_prev_compra"),
        F.lag("venta").over(w).alias("_prev_venta"),
        F.row_number().over(w).alias("_pos"),
    )


def _multiset(df):
    return sorted(tuple("~" if v is None else str(v) for v in r) for r in df.collect())


@settings(max_examples=25, deadline=None)
@given(data=rows, ranges=st.sampled_from([1, 3, 20]))
def test_scan_equals_single_window(spark, data, ranges):
    df = spark.createDataFrame(data, SCHEMA)
    cols = df.columns
    scanned = series_scan(df, ranges=ranges, previous=True, position=True)
    expected = _by_window(df)
    assert _multiset(scanned.select(*cols, "_pos")) == _multiset(expected.select(*cols, "_pos"))
    # Tied rows are interchangeable, so compare each row with its previous prices as a multiset.
    assert _multiset(scanned.select(*cols, "_prev_compra", "_prev_venta")) == _multiset(
        expected.select(*cols, "_prev_compra", "_prev_venta")
    )


def test_predecessor_skips_days_without_quotes(spark):
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    data = [
        ("blue", d1, "10:00:00.000000", "USD", 1.0, 2.0, "a"),
        ("blue", d1, "10:05:00.000000", "USD", 2.0, 3.0, "a"),
        ("oficial", d2, "12:00:00.000000", "USD", 5.0, 6.0, "a"),
        ("blue", d3, "09:00:00.000000", "USD", 3.0, 4.0, "a"),
        ("blue", None, None, "USD", 4.0, 5.0, "a"),
    ]
    df = spark.createDataFrame(data, SCHEMA)
    got = series_scan(df, previous=True, position=True).select("tipo_dolar", "compra", "_pos", "_prev_compra")
    assert sorted(tuple(r) for r in got.collect()) == [
        ("blue", 1.0, 1, None),
        ("blue", 2.0, 2, 1.0),
        ("blue", 3.0, 3, 2.0),
        ("blue", 4.0, 4, 3.0),
        ("oficial", 5.0, 1, None),
    ]
