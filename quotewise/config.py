"""Fixed vocabulary of the quote tables: zone, markets, text rules and schemas.

Every job takes these as defaults and accepts other values as arguments, so
the same code serves another zone, benchmark market or source label.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Local time of every market: dates and times of day are taken in this zone.
LOCAL_ZONE = "America/Argentina/Buenos_Aires"

# The benchmark market: its daily closing sell price is what gaps are measured against.
BENCHMARK_MARKET = "oficial"

# Source label stamped on rows loaded from the quote feed.
DEFAULT_SOURCE = "quotes_api"

# Whole-value renames applied to the normalised market name.
MARKET_ALIASES = {"contadoconliqui": "ccl"}

# White space stripped from both ends of market and currency names: the 25
# Unicode White_Space characters plus the four separators U+001C to U+001F.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u001c\u001d\u001e\u001f\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Fields a quote object in a poll response may carry.
PAYLOAD_FIELDS = ("moneda", "casa", "nombre", "compra", "venta", "fechaActualizacion")

# Labels of the trend column, by sign of the rounded sell change.
TREND_UP = "Sube"
TREND_DOWN = "Baja"
TREND_FLAT = "Sin cambios"

# Layout of the local time of day: fixed width, so text order is time order.
TIME_OF_DAY_FORMAT = "HH:mm:ss.SSSSSS"

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("moneda", T.StringType()),
        T.StructField("casa", T.StringType()),
        T.StructField("nombre", T.StringType()),
        T.StructField("compra", T.DoubleType()),
        T.StructField("venta", T.DoubleType()),
        T.StructField("fechaActualizacion", T.TimestampType()),
    ]
)

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

BRONZE_SCHEMA = T.StructType(
    PAYLOAD_SCHEMA.fields
    + [
        T.StructField("fecha_carga", T.TimestampNTZType()),
        T.StructField("fuente", T.StringType()),
        T.StructField("load_date", T.DateType()),
    ]
)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("moneda", T.StringType()),
        T.StructField("tipo_dolar", T.StringType()),
        T.StructField("compra", T.DoubleType()),
        T.StructField("venta", T.DoubleType()),
        T.StructField("fechaActualizacion", T.TimestampType()),
        T.StructField("fecha_carga", T.TimestampNTZType()),
        T.StructField("fuente", T.StringType()),
        T.StructField("fecha", T.DateType()),
        T.StructField("hora", T.StringType()),
    ]
)

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("moneda", T.StringType()),
        T.StructField("tipo_dolar", T.StringType()),
        T.StructField("compra", T.DoubleType()),
        T.StructField("venta", T.DoubleType()),
        T.StructField("fuente", T.StringType()),
        T.StructField("fecha", T.DateType()),
        T.StructField("hora", T.StringType()),
        T.StructField("spread", T.DoubleType()),
        T.StructField("spread_porcentual", T.DoubleType()),
        T.StructField("venta_anterior", T.DoubleType()),
        T.StructField("variacion_absoluta", T.DoubleType()),
        T.StructField("variacion_porcentual", T.DoubleType()),
        T.StructField("compra_anterior", T.DoubleType()),
        T.StructField("variacion_absoluta_compra", T.DoubleType()),
        T.StructField("variacion_porcentual_compra", T.DoubleType()),
        T.StructField("precio_promedio", T.DoubleType()),
        T.StructField("tendencia", T.StringType()),
        T.StructField("brecha_oficial", T.DoubleType()),
    ]
)

# A quote's identity: one market and currency at one event time.
QUOTE_KEY = ("tipo_dolar", "moneda", "fechaActualizacion")

# A price series for the snapshot and suppression: one market in one currency.
SNAPSHOT_KEY = ("tipo_dolar", "moneda")

# Order of rows within a market's series, each ascending with NULLs last.
SERIES_ORDER = ("fecha", "hora", "moneda", "compra", "venta", "fuente")

# Which of several raw rows of one quote the cleaning keeps: the first by these.
DEDUP_ORDER = ("fecha_carga", "compra", "venta", "fuente")

# Which stored row of a series is today's latest: the last by these.
SNAPSHOT_ORDER = ("fechaActualizacion", "fecha_carga", "compra", "venta")
