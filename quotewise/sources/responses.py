"""Landed poll responses: the status gate, validation and JSON parsing.

A response is accepted when its status is exactly 200 and its body is a JSON
array of objects whose fields are among the payload fields, whose prices are
numbers, NULL or decimal-number text, and whose event time is NULL or an
ISO-8601 instant with `Z` or an offset. Anything else rejects the whole
response. Parsing is one `from_json` per body into `array<map<string,string>>`
(numbers arrive as their text), so validation and typing are column
expressions on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewise.config import PAYLOAD_FIELDS
from quotewise.functions import parse_price_text

OK_STATUS = 200

# Reasons a response is refused, in the order they are checked.
REASON_STATUS = "status"
REASON_MALFORMED = "malformed"
REASON_SCHEMA = "schema"

# An ISO-8601 instant: date, time with optional seconds and fraction, and Z or an offset.
INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})$"

# JSON's insignificant white space around a document.
JSON_SPACE = " \t\n\r"

# The body is parsed inside one more pair of brackets: text after the array's end
# then makes a second element or an error, which the parser would ignore otherwise.
_ELEMENTS = "array<array<map<string,string>>>"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def one_per_response(responses: DataFrame) -> DataFrame:
    """One row per response_id: copies of a landed response are one response.

    An aggregate with map-side combine, so a response landed many times costs
    one row per map task at the shuffle.
    """
    return responses.dropDuplicates(["response_id"])


def response_gate(responses: DataFrame) -> DataFrame:
    """Responses whose status is exactly 200, body unchanged whatever it holds."""
    return one_per_response(responses).where(F.col("status") == F.lit(OK_STATUS))


def _instant_text(c: Column) -> Column:
    return c.rlike(INSTANT_PATTERN) & c.try_cast("timestamp").isNotNull()


def _element_ok(e: Column) -> Column:
    allowed = F.array(*[F.lit(f) for f in PAYLOAD_FIELDS])
    fields_ok = F.size(F.array_except(F.map_keys(e), allowed)) == 0
    prices_ok = F.lit(True)
    for price in ("compra", "venta"):
        v = e[price]
        prices_ok = prices_ok & (v.isNull() | parse_price_text(v).isNotNull())
    ts = e["fechaActualizacion"]
    return fields_ok & prices_ok & (ts.isNull() | _instant_text(ts))


def with_verdict(responses: DataFrame) -> DataFrame:
    """Add `_elements` (the parsed array) and `reason` (NULL when accepted)."""
    body = F.col("body")
    trimmed = F.btrim(body, F.lit(JSON_SPACE))
    wrapped = F.from_json(F.concat(F.lit("["), body, F.lit("]")), _ELEMENTS, _STRICT_JSON)
    elements = F.when(F.size(wrapped) == 1, F.get(wrapped, F.lit(0)))
    parsed = responses.withColumn("_elements", elements)
    is_array = trimmed.startswith(F.lit("[")) & trimmed.endswith(F.lit("]"))
    well_formed = (
        body.isNotNull()
        & is_array
        & F.col("_elements").isNotNull()
        & F.coalesce(F.forall("_elements", lambda e: e.isNotNull()), F.lit(False))
    )
    schema_ok = F.forall("_elements", _element_ok)
    reason = (
        F.when(F.col("status").isNull() | (F.col("status") != F.lit(OK_STATUS)), F.lit(REASON_STATUS))
        .when(~well_formed, F.lit(REASON_MALFORMED))
        .when(~F.coalesce(schema_ok, F.lit(False)), F.lit(REASON_SCHEMA))
    )
    return parsed.withColumn("reason", reason)


def judge_responses(responses: DataFrame) -> DataFrame:
    """One row per response with its parsed elements and its verdict (`reason`)."""
    return with_verdict(one_per_response(responses))


def refused(judged: DataFrame) -> DataFrame:
    """Refused rows of a judged frame, with the reason and the body."""
    return judged.where(F.col("reason").isNotNull()).select("response_id", "received_at", "status", "reason", "body")


def accepted(judged: DataFrame) -> DataFrame:
    """Accepted rows of a judged frame, with their parsed element array."""
    return judged.where(F.col("reason").isNull()).select("response_id", "received_at", "_elements")


def rejected_responses(responses: DataFrame) -> DataFrame:
    """One row per refused response with the reason; the body is kept for quarantine."""
    return refused(judge_responses(responses))


def accepted_elements(responses: DataFrame) -> DataFrame:
    """Accepted responses with their parsed element array."""
    return accepted(judge_responses(responses))


def quotes_of(elements_frame: DataFrame, keep: tuple[str, ...] = ("response_id",)) -> DataFrame:
    """One typed quote row per array element; text fields exactly as received."""
    exploded = elements_frame.select(*keep, F.explode("_elements").alias("_e"))
    e = F.col("_e")
    return exploded.select(
        *keep,
        e["moneda"].alias("moneda"),
        e["casa"].alias("casa"),
        e["nombre"].alias("nombre"),
        parse_price_text(e["compra"]).alias("compra"),
        parse_price_text(e["venta"]).alias("venta"),
        e["fechaActualizacion"].try_cast("timestamp").alias("fechaActualizacion"),
    )


def ingest_json(responses: DataFrame) -> DataFrame:
    """Flat quote rows, with their response_id, of every accepted response."""
    return quotes_of(accepted_elements(responses))
