"""Prices, ratios and the two-decimal rounding used by every metric."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text a price may hold: a plain decimal number, optionally signed and with an
# exponent (as JSON renders very large or small numbers).
PRICE_TEXT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_price(c: Column | str) -> Column:
    """A double price with NaN treated as missing (NULL)."""
    c = _col(c).cast("double")
    return F.when(~F.isnan(c), c)


def parse_price_text(c: Column | str) -> Column:
    """Double from decimal-number text; NULL for NULL or any other text."""
    c = _col(c)
    return F.when(c.rlike(PRICE_TEXT_PATTERN), c.try_cast("double"))


def round_cents(c: Column | str, scale: int = 2) -> Column:
    """Round to `scale` decimals, ties to even on the scaled binary value.

    `rint(x * 10^scale) / 10^scale` matches half-even rounding of the scaled
    double exactly; adding 0.0 turns a negative zero into zero.
    """
    factor = float(10**scale)
    return F.rint(_col(c) * F.lit(factor)) / F.lit(factor) + F.lit(0.0)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator, NULL when either is NULL or the denominator is zero."""
    return F.try_divide(_col(numerator), _col(denominator))
