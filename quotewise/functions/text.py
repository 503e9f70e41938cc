"""Normalisation of market and currency names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotewise.config import MARKET_ALIASES, WHITESPACE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str, chars: str = WHITESPACE) -> Column:
    """Remove every white-space character in `chars` from both ends."""
    return F.btrim(_col(c), F.lit(chars))


def alias_market(c: Column | str, aliases: Mapping[str, str] = MARKET_ALIASES) -> Column:
    """Replace whole values found in `aliases`; other values pass unchanged."""
    c = _col(c)
    out = c
    for old, new in aliases.items():
        out = F.when(c == F.lit(old), F.lit(new)).otherwise(out)
    return out


def normalize_market(c: Column | str, aliases: Mapping[str, str] = MARKET_ALIASES) -> Column:
    """Market name in lower case, stripped of surrounding white space, aliases applied."""
    return alias_market(strip_space(F.lower(_col(c))), aliases)


def normalize_currency(c: Column | str) -> Column:
    """Currency code in upper case, stripped of surrounding white space."""
    return strip_space(F.upper(_col(c)))
