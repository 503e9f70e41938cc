"""Column functions: text normalisation, prices and rounding, local clock, ordering."""

from quotewise.functions.clock import (
    local_date,
    local_stamp_literal,
    local_time_of_day,
    local_today,
    stamp_from_instant,
    to_local_wall_clock,
)
from quotewise.functions.numeric import coerce_price, parse_price_text, round_cents, safe_ratio
from quotewise.functions.ordering import asc_nulls_last, last_by_key
from quotewise.functions.text import alias_market, normalize_currency, normalize_market, strip_space

__all__ = [
    "alias_market",
    "asc_nulls_last",
    "coerce_price",
    "last_by_key",
    "local_date",
    "local_stamp_literal",
    "local_time_of_day",
    "local_today",
    "normalize_currency",
    "normalize_market",
    "parse_price_text",
    "round_cents",
    "safe_ratio",
    "stamp_from_instant",
    "strip_space",
    "to_local_wall_clock",
]
