"""Ordering helpers: ascending with NULLs last, for windows and for max_by/min_by."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def asc_nulls_last(columns: Sequence[str]) -> list[Column]:
    """Window or sort order: each column ascending, NULLs last."""
    return [F.col(c).asc_nulls_last() for c in columns]


def last_by_key(columns: Sequence[str]) -> Column:
    """A struct whose natural order is the given columns ascending with NULLs last.

    Struct comparison puts NULL fields first, so each column is preceded by its
    NULL flag. `max_by(x, last_by_key(cols))` picks the last row in that order
    and `min_by` the first, both as partial (map-side) aggregates.
    """
    parts = []
    for c in columns:
        parts.append(F.col(c).isNull().alias(f"{c}_is_null"))
        parts.append(F.col(c).alias(c))
    return F.struct(*parts)
