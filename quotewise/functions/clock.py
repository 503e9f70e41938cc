"""Local wall clock of instants, and the load stamp of a run.

Spark renders instants in the session time zone; `quotewise.session.pin_utc`
sets it to UTC so that shifting an instant to the local zone yields the
local wall clock, independent of the machine's own zone.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotewise.config import LOCAL_ZONE, TIME_OF_DAY_FORMAT


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_local_wall_clock(instant: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """The zone's wall clock at an instant, as a timestamp without time zone."""
    return F.from_utc_timestamp(_col(instant), zone).cast("timestamp_ntz")


def local_date(instant: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Local calendar date of an instant."""
    return to_local_wall_clock(instant, zone).cast("date")


def local_time_of_day(instant: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Local time of day as fixed-width text HH:mm:ss.SSSSSS, which sorts in time order."""
    return F.date_format(to_local_wall_clock(instant, zone), TIME_OF_DAY_FORMAT)


def stamp_from_instant(instant: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Local wall clock truncated to whole seconds (the load stamp of a batch)."""
    local = F.from_utc_timestamp(_col(instant), zone)
    return F.date_trunc("second", local).cast("timestamp_ntz")


def parse_instant(now: str | dt.datetime | None) -> dt.datetime:
    """An aware datetime from ISO text or a datetime; the current time when None."""
    if now is None:
        return dt.datetime.now(dt.timezone.utc)
    if isinstance(now, str):
        now = dt.datetime.fromisoformat(now.replace("Z", "+00:00"))
    if now.tzinfo is None:
        raise ValueError("the run's clock must be an instant with a time zone")
    return now


def local_wall_clock(now: str | dt.datetime | None, zone: str = LOCAL_ZONE) -> dt.datetime:
    """The zone's wall clock at `now`, truncated to whole seconds, without zone."""
    return parse_instant(now).astimezone(ZoneInfo(zone)).replace(tzinfo=None, microsecond=0)


def local_stamp_literal(now: str | dt.datetime | None, zone: str = LOCAL_ZONE) -> Column:
    """Literal load stamp: `now` as the zone's wall clock in whole seconds."""
    text = local_wall_clock(now, zone).isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def local_today(now: str | dt.datetime | None, zone: str = LOCAL_ZONE) -> dt.date:
    """The zone's calendar date at `now`."""
    return local_wall_clock(now, zone).date()
