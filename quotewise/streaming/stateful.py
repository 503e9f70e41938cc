"""Stateful operators on the raw stream: cross-batch dedup and changes-only.

The dedup is Spark's own `dropDuplicatesWithinWatermark`. The changes-only
filter is a state machine run with applyInPandasWithState: it keeps the newest
emitted quote of each (market, currency, local day) in the checkpoint and judges
rows one by one in arrival order. A group holds many series of one day, since
Spark's cost for a group is far above that of judging a series. A micro-batch
bounds the rows a group presents at once, and the state of a day is dropped once
the day is over.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quotewise.config import QUOTE_KEY, SILVER_SCHEMA

# The group functions travel to the Python workers by value, so the workers
# need neither this package installed nor it on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COLUMNS = SILVER_SCHEMA.fieldNames()


def _micros(ts: pd.Series) -> np.ndarray:
    """Epoch microseconds of a timestamp column, NULL as the smallest value."""
    if pd.api.types.is_datetime64_dtype(ts):
        # NaT is the smallest int64, so it needs no separate mask.
        return ts.to_numpy(dtype="datetime64[us]").view("int64")
    values = pd.to_datetime(ts)
    out = values.astype("datetime64[us]").astype("int64").to_numpy(copy=True)
    out[values.isna().to_numpy()] = np.iinfo("int64").min
    return out


def _by_arrival(cleaned: DataFrame, delay: str) -> DataFrame:
    """Set the stream's watermark on the time at which a row arrives in a micro-batch.

    State is aged out by it. No row is ever behind it, so Spark discards none,
    however late the row was loaded.
    """
    return cleaned.withColumn("_arrived_at", F.current_timestamp()).withWatermark("_arrived_at", delay)


def stream_dedup(cleaned: DataFrame, delay_hours: float = 24.0, late_hours: float = 48.0) -> DataFrame:
    """Drop repeated quote keys across micro-batches, on the JVM.

    Every key passes at least once: neither stale quotes (old event times) nor late
    loads are discarded. A key's state lives for the delay plus `late_hours` after
    its first row arrives. So a key returns only for a row loaded over the delay
    later, unless that row is more than `late_hours` late. Which of equal-key rows is
    kept is arbitrary.
    """
    arriving = _by_arrival(cleaned, f"{int((delay_hours + late_hours) * 3600)} seconds")
    return arriving.dropDuplicatesWithinWatermark(list(QUOTE_KEY)).select(*_COLUMNS)


# Changes only: per (market, currency, local day), emit a quote only when its
# prices differ from the newest emitted quote. The state holds, for each series
# of a day, the newest emitted quote (event time and prices) and the event times
# already seen (the dedup of the day's quote keys).

NO_EVENT = np.iinfo("int64").min
DAY_MS = 86_400_000
# Groups that the series of a day are spread over. A checkpoint is bound to its number.
DAY_GROUPS = 64
# Days without a row of a group after which its state is dropped; a quote can still be polled ten days after its date.
KEPT_DAYS = 12

# Order in which a group's rows are judged.
_ARRIVAL_ORDER = ["fecha_carga", "fechaActualizacion", "compra", "venta", "fuente"]

# An element per series in each array; `seen` holds `n_seen` event times of each, one series after the other.
CHANGES_STATE = (
    "tipo_dolar array<string>, moneda array<string>, event_micros array<bigint>, compra array<double>, "
    "venta array<double>, n_seen array<int>, seen array<bigint>"
)


def _series_numbers(rows: pd.DataFrame) -> np.ndarray:
    """A number for each row's market and currency, NULL matching NULL."""
    market, currency = (pd.factorize(rows[c], use_na_sentinel=False)[0].astype("int64") for c in ("tipo_dolar", "moneda"))
    return market * (currency.max() + 1) + currency


def _arrival_order(rows: pd.DataFrame, series: np.ndarray) -> np.ndarray:
    """Row positions sorted by series and the arrival columns, NULLs last in each; ties keep input order."""
    keys = [series]
    for name in _ARRIVAL_ORDER:
        col = rows[name]
        missing = col.isna().to_numpy()
        if name == "fuente":
            values = pd.factorize(col, sort=True)[0]
        elif name in ("compra", "venta"):
            values = np.where(missing, 0.0, col.to_numpy(dtype="float64"))
        else:
            values = _micros(col)
        keys += [missing, values]
    # np.lexsort is stable and takes its primary key last.
    return np.lexsort(keys[::-1])


def _judge_day(events: list[int], buys: list[float], sells: list[float], entry: list) -> list[bool]:
    """Run one series' rows of a day, in arrival order, through its state."""
    ts, compra, venta, seen = entry
    keep = [False] * len(events)
    for i, e in enumerate(events):
        if e in seen:
            continue
        seen.add(e)
        if e == NO_EVENT:
            keep[i] = True
        elif ts is None or e > ts:
            if ts is None or buys[i] != compra or sells[i] != venta:
                keep[i] = True
                ts, compra, venta = e, buys[i], sells[i]
        else:
            keep[i] = True
    entry[:3] = [ts, compra, venta]
    return keep


def _read_state(state: GroupState) -> dict[tuple[str | None, str | None], list]:
    """For each market and currency, its newest emitted quote and the event times seen."""
    if not state.exists:
        return {}
    markets, currencies, events, buys, sells, n_seen, seen = state.get
    ends = np.cumsum(n_seen).tolist()
    return {
        (market, currency): [event, buy, sell, seen[end - n : end]]
        for market, currency, event, buy, sell, n, end in zip(markets, currencies, events, buys, sells, n_seen, ends, strict=True)
    }


def _write_state(state: GroupState, entries: dict[tuple[str | None, str | None], list]) -> None:
    markets, currencies = zip(*entries, strict=True)
    events, buys, sells, seen = zip(*entries.values(), strict=True)
    columns = [markets, currencies, events, buys, sells, map(len, seen), chain.from_iterable(seen)]
    state.update(tuple(map(list, columns)))


def changes_only_step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.hasTimedOut:
        state.remove()
        return
    entries = _read_state(state)
    parts = list(batches)
    rows = parts[0] if len(parts) == 1 else pd.concat(parts, ignore_index=True)
    series = _series_numbers(rows)
    order = _arrival_order(rows, series)
    events = _micros(rows["fechaActualizacion"])[order].tolist()
    buys, sells = (rows[c].to_numpy(dtype="float64")[order].tolist() for c in ("compra", "venta"))
    begins = np.flatnonzero(np.diff(series[order], prepend=-1))
    names = rows[["tipo_dolar", "moneda"]].astype(object).take(order[begins])
    names = names.where(names.notna(), None).itertuples(index=False, name=None)
    keep = []
    for name, begin, end in zip(names, begins.tolist(), [*begins[1:].tolist(), len(rows)], strict=True):
        entry = entries.setdefault(name, [None, None, None, []])
        entry[3] = set(entry[3])
        keep += _judge_day(events[begin:end], buys[begin:end], sells[begin:end], entry)
        entry[3] = sorted(entry[3])
    _write_state(state, entries)
    state.setTimeoutTimestamp(state.getCurrentProcessingTimeMs() + KEPT_DAYS * DAY_MS)
    if any(keep):
        yield rows[_COLUMNS].take(order[np.array(keep)])


def stream_changes_only(cleaned: DataFrame) -> DataFrame:
    """Emit a quote only when its prices differ from its day's newest emitted quote.

    Quotes are judged per (market, currency, local date), NULL matching NULL.
    The series of a date are spread over DAY_GROUPS groups by hash, with one
    Python call and one state each. Rows with no event time always pass. A row is
    judged however late it was loaded. A group's state is dropped when no row of
    it has arrived for KEPT_DAYS, so a stale quote that is polled day after day
    passes once.
    """
    arriving = _by_arrival(cleaned, "0 seconds")
    group = F.pmod(F.xxhash64("tipo_dolar", "moneda"), F.lit(DAY_GROUPS))
    return arriving.withColumn("_group", group).groupBy("fecha", "_group").applyInPandasWithState(
        changes_only_step,
        outputStructType=SILVER_SCHEMA,
        stateStructType=CHANGES_STATE,
        outputMode="append",
        timeoutConf=GroupStateTimeout.EventTimeTimeout,
    )
