"""Event-time windows: tumbling and sliding, half-open and aligned to the epoch.

Window bounds are computed with integer arithmetic on epoch microseconds, so
they do not depend on the session time zone.

Sliding windows are aggregated per *pane* (one slide long) first and only the
pane totals are fanned out to the ``size / slide`` windows containing them.
A row therefore passes through one partial aggregation instead of being copied
once per window, and the shuffle carries pane totals, which stay small even
when one key holds a large share of the rows. Only pane totals are sorted or
held in memory; the windows made from them stream on.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNITS_US = {
    "microsecond": 1, "millisecond": 1_000, "second": 1_000_000,
    "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000,
}


def to_micros(duration) -> int:
    """A duration as whole microseconds: a timedelta, an int of microseconds,
    or text such as ``"5 seconds"`` or ``"1 hour"``."""
    if isinstance(duration, _dt.timedelta):
        return (duration.days * 86_400 + duration.seconds) * 1_000_000 + duration.microseconds
    if isinstance(duration, int):
        return duration
    match = re.fullmatch(r"\s*(-?\d+)\s*([a-z]+?)s?\s*", str(duration).lower())
    if not match or match.group(2) not in _UNITS_US:
        raise ValueError(f"unknown duration: {duration!r}")
    return int(match.group(1)) * _UNITS_US[match.group(2)]


def long_lit(value: int) -> Column:
    """An integer literal typed as a 64-bit long, so arithmetic on it cannot overflow."""
    return F.lit(value).cast("long")


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts) -> Column:
    """Epoch microseconds of a timestamp column."""
    return F.unix_micros(col_of(ts))


def floor_to(ts, size) -> Column:
    """Start of the epoch-aligned interval of length ``size`` holding ``ts``."""
    m = micros(ts)
    return F.timestamp_micros(m - F.pmod(m, long_lit(to_micros(size))))


def add_time(ts, duration) -> Column:
    """``ts`` shifted by a duration (negative to go back)."""
    return F.timestamp_micros(micros(ts) + long_lit(to_micros(duration)))


def with_tumbling_window(df: DataFrame, time_col: str, size,
                         start: str = "window_start", end: str | None = "window_end") -> DataFrame:
    """Add the bounds of the tumbling window holding each row; rows without a
    time get no window and are dropped."""
    out = df.where(F.col(time_col).isNotNull()).withColumn(start, floor_to(time_col, size))
    if end:
        out = out.withColumn(end, add_time(start, size))
    return out


_MERGE = {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}
_PARTIAL = {"count": F.count, "sum": F.sum, "min": F.min, "max": F.max}


def sliding_aggregate(df: DataFrame, keys: list[str], time_col: str, size, slide,
                      measures: list[tuple[str, str, str | None]],
                      start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Aggregate per key and sliding window: ``size`` long, one every ``slide``.

    ``measures`` are ``(name, kind, column)`` with kind ``count`` (column may be
    ``None`` for rows), ``sum``, ``min`` or ``max``. Empty windows give no row.
    Pane totals are hash-partitioned on the keys once, so adding them up per
    window needs no further shuffle.
    """
    size_us, slide_us = to_micros(size), to_micros(slide)
    if size_us % slide_us:
        raise ValueError("window size must be a multiple of the slide")
    fan_out = size_us // slide_us
    pane = "_pane_us"
    m = micros(time_col)
    partial = []
    for name, kind, column in measures:
        src = F.lit(1) if (kind == "count" and column is None) else F.col(column)
        partial.append(_PARTIAL[kind](src).alias(name))
    panes = (df.where(F.col(time_col).isNotNull())
             .withColumn(pane, m - F.pmod(m, long_lit(slide_us)))
             .groupBy(*keys, pane).agg(*partial))
    if keys:
        panes = panes.repartition(*keys)
    by_time = Window.partitionBy(*keys).orderBy(pane)

    def window_from(steps: int) -> Column:
        panes_since = by_time.rangeBetween(-steps * slide_us, 0)
        return F.struct((F.col(pane) - long_lit(steps * slide_us)).alias("_start_us"),
                        *[_MERGE[kind](name).over(panes_since).alias(name) for name, kind, _ in measures])

    # A window is given out by the last pane in it: the next one starts after its end.
    windows = (panes.select(*keys, F.lead(pane).over(by_time).alias("_next_us"),
                            F.array(*[window_from(steps) for steps in range(fan_out)]).alias("_windows"))
               .select(*keys, "_next_us", F.inline("_windows"))
               .where(F.col("_next_us").isNull() | (F.col("_start_us") + long_lit(size_us) <= F.col("_next_us"))))
    return windows.select(
        *keys,
        F.timestamp_micros("_start_us").alias(start),
        F.timestamp_micros(F.col("_start_us") + long_lit(size_us)).alias(end),
        *[F.col(name) for name, _, _ in measures])


def tumbling_aggregate(df: DataFrame, keys: list[str], time_col: str, size,
                       aggs: list[Column], start: str = "window_start",
                       end: str | None = "window_end") -> DataFrame:
    """Aggregate per key and tumbling window with the given aggregate columns."""
    size_us = to_micros(size)
    m = micros(time_col)
    grouped = (df.where(F.col(time_col).isNotNull())
               .withColumn("_start_us", m - F.pmod(m, long_lit(size_us)))
               .groupBy(*keys, "_start_us").agg(*aggs))
    cols = [*keys, F.timestamp_micros("_start_us").alias(start)]
    if end:
        cols.append(F.timestamp_micros(F.col("_start_us") + long_lit(size_us)).alias(end))
    rest = [c for c in grouped.columns if c not in keys and c != "_start_us"]
    return grouped.select(*cols, *rest)


def apply_per_window(df: DataFrame, keys: list[str], time_col: str, size, fn, schema: str) -> DataFrame:
    """Hand each (key, tumbling window)'s rows to ``fn(pandas.DataFrame)`` with
    ``window_start`` and ``window_end`` added, for logic no built-in aggregate
    expresses. A group holds one key's rows of one window, so its size is
    bounded by time; use built-in aggregates whenever they can state the result.
    """
    with_window = with_tumbling_window(df, time_col, size)
    return with_window.groupBy(*keys, "window_start").applyInPandas(fn, schema)
