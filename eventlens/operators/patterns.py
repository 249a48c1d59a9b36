"""Sequence patterns over adjacent rows of a key, within a time limit.

A pattern such as "three failures in a row within five seconds" needs each
row's next rows *of the same key*. A window over the whole key puts a busy key
in one task, so rows are grouped by key and a short time chunk instead: each row
belongs to its own chunk, and rows in the first ``within`` of a chunk are also
copied into the previous chunk as overflow. Every chunk then holds all of its
key's rows from its start to ``within`` past its end, so for a row of the
chunk, its next rows are the true next rows of the key as long as they fall
within ``within`` of it; later ones come back null, which a pattern with that
time limit treats as "too late" anyway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.windows import long_lit, to_micros


def with_next_rows(df: DataFrame, keys: list[str], ts_col: str, tie_col: str, n: int,
                   within, cols: list[str], chunk=None, prefix: str = "next") -> DataFrame:
    """Add ``next_1`` .. ``next_n``: structs of ``cols`` of the following rows of
    the key in ``(ts, tie)`` order, present when they fall before ``ts + within``
    (and possibly later). Rows with a null time are dropped.

    ``chunk`` defaults to twelve times ``within`` and at least a minute: small
    groups, with about one row in twelve copied as overlap."""
    within_us = to_micros(within)
    chunk_us = to_micros(chunk) if chunk is not None else max(12 * within_us, 60_000_000)
    if within_us > chunk_us:
        raise ValueError("the time limit must not exceed the chunk length")
    m = F.unix_micros(ts_col)
    own = m - F.pmod(m, long_lit(chunk_us))
    homes = F.array(
        F.struct(own.alias("chunk"), F.lit(True).alias("anchor")),
        F.when(m - own < long_lit(within_us),
               F.struct((own - long_lit(chunk_us)).alias("chunk"), F.lit(False).alias("anchor"))))
    placed = (df.where(F.col(ts_col).isNotNull())
              .select("*", F.explode(F.filter(homes, lambda h: h.isNotNull())).alias("_home")))
    w = Window.partitionBy(*keys, F.col("_home.chunk")).orderBy(ts_col, tie_col)
    payload = F.struct(*[F.col(c) for c in cols])
    leads = [F.lead(payload, i).over(w).alias(f"{prefix}_{i}") for i in range(1, n + 1)]
    return placed.select("*", *leads).where(F.col("_home.anchor")).drop("_home")


def match_steps(df: DataFrame, keys: list[str], ts_col: str, tie_col: str, steps: list[Column], within,
                cols: list[str]) -> DataFrame:
    """Runs of adjacent rows of a key that meet the conditions ``steps`` in order,
    the last less than ``within`` after the first.

    Returns the first row of each run, with the others' ``cols`` as ``next_1``,
    ``next_2`` and so on. A condition is a boolean column over one row; null does
    not match. Runs may overlap.
    """
    flags = [f"_step_{i}" for i in range(len(steps))]
    flagged = df.select("*", *[F.coalesce(step, F.lit(False)).alias(flag) for step, flag in zip(steps, flags)])
    runs = with_next_rows(flagged, keys, ts_col, tie_col, len(steps) - 1, within, [*dict.fromkeys([ts_col, *cols]), *flags[1:]])
    met = F.col(flags[0])
    for i, flag in enumerate(flags[1:], 1):
        met = met & F.col(f"next_{i}.{flag}")
    last = F.col(f"next_{len(steps) - 1}.{ts_col}") if len(steps) > 1 else F.col(ts_col)
    in_time = F.unix_micros(last) - F.unix_micros(ts_col) < long_lit(to_micros(within))
    return runs.where(met & in_time).drop(*flags)
