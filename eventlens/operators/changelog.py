"""Changelogs: a changing result as withdraw and add messages.

A continuously updated aggregate is delivered as ``(is_add=false, old)``
followed by ``(is_add=true, new)`` for every change. Applying the messages in
order leaves the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.scan import prefix_scan


def running_count_changelog(df: DataFrame, key: str, order: list[str], cause: str,
                            count_name: str = "count") -> DataFrame:
    """For each row in ``order``: withdraw its key's previous count (if any) and
    add the new one. Rows: ``cause``, ``is_add``, ``key``, ``count_name``."""
    counted = prefix_scan(df.select(cause, key, *[c for c in order if c not in (cause, key)]),
                          [key], order, [("_n", "sum", F.lit(1))])
    messages = F.filter(
        F.array(F.struct(F.lit(False).alias("is_add"), (F.col("_n") - 1).alias("n")),
                F.struct(F.lit(True).alias("is_add"), F.col("_n").alias("n"))),
        lambda m: m["is_add"] | (m["n"] > 0))
    return (counted.select(cause, key, F.explode(messages).alias("m"))
            .select(cause, F.col("m.is_add").alias("is_add"), key,
                    F.col("m.n").cast("long").alias(count_name)))


def apply_changelog(messages: DataFrame, keys: list[str], order: list[str], value: str) -> DataFrame:
    """The state a changelog leaves: per key, the value of its last add message."""
    adds = messages.where(F.col("is_add"))
    last = F.max(F.struct(*[F.col(c) for c in order], F.col(value).alias("_v")))
    return adds.groupBy(*keys).agg(last.alias("_last")).select(*keys, F.col("_last._v").alias(value))
