"""Side outputs: one pass over the input feeds several named outputs.

Each row gets one copy per route whose condition holds, tagged with the
route's name. Writing the result partitioned by ``route`` produces every
output from a single scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_routes(df: DataFrame, routes: list[tuple[str, Column]]) -> DataFrame:
    """Add ``route``: one row per (input row, route whose condition is true)."""
    names = F.array(*[F.when(cond.isNotNull() & cond, F.lit(name)) for name, cond in routes])
    return df.select("*", F.explode(F.filter(names, lambda r: r.isNotNull())).alias("route"))


def route(df: DataFrame, name: str) -> DataFrame:
    """The rows of one route, without the tag."""
    return df.where(F.col("route") == name).drop("route")
