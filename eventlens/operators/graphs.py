"""Groups of connected nodes in a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import materialize


def _hang_on_first(links: DataFrame, near: DataFrame) -> DataFrame:
    """Link the neighbours ``b`` of every ``a`` in ``near`` to the first of them and ``a``."""
    first = near.groupBy("a").agg(F.min("b").alias("first")).select("a", F.least("a", "first").alias("first"))
    return links.join(first, "a")


def linked_groups(links: DataFrame) -> DataFrame:
    """For each node of the links ``(a, b)`` the node of its group that sorts first:
    ``node``, ``group_id``.

    Links are rearranged by turns, without changing what is connected: every
    node's later neighbours are hung on its first one, then every node and its
    earlier neighbours are. In the end each group is a star around its first
    node. Each turn is a group-by and a join on the node; no step needs a whole
    group in one place, and only two numbers per turn reach the driver.
    """
    later = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = later.unionByName(later.select(F.col("b").alias("a"), F.col("a").alias("b")))
        outward = _hang_on_first(both, both).where("b > a").select(F.col("b").alias("a"), F.col("first").alias("b"))
        outward = materialize(outward.where("a <> b").distinct())
        inward = _hang_on_first(outward, outward)
        inward = inward.select("b", "first").unionByName(inward.select(F.col("a").alias("b"), "first"))
        later = materialize(inward.select(F.col("b").alias("a"), F.col("first").alias("b")).where("a <> b").distinct())
        now = later.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    firsts = later.select(F.col("b").alias("node"), F.col("b").alias("group_id")).distinct()
    return later.select(F.col("a").alias("node"), F.col("b").alias("group_id")).unionByName(firsts)
