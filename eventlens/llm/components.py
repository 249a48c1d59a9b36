"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import stored


def component_roots(links: DataFrame) -> DataFrame:
    """For each node of the links ``(a, b)`` its component's ``root``, one of its nodes.

    Each turn joins every node to the neighbour (or itself) that comes first in
    a scrambled order and merges the links accordingly, which shrinks the graph
    by a constant factor whatever its shape. Turns end when no link is left;
    then the steps of each node are followed to its root. Only one number per
    turn, the count of links, reaches the driver.
    """
    rest, steps = stored(links.where("a <> b"), "links"), []
    while not rest.isEmpty():
        both = rest.unionByName(rest.select(F.col("b").alias("a"), F.col("a").alias("b")))
        turn = F.lit(len(steps))
        first = F.min(F.struct(F.xxhash64("b", turn).alias("rank"), F.col("b").alias("to")))
        own = F.struct(F.xxhash64("a", turn).alias("rank"), F.col("a").alias("to"))
        step = stored(both.groupBy("a").agg(first.alias("first"))
                      .select(F.col("a").alias("node"), F.least("first", own)["to"].alias("to")), "steps")
        steps.append(step)
        moved = rest
        for end in ("a", "b"):
            moved = moved.join(step.select(F.col("node").alias(end), F.col("to").alias(f"{end}_to")), end)
        moved = moved.select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
        rest = stored(moved.where("a <> b").distinct(), "links")
    if not steps:
        return rest.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = steps.pop().withColumnRenamed("to", "root")
    while steps:
        later = roots.select(F.col("node").alias("to"), "root")
        roots = steps.pop().join(later, "to", "left").select("node", F.coalesce("root", "to").alias("root"))
    return roots
