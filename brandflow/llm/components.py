"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandflow.llm.stored import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``edges`` (``a``, ``b``).

    Each level points every node at its smallest neighbour and keeps the edges
    between those, which at least halves the nodes left; levels are joined on
    the way back.  Nothing but row counts reaches the driver.
    """
    levels = []
    while True:
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a"))
        level = stored(
            both.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("component"))
        )
        levels.append(level)
        a = level.select(F.col("node").alias("a"), F.col("component").alias("label_a"))
        b = level.select(F.col("node").alias("b"), F.col("component").alias("label_b"))
        edges = stored(
            edges.join(a, "a")
            .join(b, "b")
            .where("label_a <> label_b")
            .select(F.least("label_a", "label_b").alias("a"), F.greatest("label_a", "label_b").alias("b"))
            .distinct()
        )
        if edges.isEmpty():
            break
    found = levels.pop()
    while levels:
        above = found.select(F.col("node").alias("component"), F.col("component").alias("root"))
        found = levels.pop().join(above, "component", "left").select("node", F.coalesce("root", "component").alias("component"))
    return found
