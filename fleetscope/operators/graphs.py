"""Reachability over edge DataFrames by iterated joins (breadth-first, semi-naive).

Each round joins only the newest frontier with the edges and removes pairs
already reached, so work per round is proportional to the new pairs. Every
round's new pairs are checkpointed, so each round starts from files rather
than from the history of earlier rounds, and a lost executor recomputes at
most one round. The reached set is the union of those checkpointed parts,
compacted into one checkpoint every ``COMPACT_EVERY`` rounds. The loop stops
when a round adds nothing, which happens after at most as many rounds as
the longest shortest path; one emptiness check per round is the only value
that reaches the driver.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.session import cut_lineage

COMPACT_EVERY = 8


def shortest_hops(edges: DataFrame) -> DataFrame:
    """All (src, dst) with dst reachable from src by one or more edges, with the fewest hops.

    ``edges`` has columns ``src`` and ``dst``. A node reaches itself only
    through a cycle. Cycles terminate because a pair is reached once.
    """
    e = cut_lineage(edges.select("src", "dst").filter(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct())
    reached = cut_lineage(e.withColumn("hops", F.lit(1)))
    frontier = reached
    for depth in itertools.count(2):
        step = (
            frontier.select("src", F.col("dst").alias("mid"))
            .join(e.select(F.col("src").alias("mid"), F.col("dst")), "mid")
            .select("src", "dst")
            .distinct()
        )
        new = cut_lineage(step.join(reached.select("src", "dst"), ["src", "dst"], "left_anti").withColumn("hops", F.lit(depth)))
        if new.isEmpty():
            break
        reached = reached.unionByName(new)
        if depth % COMPACT_EVERY == 0:
            reached = cut_lineage(reached)
        frontier = new
    return reached.withColumn("hops", F.col("hops").cast("int"))


def reachable_from(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Nodes reachable from ``seeds`` (column ``node``) along ``edges`` (src, dst), seeds included."""
    reached = cut_lineage(seeds.select("node").distinct())
    if reached.isEmpty():
        return reached
    e = cut_lineage(edges.select("src", "dst").distinct())
    frontier = reached
    for depth in itertools.count(1):
        step = frontier.join(e.withColumnRenamed("src", "node"), "node").select(F.col("dst").alias("node")).distinct()
        new = cut_lineage(step.join(reached, "node", "left_anti"))
        if new.isEmpty():
            break
        reached = reached.unionByName(new)
        if depth % COMPACT_EVERY == 0:
            reached = cut_lineage(reached)
        frontier = new
    return reached
