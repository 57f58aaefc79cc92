"""Connected groups of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.session import cut_lineage


def _to_least_neighbour(links: DataFrame, upwards: bool) -> DataFrame:
    """Link each neighbour of a node (only larger or only smaller ones) to the node's least neighbour."""
    if upwards:
        links = links.union(links.select("b", "a"))
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    near = links.join(least, "a")
    near = near.where("b > a") if upwards else near.union(least.select("a", "a", "least"))
    return near.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group`` (its least member) for every node of ``links`` (two columns of ids) but the least ones.

    Large-star and small-star steps by turns: the links of each group shrink to a star in few rounds,
    whatever its size, and no group is ever gathered in one place.
    """
    a, b = links.columns
    links = cut_lineage(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    state = None
    while True:
        links = cut_lineage(_to_least_neighbour(_to_least_neighbour(links, upwards=True), upwards=False))
        before, state = state, links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("group"))
