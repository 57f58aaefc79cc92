"""Which devices a collection holds, from its rules and those of the collections it builds on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.operators.graphs import shortest_hops
from fleetscope.session import cut_lineage

GLOBAL_PREFIX = "GLB"


def _links(collections: DataFrame) -> DataFrame:
    """What collections build on: src, dst and kind (include, exclude or limit), between known collections that aren't global."""
    of_rules = collections.select("collection_id", F.explode("rules").alias("r")).where("r.rule_type IN ('include', 'exclude')")
    limits = collections.select("collection_id", "limit_to_collection_id", F.lit("limit"))
    links = of_rules.select("collection_id", "r.ref_collection_id", "r.rule_type").union(limits).toDF("src", "dst", "kind").distinct()
    return links.join(collections.select(F.col("collection_id").alias("dst")), "dst", "left_semi").select("src", "dst", "kind")


def collection_members(collections: DataFrame, devices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members (collection_id, machine_id, direct) and the ids of circular collections, which have none.

    Members are the devices of direct rules and the members of included collections, less those of excluded ones, and only members of the
    limiting collection. Global collections have no members and limit nothing, like unknown ones. Collections are worked out
    once all they build on are: each round takes those that are ready together, in one shuffle of their candidates,
    so there are as many rounds as the longest chain of collections.
    """
    collections = collections.where(~F.col("collection_id").startswith(GLOBAL_PREFIX))
    links = cut_lineage(_links(collections))
    circular = cut_lineage(shortest_hops(links.select("src", "dst")).where("src = dst").select(F.col("src").alias("collection_id")))
    direct = collections.select("collection_id", F.explode("rules").alias("r")).where("r.rule_type = 'direct'").select("collection_id", F.col("r.resource_id").alias("machine_id"))
    direct = cut_lineage(direct.distinct().join(devices.select("machine_id").distinct(), "machine_id", "left_semi").select("collection_id", "machine_id"))

    members = direct.where("false").withColumn("direct", F.lit(True))
    pending = cut_lineage(collections.select("collection_id").distinct().join(circular, "collection_id", "left_anti"))
    while not pending.isEmpty():
        waiting = links.join(pending.select(F.col("collection_id").alias("dst")), "dst", "left_semi").select(F.col("src").alias("collection_id"))
        ready = cut_lineage(pending.join(waiting, "collection_id", "left_anti"))
        used = links.join(ready.select(F.col("collection_id").alias("src")), "src", "left_semi")
        through = used.join(members.select(F.col("collection_id").alias("dst"), "machine_id"), "dst").select(F.col("src").alias("collection_id"), "machine_id", "kind")
        candidates = direct.join(ready, "collection_id", "left_semi").withColumn("kind", F.lit("direct")).unionByName(through)
        has = lambda kind: F.max(F.col("kind") == kind).alias(kind)
        limited = used.where("kind = 'limit'").select(F.col("src").alias("collection_id"), F.lit(True).alias("limited"))
        judged = candidates.groupBy("collection_id", "machine_id").agg(*map(has, ("direct", "include", "exclude", "limit"))).join(limited, "collection_id", "left")
        new = cut_lineage(judged.where("(direct OR include) AND NOT exclude AND (limit OR limited IS NULL)").select("collection_id", "machine_id", "direct"))
        members = members.unionByName(new)
        pending = cut_lineage(pending.join(ready, "collection_id", "left_anti"))
    return members, circular
