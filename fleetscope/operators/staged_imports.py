"""Import of staged devices, each into the collection that its own request names.

All requests are judged against the tables as they are before the run, by joins with one row per name, address and collection name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.columns import trimmed_folded
from fleetscope.operators.imports import MAC_LENGTH, number_devices
from fleetscope.session import cut_lineage

#: Ids of records that discovery made, not a client, start like this.
DISCOVERED = "20"
#: Outcomes that change devices or memberships.
IMPORTED = ["replaced", "new", "existing"]


def _is_discovered(machine_id: str) -> F.Column:
    return F.col(machine_id).cast("string").startswith(DISCOVERED)


def _target_collections(requests: DataFrame, collections: DataFrame) -> DataFrame:
    """request_id and collection_id, where exactly one collection of the site has the name."""
    named = collections.select(trimmed_folded("name").alias("_collection"), F.col("collection_id").alias("_id"))
    found = requests.join(named, "_collection").filter(F.col("_id").startswith(F.col("site_code")))
    return found.groupBy("request_id").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("collection_id")).filter("_n = 1").drop("_n")


def judge_requests(requests: DataFrame, devices: DataFrame, collections: DataFrame) -> DataFrame:
    """Every request with its outcome and collection_id, and with ``_name`` and ``_mac`` as they compare.

    Outcomes, the first that fits: invalid (no name, or a MAC without 17 characters), no_collection, replaced (a discovered record has
    the name), mac_conflict (a device of another name has the MAC), new (no device has the name) or existing. Outer blanks and case don't
    matter, and NULL equals nothing.
    """
    asked = requests.withColumns({"_name": trimmed_folded("computer_name"), "_mac": trimmed_folded("mac"), "_collection": trimmed_folded("collection_name")})
    named = devices.select("machine_id", trimmed_folded("name").alias("_name"), "mac_addresses")
    names = named.filter("_name IS NOT NULL").groupBy("_name").agg(F.bool_or(_is_discovered("machine_id")).alias("_discovered"))
    # Whether a MAC has an owner of another name follows from its least and greatest owner's name and whether one has none.
    owners = (
        named.select(F.coalesce("_name", F.lit("")).alias("_owner"), F.explode("mac_addresses").alias("_mac"))
        .groupBy(trimmed_folded("_mac").alias("_mac"))
        .agg(F.min("_owner").alias("_first"), F.max("_owner").alias("_last"))
    )
    conflict = F.coalesce((F.col("_first") != F.col("_name")) | (F.col("_last") != F.col("_name")), F.lit(False))
    valid = (F.col("_name") != "") & (F.length("_mac") == MAC_LENGTH)
    outcome = (
        F.when(~F.coalesce(valid, F.lit(False)), "invalid")
        .when(F.col("collection_id").isNull(), "no_collection")
        .when(F.col("_discovered"), "replaced")
        .when(conflict, "mac_conflict")
        .when(F.col("_discovered").isNull(), "new")
        .otherwise("existing")
    )
    return (
        asked.join(_target_collections(asked, collections), "request_id", "left")
        .join(names, "_name", "left")
        .join(owners, "_mac", "left")
        .select(*requests.columns, "_name", "_mac", outcome.alias("outcome"), "collection_id")
    )


def import_staged(judged: DataFrame, devices: DataFrame, rules: DataFrame, first_id: int) -> tuple[DataFrame, DataFrame]:
    """(devices, membership rules) after the run, from rows of ``judge_requests``.

    Discovered records of replaced devices are deleted with their direct rules. Replaced and new devices that then have no record
    get one, with the MAC of their first request and ids from ``first_id`` on. All records of an imported name become direct members of
    the request's collection, once each. Nothing changes for other requests, so a second run on the result adds nothing.
    """
    # Both results need the requests several times, and a run on the results of another would judge them anew each time.
    judged = cut_lineage(judged)
    imported = judged.filter(F.col("outcome").isin(IMPORTED))
    replaced = judged.filter("outcome = 'replaced'").select("_name").distinct()
    named = devices.withColumn("_name", trimmed_folded("name"))
    deleted = named.filter(_is_discovered("machine_id")).join(replaced, "_name", "left_semi").select("machine_id")
    kept = named.join(deleted, "machine_id", "left_anti")

    first = F.min(F.struct("request_id", F.upper("_mac").alias("mac"))).alias("first")
    lacking = imported.groupBy(F.upper("_name").alias("name_u"), "_name").agg(first).join(kept.select("_name").distinct(), "_name", "left_anti")
    added = number_devices(lacking.select("name_u", "first.mac"), first_id).select(
        "machine_id", F.col("name_u").alias("name"), F.lit("Workstation").alias("system_role"), F.lit(1).alias("active"), F.lit(0).alias("obsolete"),
        F.lit(0).alias("client"), F.array("mac").alias("mac_addresses"),
        *(F.array().cast("array<string>").alias(c) for c in ("ip_addresses", "ip_subnets")),
    )
    after = kept.drop("_name").unionByName(added, allowMissingColumns=True)

    members = after.select(F.col("machine_id").alias("resource_id"), F.col("name").alias("rule_name"), trimmed_folded("name").alias("_name"))
    members = imported.select("_name", "collection_id").distinct().join(members, "_name").drop("_name")
    left = rules.join(deleted.withColumnRenamed("machine_id", "resource_id"), "resource_id", "left_anti")
    new = members.join(left.filter("rule_type = 'direct'"), ["collection_id", "resource_id"], "left_anti").withColumn("rule_type", F.lit("direct"))
    return after, left.unionByName(new, allowMissingColumns=True)
