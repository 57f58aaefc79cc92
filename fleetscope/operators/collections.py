"""Device collections: lookups, dependency graph, folder and site exports, direct memberships.

A collection's membership rules are kept as an array column in the source
table. Memberships are rewritten in normalised form (one row per rule), so a
collection with millions of direct members never becomes one giant row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.columns import folded, trimmed_folded
from fleetscope.operators.graphs import shortest_hops

RULE_COLUMNS = ["collection_id", "rule_type", "rule_name", "resource_id", "ref_collection_id"]
RELATIONSHIP_LABELS = {1: "Limited To ", 2: "Include ", 3: "Exclude "}


def collection_rules(collections: DataFrame) -> DataFrame:
    """One row per rule element: (collection_id, rule_type, rule_name, resource_id, ref_collection_id)."""
    return (
        collections.select("collection_id", F.explode("rules").alias("r"))
        .filter(F.col("r").isNotNull())
        .select("collection_id", "r.rule_type", "r.rule_name", "r.resource_id", "r.ref_collection_id")
    )


def direct_rules(rules: DataFrame) -> DataFrame:
    return rules.filter(F.col("rule_type") == "direct").select(
        "collection_id", "resource_id", "rule_name"
    )


def collections_by_name(collections: DataFrame, names: Sequence[str] | DataFrame) -> DataFrame:
    """Collections whose name equals a listed name (case-insensitive, trailing blanks ignored).

    A short list is an ``isin`` filter; a long list given as a DataFrame with a
    ``name`` column is a semi-join.
    """
    cols = ["collection_id", "name", "object_path", "member_count"]
    if isinstance(names, DataFrame):
        keys = names.select(folded("name").alias("_k")).distinct()
        return collections.withColumn("_k", folded("name")).join(keys, "_k", "left_semi").select(*cols)
    keys = sorted({n.rstrip(" ").lower() for n in names})
    return collections.filter(folded("name").isin(keys)).select(*cols)


def dependency_edges(collections: DataFrame) -> DataFrame:
    """Typed edges (collection_id, dependency_id, relationship_type) to existing collections."""
    limit = collections.filter(F.col("limit_to_collection_id").isNotNull()).select(
        "collection_id", F.col("limit_to_collection_id").alias("dependency_id"), F.lit(1).alias("relationship_type")
    )
    refs = collection_rules(collections).filter(F.col("rule_type").isin("include", "exclude")).select(
        "collection_id",
        F.col("ref_collection_id").alias("dependency_id"),
        F.when(F.col("rule_type") == "include", F.lit(2)).otherwise(F.lit(3)).alias("relationship_type"),
    )
    edges = limit.unionByName(refs).filter(F.col("dependency_id").isNotNull())
    targets = collections.select(F.col("collection_id").alias("dependency_id"), F.col("name").alias("dependency_name"))
    return edges.join(targets, "dependency_id", "inner")


def collection_dependencies(collections: DataFrame, ids: Sequence[str] | None = None) -> DataFrame:
    """One-hop labelled dependencies of the listed collections (all when ``ids`` is None)."""
    edges = dependency_edges(collections)
    if ids is not None:
        edges = edges.filter(F.col("collection_id").isin(list(ids)))
    label = F.concat(
        F.when(F.col("relationship_type") == 1, F.lit(RELATIONSHIP_LABELS[1]))
        .when(F.col("relationship_type") == 2, F.lit(RELATIONSHIP_LABELS[2]))
        .when(F.col("relationship_type") == 3, F.lit(RELATIONSHIP_LABELS[3])),
        F.col("dependency_name"),
        F.lit(" ("),
        F.col("dependency_id"),
        F.lit(")"),
    )
    return edges.select("collection_id", "dependency_id", "dependency_name", label.alias("relationship")).distinct()


def collection_dependency_closure(collections: DataFrame) -> DataFrame:
    edges = dependency_edges(collections).select(F.col("collection_id").alias("src"), F.col("dependency_id").alias("dst"))
    return shortest_hops(edges).select(
        F.col("src").alias("collection_id"), F.col("dst").alias("depends_on"), "hops"
    )


def collections_in_folder(collections: DataFrame, folder: str) -> DataFrame:
    return collections.filter(F.col("object_path") == folder).select("collection_id", "name")


def site_collections(collections: DataFrame, site_code: str) -> DataFrame:
    """Collections of one site (ID prefix, case-insensitive) with the limiting collection's name."""
    names = collections.select(
        F.col("collection_id").alias("limit_to_collection_id"), F.col("name").alias("limit_to_collection_name")
    )
    site = collections.filter(F.lower(F.col("collection_id")).startswith(site_code.lower()))
    return (
        site.join(names, "limit_to_collection_id", "left")
        .select(
            "collection_id", "name", "object_path", "member_count", "limit_to_collection_name",
            "is_reference", "last_change_time", "comment",
        )
        .orderBy("name", "collection_id")
    )


def resolve_devices(requests: DataFrame, devices: DataFrame, name_col: str = "computer_name") -> DataFrame:
    """Requests joined to every device whose name matches (case-insensitive, outer blanks trimmed)."""
    dev = devices.select(F.col("machine_id").alias("resource_id"), F.col("name").alias("device_name"), trimmed_folded("name").alias("_k"))
    return requests.withColumn("_k", trimmed_folded(name_col)).join(dev, "_k", "inner").drop("_k")


def add_memberships(
    collections: DataFrame, requests: DataFrame, devices: DataFrame, collection_id: str, rules: DataFrame | None = None
) -> DataFrame:
    """All direct rules after adding the resolved requested devices to ``collection_id``.

    Idempotent: a device that already has a direct rule there is skipped.
    One row per (collection_id, resource_id). ``rules`` has one row per rule; by default they are
    taken from the lists in ``collections``.
    """
    wanted = resolve_devices(requests, devices).select("resource_id", F.col("device_name").alias("rule_name"))
    return add_devices(collections, wanted, collection_id, rules)


def add_devices(collections: DataFrame, wanted: DataFrame, collection_id: str, rules: DataFrame | None = None) -> DataFrame:
    """As ``add_memberships``, for devices known by id: ``wanted`` has resource_id and rule_name."""
    rules = collection_rules(collections) if rules is None else rules
    existing = direct_rules(rules).groupBy("collection_id", "resource_id").agg(F.min("rule_name").alias("rule_name"))
    wanted = wanted.groupBy("resource_id").agg(F.min("rule_name").alias("rule_name")).withColumn(
        "collection_id", F.lit(collection_id)
    )
    target = collections.filter(F.col("collection_id") == collection_id).select("collection_id")
    wanted = wanted.join(target, "collection_id", "left_semi")
    new = wanted.join(existing.filter(F.col("collection_id") == collection_id), ["collection_id", "resource_id"], "left_anti")
    return existing.unionByName(new.select("collection_id", "resource_id", "rule_name"))


def remove_memberships(
    rules: DataFrame, devices: DataFrame, names: DataFrame, collection_ids: Sequence[str] | None = None
) -> DataFrame:
    """Remaining direct rules after removing listed device names from listed collections.

    A rule goes only if its device name (case-insensitive, trailing blanks
    ignored) is listed and a device of that name still exists. ``names`` has
    a ``name`` column; ``collection_ids`` None means every collection. ``rules`` has one row per rule.
    """
    listed = names.select(folded("name").alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    existing_names = devices.select(folded("name").alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    removable = listed.join(existing_names, "_k", "left_semi")
    rules = direct_rules(rules).withColumn("_k", folded("rule_name"))
    if collection_ids is None:
        return rules.join(removable, "_k", "left_anti").drop("_k")
    scope = F.col("collection_id").isin(list(collection_ids))
    kept_in_scope = rules.filter(scope).join(removable, "_k", "left_anti")
    return kept_in_scope.unionByName(rules.filter(~scope)).drop("_k")

