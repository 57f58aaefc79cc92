"""Versions of fleet tables: what a run changed, written so that the next run starts from it.

A version is a folder with whole Parquet tables. It counts only once it is listed in the store's ``commits`` table, which happens after all
its tables are written; so readers never see half of a run, and earlier versions stay readable.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators.collections import RULE_COLUMNS, collection_rules
from fleetscope.sources.tables import Fleet, read_table, table_path

COMMITS = "version bigint, path string, tables array<string>"


def commits(spark: SparkSession, store: str) -> DataFrame:
    """The versions of a store; none if nothing was written yet."""
    try:
        return spark.read.schema(COMMITS).parquet(f"{store.rstrip('/')}/commits")
    except AnalysisException:
        return spark.createDataFrame([], COMMITS)


class VersionedFleet(Fleet):
    """The fleet's tables with those of the store's newest version in place of the landed ones.

    ``collection_rules`` has one row per membership rule. Until a version holds it, the rules are taken from the lists in the landed
    ``collections``. Versions keep them apart, so a collection of the whole fleet is never gathered in one row.
    """

    def __init__(self, spark: SparkSession, root: str, store: str | None = None):
        super().__init__(spark, root)
        self.store = store
        rows = commits(spark, store).orderBy(F.desc("version"), F.desc("path")).limit(1).collect() if store else []
        self.version, self.path, self.tables = rows[0] if rows else (0, "", [])

    def __getattr__(self, name: str) -> DataFrame:
        if name in self.__dict__.get("tables", ()):
            return read_table(self.spark, self.path, name)
        if name == "collection_rules":
            return collection_rules(self.collections)
        return super().__getattr__(name)


def write_version(fleet: VersionedFleet, store: str, tables: dict[str, DataFrame]) -> VersionedFleet:
    """Write changed tables as the version after the one that ``fleet`` read, and return the fleet as it is now.

    Tables that an earlier version changed and this one doesn't are written again, so that a version is whole by itself.
    """
    spark = fleet.spark
    path = f"{store.rstrip('/')}/version={fleet.version + 1}-{uuid.uuid4().hex[:12]}"
    tables = {name: getattr(fleet, name) for name in fleet.tables} | tables
    for name, table in tables.items():
        table.write.parquet(table_path(path, name))
    spark.createDataFrame([(fleet.version + 1, path, sorted(tables))], COMMITS).coalesce(1).write.mode("append").parquet(f"{store.rstrip('/')}/commits")
    return VersionedFleet(spark, fleet.root, store)


def with_direct_rules(rules: DataFrame, direct: DataFrame) -> DataFrame:
    """All membership rules, the direct ones replaced by ``direct`` (collection_id, resource_id, rule_name)."""
    direct = direct.select("collection_id", F.lit("direct").alias("rule_type"), "rule_name", "resource_id", F.lit(None).cast("string").alias("ref_collection_id"))
    return rules.filter(~F.coalesce(F.col("rule_type") == "direct", F.lit(False))).select(*RULE_COLUMNS).unionByName(direct)
