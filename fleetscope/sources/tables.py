"""Table access: one Parquet table per name under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLEET_TABLES = (
    "devices",
    "bios_records",
    "cpus",
    "memory_modules",
    "logical_disks",
    "deployment_results",
    "collections",
    "update_revisions",
    "status_messages",
    "online_samples",
    "host_snapshots",
    "file_lines",
    "required_hotfixes",
    "staged_imports",
    "site_servers",
    "state_messages",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load one table; timestamps stay zone-less UTC wall-clock values."""
    return spark.read.parquet(table_path(root, name))


class Fleet:
    """Lazy accessor: ``Fleet(spark, root).devices`` reads ``<root>/devices.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
