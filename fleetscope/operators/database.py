"""Reports over database statistics gathered from many servers: index upkeep and file sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fragmentation thresholds (percent) and the fill factor of a rebuild.
REORGANIZE_ABOVE = 5.0
REBUILD_FROM = 30.0
REBUILD_FILL_FACTOR = 80


def index_maintenance_report(stats: DataFrame, tables: DataFrame, schemas: DataFrame, indexes: DataFrame,
                             low: float = REORGANIZE_ABOVE, high: float = REBUILD_FROM) -> DataFrame:
    """Named indexes above ``low`` percent fragmentation, worst first, with the action to take.

    ``stats`` (database_id, object_id, index_id, fragmentation), ``tables`` (database_id, object_id,
    schema_id, table_name), ``schemas`` (database_id, schema_id, schema_name), ``indexes``
    (database_id, object_id, index_id, index_name).
    """
    rows = (
        stats.filter(F.col("fragmentation") > low)
        .join(tables, ["database_id", "object_id"])
        .join(schemas, ["database_id", "schema_id"])
        .join(indexes.filter(F.col("index_name").isNotNull()), ["database_id", "object_id", "index_id"])
    )
    action = F.when(F.col("fragmentation") < high, F.lit("REORGANIZE")).otherwise(
        F.lit(f"REBUILD WITH (FILLFACTOR = {REBUILD_FILL_FACTOR})")
    )
    return rows.select("database_id", "schema_name", "table_name", "index_name", "fragmentation", action.alias("action")).orderBy(
        F.desc("fragmentation")
    )


def database_size_report(files: DataFrame) -> DataFrame:
    """File size in MB (8 KB pages * 8 / 1024, integer division) per database and file, before and after.

    ``files`` (database, name, stage, size_pages).
    """
    mb = F.expr("(size_pages * 8) div 1024")
    return files.withColumn("size_mb", mb).groupBy("database", "name").pivot("stage", ["before", "after"]).agg(F.first("size_mb"))
