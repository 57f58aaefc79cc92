"""Host snapshot landing job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.session import output_dir
from fleetscope.sources.sinks import write_table
from fleetscope.sources.snapshots import SNAPSHOT_COLUMNS, flag_snapshots
from fleetscope.sources.tables import Fleet


def host_snapshot_load(spark: SparkSession, root: str) -> DataFrame:
    """Distinct snapshots, written once: under ``parsed=true`` by class, and malformed ones apart under ``parsed=false``."""
    flagged = flag_snapshots(Fleet(spark, root).host_snapshots)
    written = write_table(flagged, f"{output_dir(spark, 'host_snapshot_load')}/snapshots", partition_by=["parsed", "class_name"])
    return written.filter("parsed = 'true'").select(*SNAPSHOT_COLUMNS)


HOST_SNAPSHOT_LOAD_SQL = """
SELECT DISTINCT machine_id, namespace, class_name, collected_at, properties FROM host_snapshots
WHERE NOT starts_with(class_name, '__') AND json_valid(properties) AND json_type(properties) = 'OBJECT'
"""
