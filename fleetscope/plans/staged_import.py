"""Import run over staged devices: judge, change devices and memberships, keep the result as a version, and log the run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators.staged_imports import IMPORTED, import_staged, judge_requests
from fleetscope.plans.device_import import NEW_ID_BASE
from fleetscope.session import output_dir
from fleetscope.sources.sinks import trace_records, write_table, write_trace_log
from fleetscope.sources.versions import VersionedFleet, write_version


def collection_import_run(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Import every staged device into its own collection; returns each request's outcome and collection.

    The run starts from the newest version in ``store`` and adds the next one, with the new ``devices`` and ``collection_rules``. Without a
    store it starts from the landed tables and writes to a new one. Rejected requests are set aside in a table beside the audit log.
    """
    base = output_dir(spark, "collection_import")
    fleet = VersionedFleet(spark, root, store)
    judged = write_table(judge_requests(fleet.staged_imports, fleet.devices, fleet.collections), f"{base}/requests")
    first_id = max(NEW_ID_BASE, (fleet.devices.agg(F.max("machine_id")).first()[0] or 0) + 1)
    devices, rules = import_staged(judged, fleet.devices, fleet.collection_rules, first_id)
    write_version(fleet, store or f"{base}/store", {"devices": devices, "collection_rules": rules})

    done = F.col("outcome").isin(IMPORTED)
    write_table(judged.filter(~done).drop("_name", "_mac"), f"{base}/rejected")
    told = F.concat_ws(" ", F.lit("Request"), "request_id", F.lit("for device"), F.coalesce("computer_name", F.lit("without name")), F.lit("ended as"), "outcome")
    write_trace_log(trace_records(judged.select(told.alias("told"), F.when(done, 1).otherwise(2).alias("severity")), "told", "collection_import", "severity"), f"{base}/audit_log")
    return judged.select("request_id", "outcome", "collection_id")


COLLECTION_IMPORT_RUN_SQL = """
WITH q AS (SELECT *, lower(trim(computer_name)) AS n, lower(trim(mac)) AS m FROM staged_imports),
d AS (SELECT machine_id, lower(trim(name)) AS n, mac_addresses FROM devices),
target AS (
  SELECT q.request_id, min(c.collection_id) AS collection_id
  FROM q JOIN collections c ON lower(trim(c.name)) = lower(trim(q.collection_name)) AND starts_with(c.collection_id, q.site_code)
  GROUP BY 1 HAVING count(*) = 1),
mac AS (SELECT DISTINCT lower(trim(m)) AS m, n FROM (SELECT n, unnest(mac_addresses) AS m FROM d))
SELECT q.request_id,
  CASE WHEN coalesce(n, '') = '' OR coalesce(length(m), 0) <> 17 THEN 'invalid'
       WHEN t.collection_id IS NULL THEN 'no_collection'
       WHEN EXISTS (SELECT 1 FROM d WHERE d.n = q.n AND starts_with(CAST(d.machine_id AS VARCHAR), '20')) THEN 'replaced'
       WHEN EXISTS (SELECT 1 FROM mac WHERE mac.m = q.m AND mac.n IS DISTINCT FROM q.n) THEN 'mac_conflict'
       WHEN NOT EXISTS (SELECT 1 FROM d WHERE d.n = q.n) THEN 'new' ELSE 'existing' END AS outcome,
  t.collection_id
FROM q LEFT JOIN target t ON t.request_id = q.request_id
"""
