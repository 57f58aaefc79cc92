"""Jobs that look for silent clients."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators.activity import client_activity
from fleetscope.sources.tables import Fleet

AS_OF = dt.datetime(2026, 9, 1)
SILENT_DAYS = 7


def client_activity_audit(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF, days: int = SILENT_DAYS) -> DataFrame:
    """Last sign of life of every device record, to find silent clients and stale records before a clean-up."""
    f = Fleet(spark, root)
    return client_activity(f.devices, f.host_snapshots, f.state_messages, f.deployment_results, as_of, days)


CLIENT_ACTIVITY_AUDIT_SQL = f"""
WITH signs AS (
  SELECT machine_id, ad_last_logon AS t, 1 AS rank, 'logon' AS source FROM devices
  UNION ALL SELECT machine_id, collected_at, 2, 'snapshot' FROM host_snapshots
  UNION ALL SELECT machine_id, message_time, 3, 'state' FROM state_messages
  UNION ALL SELECT machine_id, last_compliance_time, 4, 'deployment' FROM deployment_results),
latest AS (
  SELECT machine_id, t, source FROM signs WHERE t <= TIMESTAMP '{AS_OF}'
  QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY t DESC, rank) = 1)
SELECT d.machine_id, d.name, d.active, l.t AS last_seen, l.source AS last_source,
  l.t IS NULL OR l.t < TIMESTAMP '{AS_OF}' - INTERVAL {SILENT_DAYS} DAY AS silent
FROM devices d LEFT JOIN latest l ON l.machine_id = d.machine_id
"""
