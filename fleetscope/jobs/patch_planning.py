"""Jobs that plan patch rounds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetscope.jobs.settings import AS_OF
from fleetscope.jobs.update_states import UPDATE_COMPLIANCE_REPORT_SQL
from fleetscope.operators import compliance as cp
from fleetscope.operators import patch_planning as pp
from fleetscope.operators.inventory import disk_rollup
from fleetscope.session import output_dir
from fleetscope.sources.sinks import write_table
from fleetscope.sources.tables import Fleet

PERIOD_END = dt.datetime(2026, 10, 1)
SUPERSEDED_AGE_DAYS = 30


def maintenance_calendar(spark: SparkSession, root: str, begin: dt.datetime = AS_OF, end: dt.datetime = PERIOD_END) -> DataFrame:
    """All maintenance windows of the fleet in a period, with every recurrence worked out."""
    return pp.maintenance_calendar(cp.maintenance_windows(Fleet(spark, root).host_snapshots), begin, end)


def patch_rollout_plan(spark: SparkSession, root: str, begin: dt.datetime = AS_OF, end: dt.datetime = PERIOD_END) -> DataFrame:
    """Clients that miss updates, what may block them and their next window; written as a table."""
    f = Fleet(spark, root)
    reboots, _ = cp.pending_reboot(f.host_snapshots, f.devices)
    plan = pp.patch_rollout_plan(f.devices, f.state_messages, f.update_revisions, reboots, disk_rollup(f.logical_disks), maintenance_calendar(spark, root, begin, end))
    return write_table(plan, output_dir(spark, "patch_rollout_plan"))


def decline_impact_report(spark: SparkSession, root: str) -> DataFrame:
    """What declining the superseded updates would break."""
    f = Fleet(spark, root)
    return pp.decline_impact(f.update_revisions, f.state_messages, AS_OF, SUPERSEDED_AGE_DAYS)


DECLINE_IMPACT_REPORT_SQL = f"""
WITH c AS (
  SELECT * FROM update_revisions WHERE is_latest_revision AND is_superseded AND NOT declined
    AND creation_date < TIMESTAMP '{AS_OF.isoformat(sep=' ')}' - INTERVAL {SUPERSEDED_AGE_DAYS} DAY),
e AS (
  SELECT local_update_id AS needing, unnest(list_concat(bundled_revision_ids, prerequisite_revision_ids)) AS child FROM update_revisions
  WHERE NOT declined AND local_update_id NOT IN (SELECT local_update_id FROM c)),
n AS (SELECT r.local_update_id, count(DISTINCT e.needing) AS needed_by FROM e JOIN update_revisions r ON r.revision_id = e.child GROUP BY 1),
s AS ({UPDATE_COMPLIANCE_REPORT_SQL})
SELECT c.revision_id, c.update_id, c.title, coalesce(s.missing, 0) AS missing, coalesce(s.installed, 0) AS installed,
  coalesce(n.needed_by, 0) AS needed_by, coalesce(s.missing, 0) = 0 AND coalesce(n.needed_by, 0) = 0 AS safe
FROM c LEFT JOIN s ON s.update_id = lower(c.update_id) LEFT JOIN n ON n.local_update_id = c.local_update_id
"""


def update_install_delay(spark: SparkSession, root: str) -> DataFrame:
    """How long devices take to install each update after they first report it missing."""
    return pp.update_install_delay(Fleet(spark, root).state_messages)


UPDATE_INSTALL_DELAY_SQL = """
WITH m AS (SELECT lower(topic_id) AS u, machine_id AS d, state_id, message_time AS t FROM state_messages WHERE topic_type = 500),
s AS (SELECT u, d, min(t) AS t FROM m WHERE state_id = 2 GROUP BY 1, 2),
w AS (SELECT s.u, s.d, s.t, (SELECT min(m.t) FROM m WHERE m.u = s.u AND m.d = s.d AND m.state_id = 3 AND m.t > s.t) AS i FROM s),
h AS (SELECT u, i, (epoch_us(i) - epoch_us(t)) / CAST(3600000000 AS DOUBLE) AS hours FROM w)
SELECT u AS update_id, count(*) AS devices, count(i) AS installed, median(hours) AS median_hours, max(hours) AS longest_hours FROM h GROUP BY 1
"""
