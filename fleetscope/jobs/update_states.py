"""Jobs over the update states that clients report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import update_states as us
from fleetscope.sources.tables import Fleet


def update_compliance_report(spark: SparkSession, root: str) -> DataFrame:
    """Per software update, the devices that have it installed, miss it or don't need it."""
    fleet = Fleet(spark, root)
    return us.update_compliance(fleet.state_messages, fleet.update_revisions)


UPDATE_COMPLIANCE_REPORT_SQL = """
WITH latest AS (
  SELECT lower(topic_id) AS update_id, machine_id, state_id FROM state_messages
  WHERE topic_type = 500 AND state_id IN (1, 2, 3)
  QUALIFY row_number() OVER (PARTITION BY lower(topic_id), machine_id ORDER BY message_time DESC, state_id DESC) = 1),
title AS (
  SELECT lower(update_id) AS update_id, title FROM update_revisions
  QUALIFY row_number() OVER (PARTITION BY lower(update_id) ORDER BY revision_id DESC) = 1)
SELECT l.update_id, any_value(t.title) AS title, count(*) FILTER (WHERE state_id = 1) AS not_required,
  count(*) FILTER (WHERE state_id = 2) AS missing, count(*) FILTER (WHERE state_id = 3) AS installed
FROM latest l LEFT JOIN title t ON t.update_id = l.update_id GROUP BY 1
"""
