"""Deployment report jobs over deployment results and devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.functions.lookups import ENFORCEMENT_STATES
from fleetscope.jobs.settings import AS_OF_DATE, DEFAULT_SITE, SITE_RULES, sql_site_case, sql_str
from fleetscope.operators import deployments as dep
from fleetscope.session import output_dir
from fleetscope.sources.sinks import write_table
from fleetscope.sources.tables import Fleet

METERING_RULE_ID = 16777301
METERING_DAYS = 90


def app_deployment_status(spark: SparkSession, root: str) -> DataFrame:
    """Decoded deployment state per device; written as a report table."""
    f = Fleet(spark, root)
    report = dep.app_deployment_status(f.deployment_results, f.devices)
    return write_table(report, output_dir(spark, "app_deployment_status"))


_STATE_CASE = "CASE r.enforcement_state " + " ".join(f"WHEN {k} THEN {sql_str(v)}" for k, v in ENFORCEMENT_STATES.items()) + " END"

APP_DEPLOYMENT_STATUS_SQL = f"""
SELECT DISTINCT d.name AS machine_name, r.application_name, r.collection_name, r.descript, r.enforcement_state,
  {_STATE_CASE} AS state_label, r.last_compliance_time
FROM deployment_results r JOIN devices d ON d.machine_id = r.machine_id
WHERE r.enforcement_state IS NOT NULL
"""


def deployment_state_pivot(spark: SparkSession, root: str) -> DataFrame:
    return dep.deployment_state_pivot(Fleet(spark, root).deployment_results)


DEPLOYMENT_STATE_PIVOT_SQL = """
SELECT collection_name, enforcement_state, count(DISTINCT machine_id) AS devices
FROM deployment_results WHERE enforcement_state IS NOT NULL GROUP BY 1, 2
"""


def deployment_success_by_site(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return dep.deployment_success_by_site(f.deployment_results, f.devices, SITE_RULES, DEFAULT_SITE)


DEPLOYMENT_SUCCESS_BY_SITE_SQL = f"""
WITH r AS (
  SELECT {sql_site_case('d.name')} AS site, r.application_name, r.machine_id,
         CAST(floor(r.enforcement_state / 1000.0) AS INTEGER) AS c
  FROM deployment_results r JOIN devices d ON d.machine_id = r.machine_id
  WHERE r.enforcement_state IS NOT NULL)
SELECT site, application_name, count(DISTINCT machine_id) AS devices,
  count(DISTINCT CASE WHEN c = 1 THEN machine_id END) AS success,
  count(DISTINCT CASE WHEN c = 2 THEN machine_id END) AS in_progress,
  count(DISTINCT CASE WHEN c = 3 THEN machine_id END) AS not_applicable,
  count(DISTINCT CASE WHEN c = 5 THEN machine_id END) AS failed
FROM r GROUP BY 1, 2
"""


def approx_devices_per_assignment(spark: SparkSession, root: str) -> DataFrame:
    return dep.approx_devices_per_assignment(Fleet(spark, root).deployment_results)


# Exact distinct counts; the sketch is exact below 16384 devices per assignment.
APPROX_DEVICES_PER_ASSIGNMENT_SQL = """
SELECT assignment_id, min(application_name) AS application_name, count(DISTINCT machine_id) AS devices
FROM deployment_results GROUP BY assignment_id
"""


def metered_usage(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return dep.metered_usage(f.devices, f.host_snapshots, METERING_RULE_ID, AS_OF_DATE, METERING_DAYS)


METERED_USAGE_SQL = f"""
WITH u AS (
  SELECT machine_id, json_extract_string(properties, '$.FileName') AS file_name,
    TRY_CAST(json_extract_string(properties, '$.MeteringRuleID') AS BIGINT) AS rule_id,
    TRY_CAST(json_extract_string(properties, '$.LastUsage') AS TIMESTAMP) AS last_usage
  FROM host_snapshots
  WHERE class_name = 'SoftwareUsage' AND json_valid(properties) AND json_type(properties) = 'OBJECT')
SELECT u.machine_id, d.name, d.domain, d.client, u.file_name, u.last_usage
FROM u JOIN devices d ON d.machine_id = u.machine_id
WHERE u.rule_id = {METERING_RULE_ID}
  AND date_diff('day', CAST(u.last_usage AS DATE), DATE '{AS_OF_DATE.isoformat()}') < {METERING_DAYS}
"""


def deployment_state_matrix(spark: SparkSession, root: str) -> DataFrame:
    return dep.deployment_state_matrix(Fleet(spark, root).deployment_results)


DEPLOYMENT_STATE_MATRIX_SQL = """
WITH r AS (
  SELECT collection_name, machine_id, CAST(floor(enforcement_state / 1000.0) AS INTEGER) AS c
  FROM deployment_results WHERE enforcement_state IS NOT NULL)
SELECT collection_name, count(DISTINCT machine_id) AS devices,
  count(DISTINCT CASE WHEN c = 1 THEN machine_id END) AS success,
  count(DISTINCT CASE WHEN c = 2 THEN machine_id END) AS in_progress,
  count(DISTINCT CASE WHEN c = 3 THEN machine_id END) AS requirements_not_met,
  count(DISTINCT CASE WHEN c = 4 THEN machine_id END) AS unknown,
  count(DISTINCT CASE WHEN c = 5 THEN machine_id END) AS failed
FROM r GROUP BY 1
"""


def host_deployments(spark: SparkSession, root: str) -> DataFrame:
    """Application deployments of every host with the latest reported state and time."""
    f = Fleet(spark, root)
    return dep.host_deployments(f.deployment_results, f.devices)


HOST_DEPLOYMENTS_SQL = """
WITH latest AS (
  SELECT machine_id, assignment_id, application_name, collection_name, enforcement_state, last_compliance_time FROM deployment_results
  QUALIFY row_number() OVER (PARTITION BY machine_id, assignment_id, application_name, collection_name
    ORDER BY last_compliance_time DESC NULLS LAST, enforcement_state DESC NULLS LAST) = 1),
types AS (
  SELECT machine_id, assignment_id, application_name, collection_name, count(DISTINCT descript) AS deployment_types
  FROM deployment_results GROUP BY ALL)
SELECT l.machine_id, l.assignment_id, l.application_name, l.collection_name, d.name, t.deployment_types, l.enforcement_state,
  coalesce(strftime(l.last_compliance_time, '%Y/%m/%d %H:%M:%S'), 'N/A') AS last_reported
FROM latest l JOIN types t USING (machine_id, assignment_id, application_name, collection_name) LEFT JOIN devices d ON d.machine_id = l.machine_id
"""


def deployment_rollout_progress(spark: SparkSession, root: str) -> DataFrame:
    """How fast each deployment spreads: devices done per day and the share of targeted devices reached."""
    return dep.rollout_progress(Fleet(spark, root).deployment_results)


DEPLOYMENT_ROLLOUT_PROGRESS_SQL = """
WITH done AS (
  SELECT assignment_id, machine_id, CAST(min(last_compliance_time) AS DATE) AS day FROM deployment_results
  WHERE enforcement_state BETWEEN 1000 AND 1999 AND last_compliance_time IS NOT NULL GROUP BY 1, 2),
days AS (SELECT assignment_id, day, count(*) AS new_devices FROM done GROUP BY 1, 2),
targets AS (SELECT assignment_id, count(DISTINCT machine_id) AS targeted FROM deployment_results GROUP BY 1)
SELECT d.assignment_id, d.day, d.new_devices,
  (SELECT count(*) FROM done x WHERE x.assignment_id = d.assignment_id AND x.day <= d.day) AS done_devices, t.targeted,
  (SELECT count(*) FROM done x WHERE x.assignment_id = d.assignment_id AND x.day <= d.day) / t.targeted AS share
FROM days d JOIN targets t ON t.assignment_id = d.assignment_id
"""
