"""Site health jobs over status messages, devices, online-client gauges and landed files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetscope.jobs.settings import AS_OF
from fleetscope.operators import health as hl
from fleetscope.sources.tables import Fleet

VOLUME_AFTER = dt.date(2026, 5, 31)
TOP_K = 10
ONLINE_DAYS = 30


def status_message_volume(spark: SparkSession, root: str) -> DataFrame:
    return hl.status_message_volume(Fleet(spark, root).status_messages, VOLUME_AFTER)


STATUS_MESSAGE_VOLUME_SQL = f"""
SELECT CAST(msg_time AS DATE) AS day, count(*) AS messages FROM status_messages
WHERE CAST(msg_time AS DATE) > DATE '{VOLUME_AFTER.isoformat()}' GROUP BY 1
"""


def top_status_messages(spark: SparkSession, root: str) -> DataFrame:
    return hl.top_status_messages(Fleet(spark, root).status_messages, TOP_K)


TOP_STATUS_MESSAGES_SQL = f"""
SELECT message_id, upper(component) AS component, count(*) AS messages FROM status_messages
GROUP BY 1, 2 ORDER BY messages DESC, message_id ASC, component ASC LIMIT {TOP_K}
"""


def top_status_errors(spark: SparkSession, root: str) -> DataFrame:
    return hl.top_status_errors(Fleet(spark, root).status_messages, TOP_K)


TOP_STATUS_ERRORS_SQL = f"""
SELECT message_id, win32_error, count(*) AS messages FROM status_messages
GROUP BY 1, 2 ORDER BY messages DESC, message_id ASC, win32_error ASC NULLS FIRST LIMIT {TOP_K}
"""


def clients_per_management_point(spark: SparkSession, root: str) -> DataFrame:
    return hl.clients_per_management_point(Fleet(spark, root).devices)


CLIENTS_PER_MANAGEMENT_POINT_SQL = """
SELECT upper(rtrim(last_mp_server)) AS server, count(DISTINCT machine_id) AS clients FROM devices
WHERE upper(rtrim(last_mp_server)) <> '' GROUP BY 1
"""


def hourly_online_clients(spark: SparkSession, root: str) -> DataFrame:
    return hl.hourly_online_clients(Fleet(spark, root).online_samples, AS_OF, ONLINE_DAYS)


HOURLY_ONLINE_CLIENTS_SQL = f"""
SELECT date_trunc('hour', sample_time) AS hour, CAST(sum(internet_online) AS BIGINT) AS internet,
  CAST(sum(intranet_online) AS BIGINT) AS intranet, CAST(sum(gateway_online) AS BIGINT) AS gateway
FROM online_samples
WHERE date_trunc('hour', sample_time) > TIMESTAMP '{AS_OF.isoformat(sep=' ')}' - INTERVAL {ONLINE_DAYS} DAY
GROUP BY 1
"""


def inbox_backlog(spark: SparkSession, root: str) -> DataFrame:
    return hl.inbox_backlog(Fleet(spark, root).file_lines)


INBOX_BACKLOG_SQL = """
WITH f AS (SELECT DISTINCT file_path, string_split(file_path, '/') AS p FROM file_lines),
d AS (SELECT file_path, array_to_string(p[1:i], '/') AS directory
      FROM (SELECT file_path, p, unnest(range(1, len(p))) AS i FROM f))
SELECT directory, count(DISTINCT file_path) AS files FROM d GROUP BY 1
UNION ALL
SELECT NULL, count(*) FROM f
"""
