"""Jobs over site servers and the state messages that clients send them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import site_services as ss
from fleetscope.sources.tables import Fleet

#: Endpoints of the management points' own service.
ENDPOINT = "SMS_MP"
#: Part of the topic ids whose messages are decoded; all ids hold a hyphen.
TOPIC = "-"


def management_point_report(spark: SparkSession, root: str) -> DataFrame:
    """Online clients, connections, threads and overload of every management point."""
    return ss.management_points(Fleet(spark, root).site_servers)


MANAGEMENT_POINT_REPORT_SQL = f"""
WITH role AS (
  SELECT DISTINCT server_id, r.internet_enabled, r.shared, r.ssl_state
  FROM (SELECT server_id, unnest(roles) AS r FROM site_servers) WHERE r.role_name = '{ss.MANAGEMENT_POINT}'),
online AS (
  SELECT server_id, CAST(sum(c.online_status) AS BIGINT) AS online_clients
  FROM (SELECT server_id, unnest(clients) AS c FROM site_servers) GROUP BY 1),
busy AS (
  SELECT server_id, count(*) AS connections FROM (SELECT server_id, unnest(connections) AS c FROM site_servers)
  WHERE lower(c.state) = 'established' AND c.local_port IN (80, 8530) GROUP BY 1)
SELECT s.server_id, s.site_code, lower(s.server_name) AS server_name, role.internet_enabled, role.shared, role.ssl_state,
  s.report_time, o.online_clients, coalesce(b.connections, 0) AS connections, s.thread_count AS threads,
  coalesce(s.thread_count >= {ss.MAX_AGENT_THREADS}, false) OR coalesce(b.connections, 0) >= {ss.MAX_CONNECTIONS} AS overloaded
FROM site_servers s JOIN role ON role.server_id = s.server_id JOIN online o ON o.server_id = s.server_id
LEFT JOIN busy b ON b.server_id = s.server_id
"""


def service_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Servers and roles that offer the management-point service."""
    roles = Fleet(spark, root).site_servers.select("server_id", "site_code", F.explode("roles").alias("r")).select("server_id", "site_code", "r.role_name", "r.endpoint_name")
    return ss.service_endpoints(roles.distinct(), ENDPOINT)


SERVICE_ENDPOINTS_SQL = f"""
SELECT DISTINCT server_id, site_code, r.role_name, r.endpoint_name FROM (SELECT server_id, site_code, unnest(roles) AS r FROM site_servers)
WHERE contains(lower(r.endpoint_name), '{ENDPOINT.lower()}')
"""


def decode_state_messages(spark: SparkSession, root: str) -> DataFrame:
    """Distinct state messages of updates and assignments with their state in words; NULL for undocumented ones."""
    messages = Fleet(spark, root).state_messages.distinct().withColumnRenamed("topic_type", "state_type")
    return ss.decode_state_messages(messages, TOPIC).select("machine_id", "state_type", "topic_id", "state_id", "state_name", "message_time")


_CODES = ", ".join(f"({t}, {s}, '{name}')" for t, s, name in ss.STATE_MESSAGE_CODES)
DECODE_STATE_MESSAGES_SQL = f"""
SELECT m.machine_id, m.topic_type AS state_type, m.topic_id, m.state_id, c.name AS state_name, m.message_time
FROM (SELECT DISTINCT * FROM state_messages) m LEFT JOIN (VALUES {_CODES}) c(t, s, name) ON c.t = m.topic_type AND c.s = m.state_id
WHERE contains(m.topic_id, '{TOPIC}')
"""
