"""Log jobs over landed lines: trace and web log ingest, web-request tails, scan results, firewall captures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import logs as lg
from fleetscope.operators.timeline import host_event_timeline as merged_timeline
from fleetscope.session import output_dir
from fleetscope.sources.log_store import lines_of_day, store_lines
from fleetscope.sources.sinks import write_table
from fleetscope.sources.tables import Fleet
from fleetscope.sources.trace_log import RECORD_COLUMNS, parse_trace_lines
from fleetscope.sources.web_log import REQUEST_COLUMNS, flag_web_lines, parse_web_lines

RECENT_N = 100
#: Last requests of each file in which one client's requests are looked for.
CLIENT_N = 1000
CLIENT_IP = "10.0.1.24"
WEB_DAY = dt.date(2026, 5, 1)


def _trace_records(spark: SparkSession, root: str) -> DataFrame:
    records, _ = parse_trace_lines(Fleet(spark, root).file_lines)
    return records


def _web_requests(spark: SparkSession, root: str) -> DataFrame:
    requests, _, _ = parse_web_lines(Fleet(spark, root).file_lines)
    return requests


def trace_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Parse client trace logs; writes the records table and the quarantined lines."""
    records, stray = parse_trace_lines(Fleet(spark, root).file_lines, materialize=True)
    base = output_dir(spark, "trace_log_ingest")
    write_table(stray, f"{base}/quarantine")
    return write_table(records, f"{base}/records").select(*RECORD_COLUMNS)


TRACE_RECORDS_SQL = r"""
WITH r AS (SELECT file_path, line_no, line FROM file_lines WHERE starts_with(file_path, 'clientlogs/')),
m AS (
  SELECT *, strpos(line, '<![LOG[') > 0 AS st,
    coalesce(sum(CASE WHEN regexp_matches(line, 'file="[^"]*">') THEN 1 ELSE 0 END) OVER (
      PARTITION BY file_path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS eb
  FROM r),
m2 AS (
  SELECT *, max(CASE WHEN st THEN line_no END) OVER w AS rec, max(CASE WHEN st THEN eb END) OVER w AS rec_e
  FROM m WINDOW w AS (PARTITION BY file_path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
g AS (
  SELECT file_path, rec AS line_no, string_agg(line, chr(10) ORDER BY line_no) AS a
  FROM m2 WHERE rec IS NOT NULL AND eb = rec_e GROUP BY 1, 2),
t AS (SELECT file_path, line_no, substr(a, strpos(a, '<![LOG[')) AS text FROM g),
p AS (
  SELECT file_path, line_no, regexp_extract(text,
    '(?s)<!\[LOG\[(.*?)\]LOG\]!><time="([^"]*)" date="([^"]*)" component="([^"]*)" context="([^"]*)" type="([^"]*)" thread="([^"]*)" file="([^"]*)">',
    ['message', 'time', 'date', 'component', 'context', 'type', 'thread', 'file']) AS f
  FROM t
  WHERE regexp_matches(text,
    '(?s)<!\[LOG\[(.*?)\]LOG\]!><time="([^"]*)" date="([^"]*)" component="([^"]*)" context="([^"]*)" type="([^"]*)" thread="([^"]*)" file="([^"]*)">'))
SELECT split_part(file_path, '/', 2) AS host, file_path, line_no, f.message AS message,
  CASE WHEN regexp_full_match(f.date, '\d{2}-\d{2}-\d{4}') AND regexp_full_match(substr(f.time, 1, 12), '\d{2}:\d{2}:\d{2}\.\d{3}')
       THEN try_strptime(f.date || ' ' || substr(f.time, 1, 12), '%m-%d-%Y %H:%M:%S.%g') END AS ts,
  TRY_CAST(substr(f.time, 13) AS INTEGER) AS bias, f.component AS component, f.context AS context,
  TRY_CAST(f.type AS INTEGER) AS severity, TRY_CAST(f.thread AS INTEGER) AS thread, f.file AS source_file
FROM p
"""

TRACE_LOG_INGEST_SQL = TRACE_RECORDS_SQL


def web_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Parse web logs by each file's header, in one pass; requests and both kinds of quarantined lines are partitions of one table."""
    flagged = flag_web_lines(Fleet(spark, root).file_lines)
    written = write_table(flagged, output_dir(spark, "web_log_ingest/lines"), ["outcome"])
    return written.filter("outcome = 'request'").select(*REQUEST_COLUMNS)


WEB_REQUESTS_SQL = """
WITH r AS (SELECT file_path, line_no, line FROM file_lines WHERE starts_with(file_path, 'iislogs/')),
h AS (SELECT file_path, trim(substr(line, 9)) AS h FROM r WHERE starts_with(line, '#Fields:')),
pf AS (SELECT file_path, count(DISTINCT h) AS n, min(h) AS h FROM h GROUP BY 1),
good AS (SELECT file_path, string_split(h, ' ') AS f FROM pf WHERE n = 1),
d AS (
  SELECT r.file_path, r.line_no, string_split(r.line, ' ') AS t, g.f
  FROM r JOIN good g ON g.file_path = r.file_path WHERE NOT starts_with(r.line, '#')),
ok AS (SELECT * FROM d WHERE len(t) = len(f))
SELECT file_path, line_no,
  TRY_CAST(t[list_position(f, 'date')] || ' ' || t[list_position(f, 'time')] AS TIMESTAMP) AS ts,
  t[list_position(f, 'c-ip')] AS c_ip,
  TRY_CAST(t[list_position(f, 's-port')] AS INTEGER) AS s_port,
  t[list_position(f, 'cs-method')] AS cs_method,
  t[list_position(f, 'cs-uri-stem')] AS cs_uri_stem,
  nullif(t[list_position(f, 'cs-uri-query')], '-') AS cs_uri_query,
  TRY_CAST(t[list_position(f, 'sc-status')] AS INTEGER) AS sc_status,
  TRY_CAST(t[list_position(f, 'time-taken')] AS INTEGER) AS time_taken
FROM ok
"""

WEB_LOG_INGEST_SQL = WEB_REQUESTS_SQL


def recent_web_requests(spark: SparkSession, root: str) -> DataFrame:
    return lg.recent_requests(_web_requests(spark, root), RECENT_N)


def _recent_requests_sql(n: int) -> str:
    return f"""
WITH r AS ({WEB_REQUESTS_SQL}),
k AS (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY ts DESC NULLS LAST, line_no DESC) AS rank FROM r)
SELECT file_path, line_no, CAST(rank AS INTEGER) AS rank, ts, c_ip, cs_uri_stem, sc_status FROM k WHERE rank <= {n}
"""


RECENT_WEB_REQUESTS_SQL = _recent_requests_sql(RECENT_N)


def requests_from_client(spark: SparkSession, root: str) -> DataFrame:
    return lg.requests_from_client(_web_requests(spark, root), CLIENT_IP, CLIENT_N)


REQUESTS_FROM_CLIENT_SQL = f"SELECT * FROM ({_recent_requests_sql(CLIENT_N)}) WHERE c_ip = '{CLIENT_IP}'"


def web_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return lg.latency_percentiles(_web_requests(spark, root))


# Exact percentiles by rank ceil(q * n); the sketch is exact at this size.
WEB_LATENCY_PERCENTILES_SQL = f"""
WITH r AS ({WEB_REQUESTS_SQL}),
g AS (
  SELECT cs_uri_stem, sc_status, time_taken,
    row_number() OVER (PARTITION BY cs_uri_stem, sc_status ORDER BY time_taken) AS rn,
    count(*) OVER (PARTITION BY cs_uri_stem, sc_status) AS n
  FROM r WHERE time_taken IS NOT NULL)
SELECT cs_uri_stem, sc_status, max(n) AS requests,
  max(CASE WHEN rn = ceil(CAST(0.5 AS DOUBLE) * n) THEN time_taken END) AS p50,
  max(CASE WHEN rn = ceil(CAST(0.95 AS DOUBLE) * n) THEN time_taken END) AS p95
FROM g GROUP BY 1, 2
"""


def successful_scans(spark: SparkSession, root: str) -> DataFrame:
    return lg.successful_scans(_trace_records(spark, root), last_only=False)


SUCCESSFUL_SCANS_SQL = f"""
SELECT host, file_path, line_no, ts FROM ({TRACE_RECORDS_SQL})
WHERE contains(lower(message), 'successfully completed scan.')
"""


def errors_after_last_scan(spark: SparkSession, root: str) -> DataFrame:
    return lg.errors_after_last_scan(_trace_records(spark, root))


ERRORS_AFTER_LAST_SCAN_SQL = f"""
WITH t AS ({TRACE_RECORDS_SQL}),
l AS (SELECT host, max(ts) AS last_scan FROM t WHERE contains(lower(message), 'successfully completed scan.') GROUP BY 1)
SELECT t.host, t.file_path, t.line_no, t.ts, t.message, l.last_scan
FROM t JOIN l ON l.host = t.host
WHERE (contains(lower(t.message), '0x80070008') OR contains(lower(t.message), '0x80070583')) AND t.ts > l.last_scan
"""


def firewall_state(spark: SparkSession, root: str) -> DataFrame:
    return lg.firewall_state(Fleet(spark, root).file_lines)


def _fw(col: str) -> str:
    return f"(SELECT string_split(rtrim(r.line), ' ')[-1] FROM r WHERE r.file_path = h.file_path AND r.line_no = h.{col} + 2)"


FIREWALL_STATE_SQL = f"""
WITH r AS (SELECT * FROM file_lines WHERE regexp_full_match(file_path, 'captures/[^/]+/firewall\\.txt')),
h AS (
  SELECT file_path,
    min(CASE WHEN starts_with(line, 'Domain Profile Settings:') THEN line_no END) AS d,
    min(CASE WHEN starts_with(line, 'Private Profile Settings:') THEN line_no END) AS p,
    min(CASE WHEN starts_with(line, 'Public Profile Settings:') THEN line_no END) AS u
  FROM r GROUP BY 1)
SELECT split_part(h.file_path, '/', 2) AS host, {_fw('d')} AS domain_state, {_fw('p')} AS private_state, {_fw('u')} AS public_state
FROM h
"""


STALE_SCAN_DAYS = 7


def stale_scan_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Hosts whose last successful update scan is missing or older than a week before the reporting day."""
    from fleetscope.jobs.settings import AS_OF

    return lg.stale_scan_hosts(Fleet(spark, root).file_lines, _trace_records(spark, root), AS_OF, STALE_SCAN_DAYS)


def _stale_sql() -> str:
    from fleetscope.jobs.settings import AS_OF

    return f"""
WITH t AS ({TRACE_RECORDS_SQL}),
h AS (SELECT DISTINCT split_part(file_path, '/', 2) AS host FROM file_lines WHERE starts_with(file_path, 'clientlogs/')),
l AS (SELECT host, max(ts) AS last_scan FROM t WHERE contains(lower(message), 'successfully completed scan.') GROUP BY 1)
SELECT h.host, l.last_scan, CAST(date_diff('day', CAST(l.last_scan AS DATE), DATE '{AS_OF.date().isoformat()}') AS INTEGER) AS days_since
FROM h LEFT JOIN l ON l.host = h.host
WHERE l.last_scan IS NULL OR date_diff('day', CAST(l.last_scan AS DATE), DATE '{AS_OF.date().isoformat()}') > {STALE_SCAN_DAYS}
"""


STALE_SCAN_HOSTS_SQL = _stale_sql()


def web_error_rate(spark: SparkSession, root: str) -> DataFrame:
    """Hourly request and server-error counts per management-point web server."""
    return lg.web_error_rate(_web_requests(spark, root))


WEB_ERROR_RATE_SQL = f"""
WITH r AS ({WEB_REQUESTS_SQL})
SELECT split_part(file_path, '/', 2) AS server, date_trunc('hour', ts) AS hour, count(*) AS requests,
  count(*) FILTER (WHERE sc_status >= 500) AS server_errors,
  CAST(count(*) FILTER (WHERE sc_status >= 500) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS error_share
FROM r WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def web_requests_of_day(spark: SparkSession, root: str, day: dt.date = WEB_DAY, store: str | None = None) -> DataFrame:
    """All requests from the log files of one day.

    ``store`` names a folder of lines stored by kind and day (``sources.log_store``), of which only that day's are read. Without it
    the landed lines are stored first.
    """
    stored = spark.read.parquet(store) if store else store_lines(Fleet(spark, root).file_lines, output_dir(spark, "log_store"))
    requests, _, _ = parse_web_lines(lines_of_day(stored, "iislogs", day))
    return requests


WEB_REQUESTS_OF_DAY_SQL = f"SELECT * FROM ({WEB_REQUESTS_SQL}) WHERE starts_with(string_split(file_path, '/')[-1], 'u_ex{WEB_DAY:%y%m%d}')"


def client_request_load(spark: SparkSession, root: str) -> DataFrame:
    """Requests of each client per management-point web server, its busiest hour and its devices."""
    return lg.client_request_load(_web_requests(spark, root), Fleet(spark, root).devices)


CLIENT_REQUEST_LOAD_SQL = f"""
WITH r AS (SELECT split_part(file_path, '/', 2) AS server, c_ip, date_trunc('hour', ts) AS hour FROM ({WEB_REQUESTS_SQL}) WHERE c_ip IS NOT NULL),
h AS (SELECT server, c_ip, hour, count(*) AS n FROM r WHERE hour IS NOT NULL GROUP BY ALL),
b AS (SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY server, c_ip ORDER BY n DESC, hour) = 1),
o AS (SELECT ip, list_sort(list_distinct(list(machine_id))) AS ids FROM (SELECT machine_id, unnest(ip_addresses) AS ip FROM devices) GROUP BY 1),
t AS (SELECT server, c_ip, count(*) AS requests FROM r GROUP BY ALL)
SELECT t.server, t.c_ip, t.requests, b.hour AS busiest_hour, coalesce(b.n, 0) AS busiest_hour_requests, coalesce(o.ids, []) AS machine_ids
FROM t LEFT JOIN b ON b.server = t.server AND b.c_ip = t.c_ip LEFT JOIN o ON o.ip = t.c_ip
"""


def host_event_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Everything known of each host in order of time, to troubleshoot a machine in one place."""
    f = Fleet(spark, root)
    return merged_timeline(_trace_records(spark, root), f.status_messages, f.state_messages, f.deployment_results, f.devices)


HOST_EVENT_TIMELINE_SQL = f"""
WITH e AS (
  SELECT host, ts AS event_time, 'log' AS source, severity AS code, message AS detail FROM ({TRACE_RECORDS_SQL})
  UNION ALL
  SELECT machine_name, msg_time, 'status', message_id, component FROM (SELECT DISTINCT ON (record_id) * FROM status_messages)
  UNION ALL
  SELECT d.name, s.message_time, 'state', s.state_id, s.topic_id FROM (SELECT DISTINCT * FROM state_messages) s JOIN devices d USING (machine_id)
  UNION ALL
  SELECT d.name, r.last_compliance_time, 'deployment', r.enforcement_state, r.application_name
  FROM (SELECT DISTINCT * FROM deployment_results) r JOIN devices d USING (machine_id))
SELECT upper(trim(host)) AS host, event_time, source, CAST(code AS INTEGER) AS code, detail FROM e
WHERE trim(host) <> '' AND event_time IS NOT NULL
"""


def client_log_error_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Kinds of errors in all client logs; messages that differ only in numbers or GUIDs count together."""
    return lg.error_patterns(_trace_records(spark, root))


CLIENT_LOG_ERROR_PATTERNS_SQL = rf"""
WITH e AS (
  SELECT component, host, ts,
    regexp_replace(regexp_replace(message, '{lg.GUID}', '#', 'g'), '(0[xX][0-9a-fA-F]+)|[0-9]+', '\1' || chr(1), 'g') AS marked
  FROM ({TRACE_RECORDS_SQL}) WHERE severity = 3)
SELECT component,
  trim(regexp_replace(replace(regexp_replace(marked, '(0[xX][0-9a-fA-F]+)' || chr(1), '\1', 'g'), chr(1), '#'), '[ \t\r\n]+', ' ', 'g')) AS pattern,
  count(*) AS records, count(DISTINCT host) AS hosts, min(ts) AS first_seen, max(ts) AS last_seen
FROM e GROUP BY 1, 2
"""
