"""Device import jobs over landed import lists, devices and collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import imports as imp
from fleetscope.sources.import_lists import read_import_lists
from fleetscope.sources.tables import Fleet


def import_file_read(spark: SparkSession, root: str) -> DataFrame:
    return read_import_lists(Fleet(spark, root).file_lines)


IMPORT_REQUESTS_SQL = """
WITH r AS (SELECT file_path, line_no, line FROM file_lines WHERE starts_with(file_path, 'imports/')),
h AS (SELECT DISTINCT file_path FROM r WHERE line_no = 1 AND lower(trim(line)) = 'computername,mac')
SELECT r.file_path, r.line_no,
  trim(CASE WHEN h.file_path IS NOT NULL AND strpos(r.line, ',') > 0 THEN split_part(r.line, ',', 1) ELSE r.line END) AS computer_name,
  trim(CASE WHEN h.file_path IS NOT NULL AND strpos(r.line, ',') > 0 THEN substr(r.line, strpos(r.line, ',') + 1) END) AS mac
FROM r LEFT JOIN h ON h.file_path = r.file_path
WHERE NOT (h.file_path IS NOT NULL AND r.line_no = 1)
"""

IMPORT_FILE_READ_SQL = IMPORT_REQUESTS_SQL


def validate_import_requests(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return imp.validate_imports(read_import_lists(f.file_lines), f.devices)


VALIDATE_IMPORT_REQUESTS_SQL = f"""
WITH q AS ({IMPORT_REQUESTS_SQL}),
names AS (SELECT DISTINCT lower(trim(name)) AS n FROM devices WHERE name IS NOT NULL),
macs AS (SELECT DISTINCT upper(m) AS m FROM (SELECT unnest(mac_addresses) AS m FROM devices) WHERE m IS NOT NULL),
f AS (
  SELECT q.*,
    EXISTS (SELECT 1 FROM names WHERE n = lower(trim(q.computer_name))) AS known,
    EXISTS (SELECT 1 FROM macs WHERE m = upper(q.mac)) AS owned
  FROM q),
v AS (
  SELECT *, CASE
    WHEN computer_name IS NULL OR computer_name = '' THEN 'empty_name'
    WHEN known AND length(mac) = 17 THEN 'known'
    WHEN known AND (mac IS NULL OR length(mac) < 17) THEN 'known_short_mac'
    WHEN NOT known AND (mac IS NULL OR length(mac) < 17) THEN 'short_mac'
    WHEN NOT known AND owned THEN 'mac_taken'
    WHEN length(computer_name) >= 2 THEN 'valid'
    ELSE 'invalid' END AS verdict
  FROM f)
SELECT file_path, line_no, computer_name, mac, verdict,
  CASE WHEN verdict IN ('valid', 'known') THEN upper(computer_name) END AS staged_name
FROM v
"""


def directory_prefix_check(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return imp.directory_prefix_check(read_import_lists(f.file_lines), f.devices)


DIRECTORY_PREFIX_CHECK_SQL = f"""
WITH q AS ({IMPORT_REQUESTS_SQL})
SELECT file_path, line_no, computer_name,
  EXISTS (SELECT 1 FROM devices d WHERE starts_with(lower(trim(d.name)), lower(q.computer_name))) AS has_prefix_match
FROM q WHERE computer_name IS NOT NULL AND computer_name <> ''
"""


def plan_imports(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return imp.plan_imports(read_import_lists(f.file_lines), f.devices).select(
        "file_path", "line_no", "machine_id", "action"
    )


PLAN_IMPORTS_SQL = f"""
WITH q AS ({IMPORT_REQUESTS_SQL}),
u AS (SELECT * FROM q WHERE computer_name IS NOT NULL AND computer_name <> '' AND length(mac) = 17),
owners AS (
  SELECT DISTINCT upper(m) AS mac, machine_id
  FROM (SELECT machine_id, unnest(mac_addresses) AS m FROM devices) WHERE m IS NOT NULL),
m AS (
  SELECT u.file_path, u.line_no, u.mac, d.machine_id, d.mac_addresses
  FROM u LEFT JOIN devices d ON lower(trim(d.name)) = lower(trim(u.computer_name)))
SELECT file_path, line_no, machine_id, CASE
  WHEN machine_id IS NULL THEN 'new'
  WHEN starts_with(CAST(machine_id AS VARCHAR), '20') THEN 'replace_discovered'
  WHEN EXISTS (SELECT 1 FROM owners o WHERE o.mac = upper(m.mac) AND o.machine_id <> m.machine_id) THEN 'mac_conflict'
  WHEN NOT coalesce(list_contains(list_transform(mac_addresses, lambda x: upper(x)), upper(mac)), false) THEN 'change_mac'
  ELSE 'reinstall' END AS action
FROM m
"""
