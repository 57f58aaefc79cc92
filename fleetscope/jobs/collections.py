"""Collection jobs: lookups, dependency reports, folder and site exports, membership changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.jobs.imports import IMPORT_REQUESTS_SQL
from fleetscope.jobs.settings import AS_OF_DATE, sql_str
from fleetscope.operators import collections as col
from fleetscope.operators import membership
from fleetscope.session import output_dir, reports_dir
from fleetscope.sources.import_lists import read_import_lists
from fleetscope.sources.sinks import write_csv_report, write_table
from fleetscope.sources.tables import Fleet
from fleetscope.sources.versions import VersionedFleet, with_direct_rules, write_version

LOOKUP_NAMES = ["All Workstations", "pilot ring ", "BROAD RING   ", "No Such Collection"]
FOLDER = "/NRT/Software"
SITE_CODE = "paa"
MEMBERSHIP_COLLECTION = "GLB00005"


def collections_by_name(spark: SparkSession, root: str) -> DataFrame:
    return col.collections_by_name(Fleet(spark, root).collections, LOOKUP_NAMES)


_NAMES = ", ".join(sql_str(n.rstrip(" ").lower()) for n in LOOKUP_NAMES)
COLLECTIONS_BY_NAME_SQL = f"""
SELECT collection_id, name, object_path, member_count FROM collections WHERE lower(rtrim(name)) IN ({_NAMES})
"""

_RULES_SQL = """
SELECT collection_id, struct_extract(u, 'rule_type') AS rule_type, struct_extract(u, 'rule_name') AS rule_name,
       struct_extract(u, 'resource_id') AS resource_id, struct_extract(u, 'ref_collection_id') AS ref_collection_id
FROM (SELECT collection_id, unnest(rules) AS u FROM collections) WHERE u IS NOT NULL
"""

_EDGES_SQL = f"""
SELECT collection_id, limit_to_collection_id AS dep, 1 AS t FROM collections WHERE limit_to_collection_id IS NOT NULL
UNION ALL
SELECT collection_id, ref_collection_id, CASE WHEN rule_type = 'include' THEN 2 ELSE 3 END
FROM ({_RULES_SQL}) WHERE rule_type IN ('include', 'exclude') AND ref_collection_id IS NOT NULL
"""


def collection_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """One-hop dependencies of every collection."""
    return col.collection_dependencies(Fleet(spark, root).collections, None)


COLLECTION_DEPENDENCIES_SQL = f"""
WITH e AS ({_EDGES_SQL})
SELECT DISTINCT e.collection_id, e.dep AS dependency_id, c.name AS dependency_name,
  CASE e.t WHEN 1 THEN 'Limited To ' WHEN 2 THEN 'Include ' ELSE 'Exclude ' END || c.name || ' (' || e.dep || ')' AS relationship
FROM e JOIN collections c ON c.collection_id = e.dep
"""


def collection_dependency_closure(spark: SparkSession, root: str) -> DataFrame:
    return col.collection_dependency_closure(Fleet(spark, root).collections)


COLLECTION_DEPENDENCY_CLOSURE_SQL = f"""
WITH RECURSIVE e AS (
  SELECT DISTINCT x.collection_id AS src, x.dep AS dst FROM ({_EDGES_SQL}) x
  JOIN collections c ON c.collection_id = x.dep),
p(src, dst, hops) AS (
  SELECT src, dst, 1 FROM e
  UNION
  SELECT p.src, e.dst, p.hops + 1 FROM p JOIN e ON e.src = p.dst
  WHERE p.hops < (SELECT count(*) FROM collections))
SELECT src AS collection_id, dst AS depends_on, CAST(min(hops) AS INTEGER) AS hops FROM p GROUP BY 1, 2
"""


def collections_in_folder(spark: SparkSession, root: str) -> DataFrame:
    return col.collections_in_folder(Fleet(spark, root).collections, FOLDER)


COLLECTIONS_IN_FOLDER_SQL = f"SELECT collection_id, name FROM collections WHERE object_path = {sql_str(FOLDER)}"


def site_collection_export(spark: SparkSession, root: str) -> DataFrame:
    """Collections of one site, written as ``collections_M-d-yyyy`` (headed CSV)."""
    report = col.site_collections(Fleet(spark, root).collections, SITE_CODE)
    write_csv_report(report, reports_dir(spark), "collections", AS_OF_DATE)
    return report


SITE_COLLECTION_EXPORT_SQL = f"""
SELECT c.collection_id, c.name, c.object_path, c.member_count, l.name AS limit_to_collection_name,
  c.is_reference, c.last_change_time, c.comment
FROM collections c LEFT JOIN collections l ON l.collection_id = c.limit_to_collection_id
WHERE starts_with(lower(c.collection_id), {sql_str(SITE_CODE.lower())})
"""


def _write_rules(fleet: VersionedFleet, direct: DataFrame, store: str | None, name: str) -> DataFrame:
    """Write the fleet's next version with these direct rules, and return them from there."""
    store = store or output_dir(fleet.spark, name)
    after = write_version(fleet, store, {"collection_rules": with_direct_rules(fleet.collection_rules, direct)})
    return col.direct_rules(after.collection_rules)


def add_direct_memberships(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Add the devices named in the landed import lists to one collection.

    Starts from the newest version in ``store`` and writes the next one there; without a store, from the landed tables to a new one.
    """
    f = VersionedFleet(spark, root, store)
    requests = read_import_lists(f.file_lines)
    direct = col.add_memberships(f.collections, requests, f.devices, MEMBERSHIP_COLLECTION, f.collection_rules)
    return _write_rules(f, direct, store, "collections_after_add")


ADD_DIRECT_MEMBERSHIPS_SQL = f"""
WITH q AS ({IMPORT_REQUESTS_SQL}),
r AS ({_RULES_SQL}),
existing AS (
  SELECT collection_id, resource_id, min(rule_name) AS rule_name FROM r WHERE rule_type = 'direct' GROUP BY 1, 2),
wanted AS (
  SELECT d.machine_id AS resource_id, min(d.name) AS rule_name
  FROM q JOIN devices d ON lower(trim(d.name)) = lower(trim(q.computer_name)) GROUP BY 1)
SELECT collection_id, resource_id, rule_name FROM existing
UNION ALL
SELECT {sql_str(MEMBERSHIP_COLLECTION)}, w.resource_id, w.rule_name FROM wanted w
WHERE EXISTS (SELECT 1 FROM collections c WHERE c.collection_id = {sql_str(MEMBERSHIP_COLLECTION)})
  AND NOT EXISTS (SELECT 1 FROM existing e WHERE e.collection_id = {sql_str(MEMBERSHIP_COLLECTION)} AND e.resource_id = w.resource_id)
"""


def remove_direct_memberships(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Remove the devices named in the landed import lists from every collection; ``store`` as in ``add_direct_memberships``."""
    f = VersionedFleet(spark, root, store)
    names = read_import_lists(f.file_lines).select(F.col("computer_name").alias("name"))
    direct = col.remove_memberships(f.collection_rules, f.devices, names, None)
    return _write_rules(f, direct, store, "collections_after_remove")


REMOVE_DIRECT_MEMBERSHIPS_SQL = f"""
WITH q AS ({IMPORT_REQUESTS_SQL}),
r AS ({_RULES_SQL}),
removable AS (
  SELECT DISTINCT lower(rtrim(computer_name)) AS k FROM q
  WHERE computer_name IS NOT NULL
    AND lower(rtrim(computer_name)) IN (SELECT lower(rtrim(name)) FROM devices WHERE name IS NOT NULL))
SELECT collection_id, resource_id, rule_name FROM r
WHERE rule_type = 'direct' AND NOT coalesce(lower(rtrim(rule_name)) IN (SELECT k FROM removable), false)
"""


def collection_members(spark: SparkSession, root: str) -> DataFrame:
    """Devices that each collection holds, as far as rules list them; writes them, and the circular collections beside them."""
    f = Fleet(spark, root)
    members, circular = membership.collection_members(f.collections, f.devices)
    base = output_dir(spark, "collection_members")
    write_table(circular, f"{base}/circular")
    return write_table(members, f"{base}/members")
