"""Per-host client health: profile, software, updates, problem devices, firewall and reboot state.

The offline collection tool gathered these on one machine at a time; here
each part is an aggregate of the fleet's snapshot tables to one row per
host, and the report is their left join on ``machine_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.columns import os_edition_of, os_name_of
from fleetscope.jobs import inventory as inventory_jobs
from fleetscope.operators import compliance as cp
from fleetscope.operators.inventory import memory_rollup
from fleetscope.operators.logs import firewall_state
from fleetscope.sources.snapshots import parsed_properties, prop, prop_array, snapshot_class
from fleetscope.sources.tables import Fleet


def _first_matching(arr: Column, needle: str) -> Column:
    return F.try_element_at(F.filter(arr, lambda x: F.instr(x, needle) > 0), F.lit(1))


def _adapter_columns() -> list[Column]:
    """Adapter, MAC, address and gateway from an adapter's ``props``; IPv4 goes before IPv6."""
    either = lambda name: F.coalesce(_first_matching(prop_array(name), "."), _first_matching(prop_array(name), ":"))
    return [
        prop("Alias").alias("adapter"), prop("MACAddress").alias("mac_address"),
        either("IPAddress").alias("ip_address"), either("DefaultIPGateway").alias("default_gateway"),
    ]


def _profile(devices: DataFrame, memory: DataFrame, adapters: DataFrame) -> DataFrame:
    """Machine, OS, agent and memory per client, with the columns of its adapter (one row per machine_id)."""
    return (
        devices.filter(F.col("client") == 1)
        .select("machine_id", "name", "domain", "os_caption", "os_version", "last_mp_server", "user_name",
                os_name_of(F.col("os_caption")).alias("os_name"), os_edition_of(F.col("os_caption")).alias("os_edition"))
        .join(memory_rollup(memory).select("machine_id", "memory_mb", "memory_text"), "machine_id", "left")
        .join(adapters, "machine_id", "left")
    )


def host_profile(devices: DataFrame, snapshots: DataFrame, memory: DataFrame) -> DataFrame:
    """Machine, OS, agent and memory per client; IPv4 address and gateway fall back to IPv6."""
    latest = cp.latest_snapshot(snapshot_class(snapshots, "NetworkAdapter"), ["machine_id"])
    return _profile(devices, memory, latest.select("machine_id", *_adapter_columns()))


#: What the software inventory lists: its kind, the snapshots' class, and the columns for name and detail.
SOFTWARE = [
    ("device", "PnPEntity", lambda: prop("Name"), lambda: prop("DeviceID")),
    ("metered file", "SoftwareUsage", lambda: prop("FileName"), lambda: prop("MeteringRuleID")),
    ("hotfix", "QuickFixEngineering", lambda: F.upper(prop("HotFixID")), lambda: prop("Description")),
]


def software_inventory(snapshots: DataFrame) -> DataFrame:
    """Plug-and-play devices, metered files and hotfixes of every host as one long table."""
    of_class = F.lit(None)
    for kind, class_name, name, detail in SOFTWARE:
        found = F.struct(F.lit(kind).alias("kind"), name().alias("name"), detail().alias("detail"))
        of_class = F.coalesce(of_class, F.when(F.col("class_name") == class_name, found))
    rows = _parsed(snapshots, [class_name for _, class_name, _, _ in SOFTWARE]).select("machine_id", of_class.alias("item"), "collected_at")
    return rows.groupBy("machine_id", "item.kind", "item.name", "item.detail").agg(F.max("collected_at").alias("last_seen"))


def _parsed(snapshots: DataFrame, classes: list[str]) -> DataFrame:
    """Parsable snapshots of some classes, with their ``props``."""
    rows = snapshots.filter(F.col("class_name").isin(classes)).select("machine_id", "class_name", "collected_at", "properties")
    return rows.withColumn("props", parsed_properties()).filter(F.col("props").isNotNull())


def snapshot_facts(snapshots: DataFrame) -> DataFrame:
    """One row per host with all that its health report takes from snapshots, in one pass over them.

    Each snapshot gives the items it tells of: a hotfix, a problem device, a maintenance window and so on. Repeated and older ones
    fall together by host and item, then the items are counted by host. Both steps aggregate before they shuffle.
    """
    def item(kind: str, class_name: str, *key: Column, where: Column | None = None) -> Column:
        told = F.col("class_name") == class_name
        return F.when(told if where is None else told & where, F.struct(F.lit(kind).alias("kind"), F.array(*(k.cast("string") for k in key)).cast("array<string>").alias("key")))

    code = prop("ConfigManagerErrorCode", "int")
    items = F.array_compact(F.array(
        item("adapter", "NetworkAdapter"),
        item("reboot", "RebootSignals"),
        item("window", "ServiceWindow", prop("ServiceWindowID")),
        item("fix", "QuickFixEngineering", F.upper(prop("HotFixID"))),
        item("problem", "PnPEntity", prop("DeviceID"), code, where=~F.coalesce(code == 0, F.lit(False))),
        *(item("software", class_name, F.lit(kind), name(), detail()) for kind, class_name, name, detail in SOFTWARE),
    ))
    rows = _parsed(snapshots, ["NetworkAdapter", "RebootSignals", "ServiceWindow", "QuickFixEngineering", "PnPEntity", "SoftwareUsage"])
    rows = rows.select("machine_id", "collected_at", "properties", F.try_to_date(prop("InstalledOn"), "M/d/yyyy").alias("installed_on"), F.explode(items).alias("item"))
    kind = F.col("item.kind")
    distinct = rows.groupBy("machine_id", "item").agg(
        F.max(F.when(kind.isin("adapter", "reboot", "window"), F.struct("collected_at", "properties"))).alias("latest"),
        F.min(F.when(kind == "fix", F.col("installed_on"))).alias("installed_on"),
    )
    business_hours = F.when(kind == "window", F.get_json_object("latest.properties", "$.ServiceWindowType").try_cast("int") == 6)
    return distinct.groupBy("machine_id").agg(
        F.count_if(kind == "fix").alias("hotfixes"),
        F.max("installed_on").alias("last_hotfix_on"),
        F.count_if(kind == "problem").alias("problem_devices"),
        F.count_if(kind == "software").alias("software_items"),
        F.count_if((kind == "window") & ~F.coalesce(business_hours, F.lit(False))).alias("maintenance_windows"),
        *(F.max(F.when(kind == name, F.col("latest.properties"))).alias(name) for name in ("reboot", "adapter")),
    )


def deployment_summary(results: DataFrame) -> DataFrame:
    """Per device: distinct deployment assignments reported, and those with a failed state (5xxx)."""
    per = results.groupBy("machine_id", "assignment_id").agg(
        F.max(F.coalesce(F.floor(F.col("enforcement_state") / 1000) == 5, F.lit(False)).cast("int")).alias("_failed")
    )
    return per.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("deployments"), F.sum("_failed").cast("bigint").alias("failed_deployments")
    )


def client_health(
    devices: DataFrame, snapshots: DataFrame, memory: DataFrame, lines: DataFrame, results: DataFrame | None = None
) -> DataFrame:
    """Health of every client in one row; ``snapshots`` are read once."""
    facts = snapshot_facts(snapshots)
    facts = facts.withColumn("props", parsed_properties("reboot")).select("*", *cp.reboot_flags())
    known = F.col("props").isNotNull() & prop("Error").isNull()
    facts = facts.withColumn("reboot_pending", F.when(known, cp.reboot_pending())).withColumn("props", parsed_properties("adapter"))
    counted = ["hotfixes", "last_hotfix_on", "problem_devices", "software_items", "maintenance_windows", "reboot_pending"]
    fw = firewall_state(lines).withColumn("_host", F.upper("host")).drop("host")
    names = devices.select("machine_id", F.upper(F.trim("name")).alias("_host"))
    fw = names.join(fw, "_host").drop("_host")
    report = _profile(devices, memory, facts.select("machine_id", *_adapter_columns(), *counted)).join(fw, "machine_id", "left")
    counts = ["hotfixes", "problem_devices", "software_items", "maintenance_windows"]
    if results is not None:
        report = report.join(deployment_summary(results), "machine_id", "left")
        counts += ["deployments", "failed_deployments"]
    return report.fillna(0, subset=counts)


def host_profile_job(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return host_profile(f.devices, f.host_snapshots, f.memory_modules)


def software_inventory_job(spark: SparkSession, root: str) -> DataFrame:
    return software_inventory(Fleet(spark, root).host_snapshots)


def client_health_report(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return client_health(f.devices, f.host_snapshots, f.memory_modules, f.file_lines, f.deployment_results)


_OK = "json_valid(properties) AND json_type(properties) = 'OBJECT'"
_OS_NAME = inventory_jobs.os_name_sql("d.os_caption")
_OS_EDITION = inventory_jobs.os_edition_sql("d.os_caption")

HOST_PROFILE_SQL = f"""
WITH a AS (
  SELECT machine_id, json_extract_string(properties, '$.Alias') AS adapter,
    json_extract_string(properties, '$.MACAddress') AS mac_address,
    CASE WHEN json_type(properties, '$.IPAddress') = 'ARRAY' THEN json_extract_string(properties, '$.IPAddress[*]') END AS ips,
    CASE WHEN json_type(properties, '$.DefaultIPGateway') = 'ARRAY' THEN json_extract_string(properties, '$.DefaultIPGateway[*]') END AS gws
  FROM host_snapshots WHERE class_name = 'NetworkAdapter' AND {_OK}
  QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY collected_at DESC, properties DESC) = 1),
m AS (SELECT machine_id, sum(capacity_mb) AS memory_mb, CAST(sum(capacity_mb) AS VARCHAR) || ' MB' AS memory_text
      FROM memory_modules GROUP BY 1)
SELECT d.machine_id, d.name, d.domain, d.os_caption, d.os_version, d.last_mp_server, d.user_name,
  {_OS_NAME} AS os_name, {_OS_EDITION} AS os_edition, m.memory_mb, m.memory_text, a.adapter, a.mac_address,
  coalesce(list_filter(a.ips, lambda x: contains(x, '.'))[1], list_filter(a.ips, lambda x: contains(x, ':'))[1]) AS ip_address,
  coalesce(list_filter(a.gws, lambda x: contains(x, '.'))[1], list_filter(a.gws, lambda x: contains(x, ':'))[1]) AS default_gateway
FROM devices d LEFT JOIN m ON m.machine_id = d.machine_id LEFT JOIN a ON a.machine_id = d.machine_id
WHERE d.client = 1
"""

SOFTWARE_INVENTORY_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM host_snapshots WHERE {_OK}),
r AS (
  SELECT machine_id, 'device' AS kind, json_extract_string(properties, '$.Name') AS name,
    json_extract_string(properties, '$.DeviceID') AS detail, collected_at FROM s WHERE class_name = 'PnPEntity'
  UNION ALL
  SELECT machine_id, 'metered file', json_extract_string(properties, '$.FileName'),
    json_extract_string(properties, '$.MeteringRuleID'), collected_at FROM s WHERE class_name = 'SoftwareUsage'
  UNION ALL
  SELECT machine_id, 'hotfix', upper(json_extract_string(properties, '$.HotFixID')),
    json_extract_string(properties, '$.Description'), collected_at FROM s WHERE class_name = 'QuickFixEngineering')
SELECT machine_id, kind, name, detail, max(collected_at) AS last_seen FROM r GROUP BY 1, 2, 3, 4
"""
