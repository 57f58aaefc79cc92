"""Inventory jobs over devices, BIOS, CPU, memory and disk tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.functions.lookups import CHASSIS_NAMES, NOTEBOOK_CHASSIS
from fleetscope.jobs.settings import DEFAULT_DOMAIN, DEFAULT_SITE, SITE_RULES, sql_site_case, sql_str
from fleetscope.operators import inventory as inv
from fleetscope.sources.tables import Fleet

LOW_DISK_THRESHOLD = 10.0


def active_workstations(spark: SparkSession, root: str) -> DataFrame:
    return inv.active_workstations(Fleet(spark, root).devices).select("machine_id", "name")


ACTIVE_WORKSTATIONS_SQL = """
SELECT machine_id, name FROM devices
WHERE lower(rtrim(system_role)) = 'workstation' AND active = 1 AND obsolete = 0
"""


def site_classification(spark: SparkSession, root: str) -> DataFrame:
    return inv.classify_site(Fleet(spark, root).devices, SITE_RULES, DEFAULT_SITE)


SITE_CLASSIFICATION_SQL = f"SELECT machine_id, {sql_site_case('name')} AS site FROM devices"


def device_type_classification(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return inv.classify_chassis(f.devices, f.bios_records)


_CHASSIS_CASE = "CASE d.chassis_type " + " ".join(f"WHEN {sql_str(k)} THEN {sql_str(v)}" for k, v in CHASSIS_NAMES.items()) + " END"
_NOTEBOOKS = ", ".join(sql_str(c) for c in NOTEBOOK_CHASSIS)

DEVICE_TYPE_CLASSIFICATION_SQL = f"""
WITH b AS (
  SELECT machine_id, serial_number FROM bios_records
  QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY instance_key DESC) = 1)
SELECT d.machine_id,
  CASE WHEN lower(d.model) = 'vmware virtual platform' OR lower(b.serial_number) = 'vmware*' THEN 'Virtual Machine'
       WHEN d.chassis_type IN ({_NOTEBOOKS}) THEN 'Notebook' ELSE 'Desktop' END AS device_type,
  CASE WHEN d.chassis_type IS NULL THEN NULL
       ELSE coalesce({_CHASSIS_CASE}, '') || ' (' || d.chassis_type || ')' END AS chassis_label
FROM devices d LEFT JOIN b ON b.machine_id = d.machine_id
"""


def manufacturer_normalization(spark: SparkSession, root: str) -> DataFrame:
    return inv.normalize_manufacturer(Fleet(spark, root).devices)


def maker_case_sql(col: str) -> str:
    from fleetscope.functions.columns import MAKER_RULES

    whens = []
    for needles, label in MAKER_RULES:
        cond = " OR ".join(f"contains(lower({col}), '{n}')" for n in needles)
        whens.append(f"WHEN {cond} THEN '{label}'")
    return "CASE " + " ".join(whens) + f" ELSE {col} END"


MANUFACTURER_NORMALIZATION_SQL = f"SELECT machine_id, {maker_case_sql('manufacturer')} AS maker FROM devices"


def os_normalization(spark: SparkSession, root: str) -> DataFrame:
    return inv.normalize_os(Fleet(spark, root).devices)


def os_name_sql(col: str) -> str:
    expr = col
    for pattern, flags in [("enterprise", "gi"), ("standard", "gi"), ("edition", "gi"), ("®", "g"), (r"\(R\)", "gi"), (",", "g"), ("Microsoft", "gi")]:
        expr = f"regexp_replace({expr}, '{pattern}', '', '{flags}')"
    return f"coalesce(trim({expr}), '')"


def os_edition_sql(col: str) -> str:
    return (
        f"CASE WHEN contains(lower({col}), 'standard') THEN 'Standard' "
        f"WHEN contains(lower({col}), 'enterprise') THEN 'Enterprise' "
        f"WHEN contains(lower({col}), 'datacenter') THEN 'Datacenter' ELSE '' END"
    )


OS_NORMALIZATION_SQL = f"SELECT machine_id, {os_name_sql('os_caption')} AS os_name, {os_edition_sql('os_caption')} AS os_edition FROM devices"


def latest_bios(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return inv.latest_bios(f.bios_records, f.devices)


LATEST_BIOS_SQL = """
WITH b AS (
  SELECT * FROM bios_records
  QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY instance_key DESC) = 1),
g AS (SELECT machine_id, min(smbios_guid) AS smbios_guid FROM devices GROUP BY machine_id)
SELECT b.machine_id, b.instance_key, b.serial_number, trim(b.manufacturer) AS bios_manufacturer,
  trim(b.bios_version) AS bios_version, strftime(b.release_date, '%Y-%m-%d %H:%M:%S.%g') AS bios_date, g.smbios_guid
FROM b LEFT JOIN g ON g.machine_id = b.machine_id
"""


def cpu_rollup(spark: SparkSession, root: str) -> DataFrame:
    return inv.cpu_rollup(Fleet(spark, root).cpus)


CPU_ROLLUP_SQL = """
SELECT machine_id, count(*) AS cpu_count,
  CAST(coalesce(nullif(sum(number_of_cores), 0), 1) AS BIGINT) AS cpu_cores,
  max(max_clock_mhz) AS cpu_speed, min(name) AS cpu_name, min(manufacturer) AS cpu_manufacturer,
  CASE WHEN bool_or(coalesce(is64bit = 1, false)) THEN 'x64' ELSE 'x86' END AS cpu_architecture
FROM cpus GROUP BY machine_id
"""


def memory_rollup(spark: SparkSession, root: str) -> DataFrame:
    return inv.memory_rollup(Fleet(spark, root).memory_modules)


MEMORY_ROLLUP_SQL = """
SELECT machine_id, count(*) AS slot_count, sum(capacity_mb) AS memory_mb,
  CAST(sum(capacity_mb) AS VARCHAR) || ' MB' AS memory_text
FROM memory_modules GROUP BY machine_id
"""


def disk_rollup(spark: SparkSession, root: str) -> DataFrame:
    return inv.disk_rollup(Fleet(spark, root).logical_disks)


DISK_ROLLUP_SQL = """
SELECT machine_id, sum(size_mb) AS total_mb, sum(free_mb) AS free_mb,
  CASE WHEN sum(size_mb) = 0 OR sum(size_mb) IS NULL OR sum(free_mb) IS NULL THEN NULL
       ELSE (CAST(100.0 AS DOUBLE) / CAST(sum(size_mb) AS DOUBLE)) * CAST(sum(free_mb) AS DOUBLE) END AS percent_free
FROM logical_disks GROUP BY machine_id
"""


def network_address_lists(spark: SparkSession, root: str) -> DataFrame:
    return inv.network_address_lists(Fleet(spark, root).devices)


def address_list_sql(col: str, ipv4: bool) -> str:
    cond = "x IS NOT NULL"
    if ipv4:
        cond += " AND x LIKE '%.%.%.%' AND x NOT LIKE '169.%.%.%' AND x <> '0.0.0.0'"
    kept = f"list_filter({col}, lambda x: {cond})"
    return f"CASE WHEN len({kept}) > 0 THEN array_to_string(list_sort({kept}), ';') END"


NETWORK_ADDRESS_LISTS_SQL = f"""
SELECT machine_id, {address_list_sql('mac_addresses', False)} AS mac_list,
  {address_list_sql('ip_addresses', True)} AS ip_list, {address_list_sql('ip_subnets', True)} AS subnet_list
FROM devices
"""


def domain_and_last_logon(spark: SparkSession, root: str) -> DataFrame:
    return inv.domain_and_last_logon(Fleet(spark, root).devices, DEFAULT_DOMAIN)


DOMAIN_AND_LAST_LOGON_SQL = f"""
SELECT machine_id, coalesce(min(domain), {sql_str(DEFAULT_DOMAIN)}) AS domain, max(ad_last_logon) AS last_logon
FROM devices GROUP BY machine_id
"""


def encryption_status(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return inv.encryption_status(f.devices, f.host_snapshots, "C:")


ENCRYPTION_STATUS_SQL = """
WITH v AS (
  SELECT machine_id, properties FROM host_snapshots
  WHERE class_name = 'EncryptableVolume' AND json_valid(properties) AND json_type(properties) = 'OBJECT'
    AND lower(json_extract_string(properties, '$.DriveLetter')) = 'c:'
  QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY collected_at DESC, properties DESC) = 1)
SELECT d.machine_id,
  coalesce(json_extract_string(v.properties, '$.ConversionStatus'), 'N/A') AS conversion_status,
  coalesce(json_extract_string(v.properties, '$.EncryptionMethod'), 'N/A') AS encryption_method,
  coalesce(json_extract_string(v.properties, '$.ProtectionStatus'), 'N/A') AS protection_status
FROM devices d LEFT JOIN v ON v.machine_id = d.machine_id
"""


def serial_lookup(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return inv.serial_lookup(f.bios_records, f.devices)


SERIAL_LOOKUP_SQL = """
SELECT b.instance_key, d.name, b.serial_number, b.manufacturer
FROM bios_records b JOIN devices d ON d.machine_id = b.machine_id
"""


def resolve_ip_mac(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return inv.resolve_ip_mac(f.devices, f.host_snapshots)


RESOLVE_IP_MAC_SQL = """
WITH a AS (
  SELECT machine_id, collected_at, json_extract_string(properties, '$.MACAddress') AS mac,
         json_extract_string(properties, '$.IPAddress[*]') AS ips
  FROM host_snapshots
  WHERE class_name = 'NetworkAdapter' AND json_valid(properties) AND json_type(properties) = 'OBJECT'),
best AS (
  SELECT a.machine_id, a.mac FROM a JOIN devices d ON d.machine_id = a.machine_id
  WHERE d.resolved_ip IS NOT NULL AND list_contains(a.ips, d.resolved_ip)
  QUALIFY row_number() OVER (PARTITION BY a.machine_id ORDER BY a.collected_at DESC, a.mac ASC NULLS FIRST) = 1)
SELECT d.machine_id, d.resolved_ip, CASE WHEN d.resolved_ip IS NOT NULL THEN best.mac END AS mac,
  CASE WHEN d.resolved_ip IS NULL THEN 'offline' ELSE 'online' END AS status
FROM devices d LEFT JOIN best ON best.machine_id = d.machine_id
"""


def device_ou(spark: SparkSession, root: str) -> DataFrame:
    return inv.device_ou(Fleet(spark, root).devices)


DEVICE_OU_SQL = """
WITH p AS (SELECT machine_id, string_split(distinguished_name, ',')[2] AS part FROM devices)
SELECT machine_id, CASE WHEN strpos(part, '=') > 0 THEN substr(part, strpos(part, '=') + 1) END AS ou FROM p
"""


def duplicate_mac_devices(spark: SparkSession, root: str) -> DataFrame:
    return inv.duplicate_mac_devices(Fleet(spark, root).devices)


DUPLICATE_MAC_DEVICES_SQL = """
WITH o AS (
  SELECT DISTINCT upper(m) AS mac, machine_id
  FROM (SELECT machine_id, unnest(mac_addresses) AS m FROM devices) WHERE m IS NOT NULL)
SELECT mac, count(*) AS devices, list_sort(list(machine_id)) AS machine_ids
FROM o GROUP BY mac HAVING count(*) >= 2
"""


def fleet_composition(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return inv.fleet_composition(f.devices, f.bios_records)


FLEET_COMPOSITION_SQL = f"""
WITH b AS (
  SELECT machine_id, serial_number FROM bios_records
  QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY instance_key DESC) = 1),
w AS (
  SELECT d.machine_id,
    CASE WHEN lower(d.model) = 'vmware virtual platform' OR lower(b.serial_number) = 'vmware*' THEN 'Virtual Machine'
         WHEN d.chassis_type IN ({_NOTEBOOKS}) THEN 'Notebook' ELSE 'Desktop' END AS device_type,
    {maker_case_sql('d.manufacturer')} AS maker,
    {os_name_sql('d.os_caption')} AS os_name
  FROM devices d LEFT JOIN b ON b.machine_id = d.machine_id
  WHERE lower(rtrim(d.system_role)) = 'workstation' AND d.active = 1 AND d.obsolete = 0)
SELECT device_type, maker, os_name, count(DISTINCT machine_id) AS devices FROM w GROUP BY ALL
"""


def low_disk_workstations(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return inv.low_disk_workstations(f.devices, f.logical_disks, LOW_DISK_THRESHOLD, SITE_RULES, DEFAULT_SITE)


LOW_DISK_WORKSTATIONS_SQL = f"""
WITH r AS ({DISK_ROLLUP_SQL})
SELECT d.machine_id, d.name, d.user_name AS owner, {sql_site_case('d.name')} AS site, r.total_mb, r.free_mb, r.percent_free
FROM devices d JOIN r ON r.machine_id = d.machine_id
WHERE lower(rtrim(d.system_role)) = 'workstation' AND d.active = 1 AND d.obsolete = 0
  AND r.percent_free < {LOW_DISK_THRESHOLD}
"""


# The 32-column inventory export, one row per active workstation.
DEVICE_INVENTORY_EXPORT_SQL = f"""
WITH ws AS (
  SELECT * FROM devices WHERE lower(rtrim(system_role)) = 'workstation' AND active = 1 AND obsolete = 0),
b AS (
  SELECT * FROM bios_records QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY instance_key DESC) = 1),
cpu AS ({CPU_ROLLUP_SQL}),
mem AS ({MEMORY_ROLLUP_SQL}),
disk AS ({DISK_ROLLUP_SQL}),
dom AS (SELECT machine_id, min(domain) AS domain, max(ad_last_logon) AS last_logon FROM ws GROUP BY machine_id)
SELECT d.machine_id AS MachineID, {sql_site_case('d.name')} AS Site, d.user_name AS Owner, d.name AS Name,
  CASE WHEN lower(d.model) = 'vmware virtual platform' OR lower(b.serial_number) = 'vmware*' THEN 'Virtual Machine'
       WHEN d.chassis_type IN ({_NOTEBOOKS}) THEN 'Notebook' ELSE 'Desktop' END AS DeviceType,
  {maker_case_sql('d.manufacturer')} AS Manufacturer, d.model AS Model,
  CASE WHEN d.chassis_type IS NULL THEN NULL ELSE coalesce({_CHASSIS_CASE}, '') || ' (' || d.chassis_type || ')' END AS ChassisType,
  b.serial_number AS SerialNumber, coalesce(dom.domain, {sql_str(DEFAULT_DOMAIN)}) AS Domain,
  cpu.cpu_count AS CPUCount, coalesce(cpu.cpu_cores, 1) AS CPUCores, cpu.cpu_speed AS CPUSpeed, cpu.cpu_name AS CPUName,
  cpu.cpu_manufacturer AS CPUManufacturer, cpu.cpu_architecture AS CPUArchitecture,
  mem.memory_mb AS Memory, mem.memory_text AS MemoryText, mem.slot_count AS MemorySlotCount,
  strftime(b.release_date, '%Y-%m-%d %H:%M:%S.%g') AS BIOSDate, trim(b.manufacturer) AS BIOSManufacturer,
  CASE WHEN b.instance_key IS NOT NULL THEN d.smbios_guid END AS BIOSGuid, trim(b.bios_version) AS BIOSversion,
  disk.total_mb AS TotalDiskSpace, disk.free_mb AS FreeDiskSpace,
  {address_list_sql('d.mac_addresses', False)} AS MACAddress, {address_list_sql('d.ip_addresses', True)} AS IPAddress,
  {address_list_sql('d.ip_subnets', True)} AS IPSubnet,
  {os_name_sql('d.os_caption')} AS OperatingSystem, {os_edition_sql('d.os_caption')} AS OSEdition,
  strftime(dom.last_logon, '%Y-%m-%d %H:%M:%S.%g') AS LastLogonTime, disk.percent_free AS PercentFreeStorageSpace
FROM ws d
LEFT JOIN b ON b.machine_id = d.machine_id
LEFT JOIN cpu ON cpu.machine_id = d.machine_id
LEFT JOIN mem ON mem.machine_id = d.machine_id
LEFT JOIN disk ON disk.machine_id = d.machine_id
LEFT JOIN dom ON dom.machine_id = d.machine_id
"""
