"""Device inventory: per-device facts from the device, BIOS, CPU, memory and disk tables.

Every child table is aggregated to one row per device *before* it is joined,
so joins never fan out and each child table is scanned once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.columns import (
    folded,
    maker_of,
    os_edition_of,
    os_name_of,
    site_of,
    ts_micros,
    ts_text,
)
from fleetscope.functions.lookups import CHASSIS_NAMES, NOTEBOOK_CHASSIS, map_lookup
from fleetscope.sources.snapshots import latest_by, prop, snapshot_class


def active_workstations(devices: DataFrame) -> DataFrame:
    """Active, non-obsolete workstation records (NULL in any test excludes the row)."""
    keep = (folded("system_role") == "workstation") & (F.col("active") == 1) & (F.col("obsolete") == 0)
    return devices.filter(F.coalesce(keep, F.lit(False)))


def classify_site(devices: DataFrame, rules: Sequence[tuple[str, str]], default: str = "Global") -> DataFrame:
    return devices.select("machine_id", site_of(F.col("name"), rules, default).alias("site"))


def latest_bios(bios: DataFrame, devices: DataFrame | None = None) -> DataFrame:
    """The BIOS row with the highest instance key per device, trimmed and formatted."""
    latest = latest_by(
        bios.select("machine_id", "instance_key", "serial_number", "manufacturer", "bios_version", "release_date"),
        ["machine_id"],
        ["instance_key"],
    )
    out = latest.select(
        "machine_id",
        "instance_key",
        "serial_number",
        F.trim("manufacturer").alias("bios_manufacturer"),
        F.trim("bios_version").alias("bios_version"),
        ts_text("release_date", millis=True).alias("bios_date"),
    )
    if devices is None:
        return out
    guid = devices.groupBy("machine_id").agg(F.min("smbios_guid").alias("smbios_guid"))
    return out.join(guid, "machine_id", "left")


def device_type(model: Column, serial: Column, chassis: Column, vm_serial_prefix: bool = False) -> Column:
    """Virtual Machine, Notebook or Desktop.

    A serial equal to the literal text ``VMWare*`` marks a virtual machine;
    with ``vm_serial_prefix`` any serial starting ``VMware`` does too.
    """
    serial_vm = F.lower(serial).startswith("vmware") if vm_serial_prefix else (F.lower(serial) == "vmware*")
    is_vm = F.coalesce(F.lower(model) == "vmware virtual platform", F.lit(False)) | F.coalesce(serial_vm, F.lit(False))
    return (
        F.when(is_vm, F.lit("Virtual Machine"))
        .when(F.coalesce(chassis.isin(NOTEBOOK_CHASSIS), F.lit(False)), F.lit("Notebook"))
        .otherwise(F.lit("Desktop"))
    )


def chassis_label(chassis: Column) -> Column:
    return F.when(
        chassis.isNotNull(),
        F.concat(F.coalesce(map_lookup(CHASSIS_NAMES, chassis), F.lit("")), F.lit(" ("), chassis, F.lit(")")),
    )


def classify_chassis(devices: DataFrame, bios: DataFrame, vm_serial_prefix: bool = False) -> DataFrame:
    serials = latest_by(bios.select("machine_id", "instance_key", "serial_number"), ["machine_id"], ["instance_key"])
    return devices.join(serials.select("machine_id", "serial_number"), "machine_id", "left").select(
        "machine_id",
        device_type(F.col("model"), F.col("serial_number"), F.col("chassis_type"), vm_serial_prefix).alias("device_type"),
        chassis_label(F.col("chassis_type")).alias("chassis_label"),
    )


def normalize_manufacturer(devices: DataFrame) -> DataFrame:
    return devices.select("machine_id", maker_of(F.col("manufacturer")).alias("maker"))


def normalize_os(devices: DataFrame) -> DataFrame:
    return devices.select(
        "machine_id",
        os_name_of(F.col("os_caption")).alias("os_name"),
        os_edition_of(F.col("os_caption")).alias("os_edition"),
    )


def cpu_rollup(cpus: DataFrame) -> DataFrame:
    """Count, cores (NULL or 0 becomes 1), max clock, smallest name and maker, architecture."""
    return cpus.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("cpu_count"),
        F.coalesce(F.nullif(F.sum("number_of_cores"), F.lit(0)), F.lit(1)).cast("bigint").alias("cpu_cores"),
        F.max("max_clock_mhz").alias("cpu_speed"),
        F.min("name").alias("cpu_name"),
        F.min("manufacturer").alias("cpu_manufacturer"),
        F.when(F.max(F.coalesce(F.col("is64bit") == 1, F.lit(False))), F.lit("x64"))
        .otherwise(F.lit("x86"))
        .alias("cpu_architecture"),
    )


def memory_rollup(memory: DataFrame, details: bool = False) -> DataFrame:
    """Module count, total megabytes and ``'<n> MB'``; with ``details`` also the largest form
    factor and the sorted ``/``-joined module makers (a device holds a handful of modules)."""
    aggs = [F.count(F.lit(1)).alias("slot_count"), F.sum("capacity_mb").alias("memory_mb")]
    if details:
        aggs += [
            F.max("form_factor").alias("form_factor"),
            F.array_join(F.array_sort(F.collect_list("manufacturer")), "/").alias("memory_makers"),
        ]
    out = memory.groupBy("machine_id").agg(*aggs)
    return out.withColumn("memory_text", F.concat(F.col("memory_mb").cast("string"), F.lit(" MB")))


def percent_free(total: Column, free: Column) -> Column:
    return F.try_divide(F.lit(100.0), F.nullif(total, F.lit(0)).cast("double")) * free.cast("double")


def disk_rollup(disks: DataFrame) -> DataFrame:
    """Totals over all drives in one aggregate (one scan of the disk table)."""
    return (
        disks.groupBy("machine_id")
        .agg(F.sum("size_mb").alias("total_mb"), F.sum("free_mb").alias("free_mb"))
        .withColumn("percent_free", percent_free(F.col("total_mb"), F.col("free_mb")))
    )


def _joined_list(arr: Column, keep=None) -> Column:
    cleaned = F.filter(arr, lambda x: x.isNotNull() if keep is None else (x.isNotNull() & keep(x)))
    return F.when(F.size(cleaned) > 0, F.array_join(F.array_sort(cleaned), ";"))


def _ipv4_like(x: Column) -> Column:
    return x.like("%.%.%.%") & ~x.like("169.%.%.%") & (x != "0.0.0.0")


def _address_lists() -> dict[str, Column]:
    return {
        "mac_list": _joined_list(F.col("mac_addresses")),
        "ip_list": _joined_list(F.col("ip_addresses"), _ipv4_like),
        "subnet_list": _joined_list(F.col("ip_subnets"), _ipv4_like),
    }


def network_address_lists(devices: DataFrame) -> DataFrame:
    """Sorted ';'-joined MAC, IPv4 and subnet lists; link-local and zero addresses dropped."""
    return devices.select("machine_id", *(c.alias(name) for name, c in _address_lists().items()))


def domain_and_last_logon(devices: DataFrame, default_domain: str) -> DataFrame:
    return devices.groupBy("machine_id").agg(
        F.coalesce(F.min("domain"), F.lit(default_domain)).alias("domain"),
        F.max("ad_last_logon").alias("last_logon"),
    )


def encryption_status(devices: DataFrame, snapshots: DataFrame, drive: str = "C:") -> DataFrame:
    """System-drive encryption state from the latest volume snapshot; 'N/A' when unknown."""
    vols = snapshot_class(snapshots, "EncryptableVolume").filter(F.lower(prop("DriveLetter")) == drive.lower())
    latest = latest_by(vols.select("machine_id", "collected_at", "properties"), ["machine_id"], ["collected_at", "properties"])
    latest = latest.withColumn("props", F.from_json("properties", "map<string,string>")).select(
        "machine_id",
        prop("ConversionStatus").alias("cs"),
        prop("EncryptionMethod").alias("em"),
        prop("ProtectionStatus").alias("ps"),
    )
    na = F.lit("N/A")
    return devices.select("machine_id").join(latest, "machine_id", "left").select(
        "machine_id",
        F.coalesce("cs", na).alias("conversion_status"),
        F.coalesce("em", na).alias("encryption_method"),
        F.coalesce("ps", na).alias("protection_status"),
    )


def serial_lookup(bios: DataFrame, devices: DataFrame, serial: str | None = None, name: str | None = None) -> DataFrame:
    """Every BIOS row with its device name; optionally one name (wins) or one serial."""
    rows = bios.select("machine_id", "instance_key", "serial_number", "manufacturer").join(
        devices.select("machine_id", "name"), "machine_id", "inner"
    )
    if name is not None:
        rows = rows.filter(folded("name") == name.rstrip(" ").lower())
    elif serial is not None:
        rows = rows.filter(folded("serial_number") == serial.rstrip(" ").lower())
    return rows.select("instance_key", "name", "serial_number", "manufacturer")


def resolve_ip_mac(devices: DataFrame, snapshots: DataFrame) -> DataFrame:
    """MAC of the adapter holding each device's resolved address (latest snapshot, then smallest MAC)."""
    adapters = snapshot_class(snapshots, "NetworkAdapter").select(
        "machine_id",
        "collected_at",
        F.from_json(prop("IPAddress"), "array<string>").alias("ips"),
        prop("MACAddress").alias("mac"),
    ).distinct()
    targets = devices.filter(F.col("resolved_ip").isNotNull()).select("machine_id", "resolved_ip")
    hits = adapters.join(targets, "machine_id").filter(F.coalesce(F.array_contains("ips", F.col("resolved_ip")), F.lit(False)))
    best = hits.groupBy("machine_id").agg(
        F.min(F.struct((-ts_micros("collected_at")).alias("k"), F.col("mac").alias("mac"))).alias("b")
    ).select("machine_id", F.col("b.mac").alias("mac"))
    return devices.select("machine_id", "resolved_ip").join(best, "machine_id", "left").select(
        "machine_id",
        "resolved_ip",
        F.when(F.col("resolved_ip").isNotNull(), F.col("mac")).alias("mac"),
        F.when(F.col("resolved_ip").isNull(), F.lit("offline")).otherwise(F.lit("online")).alias("status"),
    )


def device_ou(devices: DataFrame) -> DataFrame:
    """Text after the first '=' of the second comma-separated part of the distinguished name."""
    part = F.try_element_at(F.split(F.col("distinguished_name"), ",", -1), F.lit(2))
    pos = F.instr(part, "=")
    return devices.select("machine_id", F.when(pos > 0, part.substr(pos + 1, F.length(part))).alias("ou"))


def duplicate_mac_devices(devices: DataFrame) -> DataFrame:
    """MACs claimed by two or more device records (the owners list grows with the conflict)."""
    owners = (
        devices.select("machine_id", F.explode("mac_addresses").alias("mac"))
        .filter(F.col("mac").isNotNull())
        .select(F.upper("mac").alias("mac"), "machine_id")
        .distinct()
    )
    return (
        owners.groupBy("mac")
        .agg(F.count(F.lit(1)).alias("devices"), F.array_sort(F.collect_list("machine_id")).alias("machine_ids"))
        .filter(F.col("devices") >= 2)
    )


# Column order of the 32-column inventory export.
INVENTORY_COLUMNS = [
    "MachineID", "Site", "Owner", "Name", "DeviceType", "Manufacturer", "Model", "ChassisType",
    "SerialNumber", "Domain", "CPUCount", "CPUCores", "CPUSpeed", "CPUName", "CPUManufacturer",
    "CPUArchitecture", "Memory", "MemoryText", "MemorySlotCount", "BIOSDate", "BIOSManufacturer",
    "BIOSGuid", "BIOSversion", "TotalDiskSpace", "FreeDiskSpace", "MACAddress", "IPAddress",
    "IPSubnet", "OperatingSystem", "OSEdition", "LastLogonTime", "PercentFreeStorageSpace",
]


def device_inventory(
    devices: DataFrame,
    bios: DataFrame,
    cpus: DataFrame,
    memory: DataFrame,
    disks: DataFrame,
    site_rules: Sequence[tuple[str, str]],
    default_domain: str,
) -> DataFrame:
    """One 32-column row per active workstation, ordered by device.

    Each child table becomes one row per device first (one scan each), then
    left-joins on ``machine_id``; Catalyst prunes every unused column.
    """
    ws = active_workstations(devices).withColumns(_address_lists())
    bios_l = latest_bios(bios)
    cpu = cpu_rollup(cpus)
    mem = memory_rollup(memory)
    disk = disk_rollup(disks)
    j = (
        ws.join(bios_l, "machine_id", "left")
        .join(cpu, "machine_id", "left")
        .join(mem, "machine_id", "left")
        .join(disk, "machine_id", "left")
    )
    out = j.select(
        F.col("machine_id").alias("MachineID"),
        site_of(F.col("name"), site_rules).alias("Site"),
        F.col("user_name").alias("Owner"),
        F.col("name").alias("Name"),
        device_type(F.col("model"), F.col("serial_number"), F.col("chassis_type")).alias("DeviceType"),
        maker_of(F.col("manufacturer")).alias("Manufacturer"),
        F.col("model").alias("Model"),
        chassis_label(F.col("chassis_type")).alias("ChassisType"),
        F.col("serial_number").alias("SerialNumber"),
        F.coalesce("domain", F.lit(default_domain)).alias("Domain"),
        F.col("cpu_count").alias("CPUCount"),
        F.coalesce(F.col("cpu_cores"), F.lit(1).cast("bigint")).alias("CPUCores"),
        F.col("cpu_speed").alias("CPUSpeed"),
        F.col("cpu_name").alias("CPUName"),
        F.col("cpu_manufacturer").alias("CPUManufacturer"),
        F.col("cpu_architecture").alias("CPUArchitecture"),
        F.col("memory_mb").alias("Memory"),
        F.col("memory_text").alias("MemoryText"),
        F.col("slot_count").alias("MemorySlotCount"),
        F.col("bios_date").alias("BIOSDate"),
        F.col("bios_manufacturer").alias("BIOSManufacturer"),
        F.when(F.col("instance_key").isNotNull(), F.col("smbios_guid")).alias("BIOSGuid"),
        F.col("bios_version").alias("BIOSversion"),
        F.col("total_mb").alias("TotalDiskSpace"),
        F.col("free_mb").alias("FreeDiskSpace"),
        F.col("mac_list").alias("MACAddress"),
        F.col("ip_list").alias("IPAddress"),
        F.col("subnet_list").alias("IPSubnet"),
        os_name_of(F.col("os_caption")).alias("OperatingSystem"),
        os_edition_of(F.col("os_caption")).alias("OSEdition"),
        ts_text("ad_last_logon", millis=True).alias("LastLogonTime"),
        F.col("percent_free").alias("PercentFreeStorageSpace"),
    )
    # machine_id is the devices key and every child is one row per device, so no distinct is needed.
    return out.orderBy("MachineID")


def fleet_composition(devices: DataFrame, bios: DataFrame) -> DataFrame:
    """Active workstations counted by device type, normalised maker and OS name."""
    ws = active_workstations(devices)
    serials = latest_by(bios.select("machine_id", "instance_key", "serial_number"), ["machine_id"], ["instance_key"])
    rows = ws.join(serials.select("machine_id", "serial_number"), "machine_id", "left").select(
        "machine_id",
        device_type(F.col("model"), F.col("serial_number"), F.col("chassis_type")).alias("device_type"),
        maker_of(F.col("manufacturer")).alias("maker"),
        os_name_of(F.col("os_caption")).alias("os_name"),
    )
    return rows.groupBy("device_type", "maker", "os_name").agg(F.countDistinct("machine_id").alias("devices"))


def low_disk_workstations(
    devices: DataFrame,
    disks: DataFrame,
    threshold: float,
    site_rules: Sequence[tuple[str, str]],
    default: str = "Global",
) -> DataFrame:
    ws = active_workstations(devices)
    return (
        ws.join(disk_rollup(disks), "machine_id", "inner")
        .filter(F.col("percent_free") < F.lit(float(threshold)))
        .select(
            "machine_id",
            "name",
            F.col("user_name").alias("owner"),
            site_of(F.col("name"), site_rules, default).alias("site"),
            "total_mb",
            "free_mb",
            "percent_free",
        )
    )
