"""Device import run: read landed lists, validate, plan, apply to devices and memberships, audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import collections as col
from fleetscope.operators import imports as imp
from fleetscope.session import cut_lineage, output_dir
from fleetscope.sources.import_lists import read_import_lists
from fleetscope.sources.sinks import trace_records, write_table, write_trace_log
from fleetscope.sources.versions import VersionedFleet, with_direct_rules, write_version

TARGET_COLLECTION = "GLB00005"
NEW_ID_BASE = 3_000_000_000_000


def run_import(requests: DataFrame, devices: DataFrame, collections: DataFrame, collection_id: str, id_base: int, rules: DataFrame | None = None):
    """Returns (audit rows, new devices, new direct rules).

    Only requests that validate as ``valid`` or ``known`` are planned; a MAC
    conflict changes nothing. Applied devices then get a direct rule in the
    target collection (idempotently).
    """
    verdicts = cut_lineage(imp.validate_imports(requests, devices))
    usable = verdicts.filter(F.col("verdict").isin("valid", "known")).select("file_path", "line_no", "computer_name", "mac")
    # The plan feeds the audit, the device changes and the memberships: compute it once.
    plan = cut_lineage(imp.plan_imports(usable, devices))
    new_devices, imported = imp.apply_imports(devices, plan, id_base)
    direct = col.add_devices(collections, imported.select(F.col("machine_id").alias("resource_id"), F.col("name").alias("rule_name")), collection_id, rules)
    audit = verdicts.join(
        plan.select("file_path", "line_no", "machine_id", "action"), ["file_path", "line_no"], "left"
    ).select("file_path", "line_no", "computer_name", "mac", "verdict", "action", "machine_id")
    return audit, new_devices, direct


def device_import_run(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Run the import end to end; returns the audit rows, which are also written as a log.

    Starts from the newest version of the fleet in ``store`` and writes the next one there, with the new devices and membership
    rules; without a store, from the landed tables to a new one.
    """
    f = VersionedFleet(spark, root, store)
    audit, new_devices, direct = run_import(
        read_import_lists(f.file_lines), f.devices, f.collections, TARGET_COLLECTION, NEW_ID_BASE, f.collection_rules
    )
    base = output_dir(spark, "device_import")
    written = write_table(audit, f"{base}/audit_table")
    write_version(f, store or f"{base}/store", {"devices": new_devices, "collection_rules": with_direct_rules(f.collection_rules, direct)})
    severity = F.when(F.col("action") == "mac_conflict", 2).when(F.col("action").isNull(), 3).otherwise(1)
    messages = written.select(
        F.format_string("%s line %d: %s -> %s (%s)", "file_path", "line_no", F.coalesce("computer_name", F.lit("")),
                        F.coalesce("action", F.lit("skipped")), "verdict").alias("m"),
        severity.alias("sev"),
    )
    write_trace_log(trace_records(messages, "m", "device_import", "sev"), f"{base}/audit_log")
    return written


def apply_imports(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Apply the planned actions of the landed lists to devices and memberships; returns the new device records (name and MACs).

    ``store`` as in ``device_import_run``.
    """
    f = VersionedFleet(spark, root, store)
    requests = read_import_lists(f.file_lines)
    plan = cut_lineage(imp.plan_imports(requests, f.devices))
    new_devices, imported = imp.apply_imports(f.devices, plan, NEW_ID_BASE)
    wanted = imported.select(F.col("machine_id").alias("resource_id"), F.col("name").alias("rule_name"))
    direct = col.add_devices(f.collections, wanted, TARGET_COLLECTION, f.collection_rules)
    tables = {"devices": new_devices, "collection_rules": with_direct_rules(f.collection_rules, direct)}
    after = write_version(f, store or output_dir(spark, "apply_imports"), tables)
    return after.devices.select("machine_id", "name", "mac_addresses", "client")
