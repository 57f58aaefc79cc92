"""Application deployment reports over per-device deployment results."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.columns import site_of, ts_text
from fleetscope.functions.lookups import ENFORCEMENT_STATES, map_lookup
from fleetscope.sources.snapshots import prop, snapshot_class


def app_deployment_status(results: DataFrame, devices: DataFrame) -> DataFrame:
    """Decoded state per device, application, target collection and deployment type.

    Repeated result rows collapse; an undocumented state code keeps its row with a NULL label.
    """
    # Rows are dealt out before they are made distinct: the other way round, each task would first gather
    # all different rows of its part of the file in memory.
    rows = results.filter(F.col("enforcement_state").isNotNull()).join(
        devices.select("machine_id", F.col("name").alias("machine_name")), "machine_id", "inner"
    )
    columns = ["machine_name", "application_name", "collection_name", "descript", "enforcement_state", "last_compliance_time"]
    different = rows.select(*columns).repartition(*columns).distinct()
    label = map_lookup(ENFORCEMENT_STATES, F.col("enforcement_state")).alias("state_label")
    return different.select(*columns[:-1], label, columns[-1])


def deployment_state_pivot(results: DataFrame) -> DataFrame:
    """Distinct devices per target collection and state (long form of the console pivot)."""
    pairs = results.filter(F.col("enforcement_state").isNotNull()).select(
        "collection_name", "enforcement_state", "machine_id"
    ).distinct()
    return pairs.groupBy("collection_name", "enforcement_state").agg(F.count(F.lit(1)).alias("devices"))


def deployment_success_by_site(
    results: DataFrame, devices: DataFrame, site_rules: Sequence[tuple[str, str]], default: str = "Global"
) -> DataFrame:
    """Devices per (site, application) by state class: 1xxx success, 2xxx in progress,
    3xxx not applicable, 5xxx failed.

    Two aggregations instead of five distinct counts: first one row per
    (device, application) with class flags, combined map-side before the join
    to devices (a device has one site), then plain sums per (site, application).
    """
    cls = F.floor(F.col("enforcement_state") / 1000)
    per_device = (
        results.filter(F.col("enforcement_state").isNotNull())
        .groupBy("machine_id", "application_name")
        .agg(
            F.max((cls == 1).cast("int")).alias("s"),
            F.max((cls == 2).cast("int")).alias("p"),
            F.max((cls == 3).cast("int")).alias("n"),
            F.max((cls == 5).cast("int")).alias("f"),
        )
        .join(devices.select("machine_id", site_of(F.col("name"), site_rules, default).alias("site")), "machine_id")
    )
    return per_device.groupBy("site", "application_name").agg(
        F.count(F.lit(1)).alias("devices"),
        F.sum("s").cast("bigint").alias("success"),
        F.sum("p").cast("bigint").alias("in_progress"),
        F.sum("n").cast("bigint").alias("not_applicable"),
        F.sum("f").cast("bigint").alias("failed"),
    )


def approx_devices_per_assignment(results: DataFrame, lg_nominal_entries: int = 14) -> DataFrame:
    """Distinct devices per assignment from mergeable theta sketches.

    Sketches are combined map-side, so the fleet-wide assignment never
    funnels its rows through one task; counts below 2^lg are exact.
    """
    return results.groupBy("assignment_id").agg(
        F.min("application_name").alias("application_name"),
        F.theta_sketch_estimate(F.theta_sketch_agg("machine_id", lg_nominal_entries)).cast("bigint").alias("devices"),
    )


def metered_usage(
    devices: DataFrame, snapshots: DataFrame, rule_id: int, as_of: dt.date, days: int = 90
) -> DataFrame:
    """Devices that used a metered file of one rule fewer than ``days`` calendar days before ``as_of``."""
    usage = snapshot_class(snapshots, "SoftwareUsage").select(
        "machine_id",
        prop("FileName").alias("file_name"),
        prop("MeteringRuleID", "bigint").alias("rule_id"),
        prop("LastUsage", "timestamp_ntz").alias("last_usage"),
    ).filter(F.col("rule_id") == F.lit(rule_id))
    kept = usage.filter(F.datediff(F.lit(as_of), F.to_date("last_usage")) < days)
    return kept.join(devices.select("machine_id", "name", "domain", "client"), "machine_id").select(
        "machine_id", "name", "domain", "client", "file_name", "last_usage"
    )


# Enforcement-state classes by thousands digit, in report order.
STATE_CLASSES = [(1, "success"), (2, "in_progress"), (3, "requirements_not_met"), (4, "unknown"), (5, "failed")]


def deployment_state_matrix(results: DataFrame) -> DataFrame:
    """Per target collection: distinct devices, and distinct devices with a row in each state class.

    One aggregation per (collection, device) with class flags, then sums per
    collection; the fleet-wide collection is combined map-side at both steps.
    """
    cls = F.floor(F.col("enforcement_state") / 1000)
    per_device = (
        results.filter(F.col("enforcement_state").isNotNull())
        .groupBy("collection_name", "machine_id")
        .agg(*[F.max((cls == k).cast("int")).alias(name) for k, name in STATE_CLASSES])
    )
    return per_device.groupBy("collection_name").agg(
        F.count(F.lit(1)).alias("devices"), *[F.sum(name).cast("bigint").alias(name) for _, name in STATE_CLASSES]
    )


def host_deployments(results: DataFrame, devices: DataFrame) -> DataFrame:
    """Application deployments of each host with the latest result: its state code and its time, ``N/A`` if it has none.

    Results without a time count as earliest, and among equal times the greatest state is the latest.
    """
    keys = ["machine_id", "assignment_id", "application_name", "collection_name"]
    latest = results.groupBy(*keys).agg(
        F.size(F.collect_set("descript")).cast("bigint").alias("deployment_types"),
        F.max(F.struct("last_compliance_time", "enforcement_state")).alias("latest"),
    )
    reported = F.replace(ts_text("latest.last_compliance_time"), F.lit("-"), F.lit("/"))
    return latest.join(devices.select("machine_id", "name"), "machine_id", "left").select(
        *keys, "name", "deployment_types", "latest.enforcement_state", F.coalesce(reported, F.lit("N/A")).alias("last_reported")
    )


def rollout_progress(results: DataFrame) -> DataFrame:
    """Devices that first succeeded in each assignment by day, those done so far and their share of all targeted devices.

    A device counts on the day of its first success; successes without a time are ignored. Results are combined by device first,
    so the running sums see one row per assignment and day only.
    """
    success = F.col("enforcement_state").between(1000, 1999)
    per_device = results.groupBy("assignment_id", "machine_id").agg(F.min(F.when(success, F.col("last_compliance_time"))).alias("done"))
    per_day = per_device.groupBy("assignment_id", F.to_date("done").alias("day")).agg(F.count("*").alias("new_devices"))
    whole = Window.partitionBy("assignment_id")
    # Devices without a success have no day and come last.
    so_far = whole.orderBy(F.col("day").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = per_day.select("*", F.sum("new_devices").over(so_far).alias("done_devices"), F.sum("new_devices").over(whole).alias("targeted"))
    return counted.filter(F.col("day").isNotNull()).withColumn("share", F.col("done_devices") / F.col("targeted"))
