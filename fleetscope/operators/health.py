"""Site health: status-message volumes and top lists, management-point load, online-client gauges, inbox backlog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.columns import hour_of, ntz_literal


def status_message_volume(messages: DataFrame, after: dt.date, daily: bool = True) -> DataFrame:
    """Messages per day strictly after the cutoff day (the whole cutoff day is excluded);
    with ``daily=False`` one row with the total."""
    day = F.to_date("msg_time")
    kept = messages.filter(day > F.lit(after))
    if not daily:
        return kept.agg(F.count(F.lit(1)).alias("messages"))
    return kept.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("messages"))


def top_status_messages(messages: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent (message id, component) pairs; ties by id, then component."""
    counts = messages.groupBy("message_id", F.upper("component").alias("component")).agg(F.count(F.lit(1)).alias("messages"))
    return counts.orderBy(F.desc("messages"), F.asc("message_id"), F.asc("component")).limit(k)


def top_status_errors(messages: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent (message id, Win32 error) pairs; NULL error is its own group and sorts first on ties."""
    counts = messages.groupBy("message_id", "win32_error").agg(F.count(F.lit(1)).alias("messages"))
    return counts.orderBy(F.desc("messages"), F.asc("message_id"), F.asc_nulls_first("win32_error")).limit(k)


def clients_per_management_point(devices: DataFrame) -> DataFrame:
    key = F.upper(F.rtrim("last_mp_server"))
    return (
        devices.select(key.alias("server"), "machine_id")
        .filter(F.col("server").isNotNull() & (F.col("server") != ""))
        .groupBy("server")
        .agg(F.countDistinct("machine_id").alias("clients"))
    )


def hourly_online_clients(samples: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Hourly sums of the online gauges over all servers; the look-back applies to the truncated hour."""
    hour = hour_of("sample_time")
    return (
        # The bound on the sample time follows from that on the hour, and skips older row groups.
        samples.filter(F.col("sample_time") > ntz_literal(as_of - dt.timedelta(days=days)))
        .withColumn("hour", hour)
        .filter(F.col("hour") > ntz_literal(as_of - dt.timedelta(days=days)))
        .groupBy("hour")
        .agg(
            F.sum("internet_online").alias("internet"),
            F.sum("intranet_online").alias("intranet"),
            F.sum("gateway_online").alias("gateway"),
        )
    )


def directories_of(path: F.Column) -> F.Column:
    """Every proper prefix of a path that ends before a '/' (for 'a/b/c.log': 'a', 'a/b')."""
    parts = F.split(path, "/", -1)
    return F.transform(
        F.sequence(F.lit(1), F.size(parts) - 1),
        lambda i: F.array_join(F.slice(parts, F.lit(1), i), "/"),
    )


def inbox_backlog(listing: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct files beneath each directory at any depth, plus a NULL-directory grand total, for each value of ``by``."""
    files = listing.select(*by, "file_path").distinct()
    per_dir = (
        files.filter(F.instr("file_path", "/") > 0)
        .select(*by, F.explode(directories_of(F.col("file_path"))).alias("directory"))
        .groupBy(*by, "directory")
        .agg(F.count(F.lit(1)).alias("files"))
    )
    total = files.groupBy(*by).agg(F.count(F.lit(1)).alias("files")).select(*by, F.lit(None).cast("string").alias("directory"), "files")
    return per_dir.unionByName(total)
