"""Planning of patch rounds: a calendar of maintenance windows, what updates devices miss, and what declining would break."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.columns import ntz_literal, ts_micros
from fleetscope.operators.update_states import UPDATE_TOPIC, count_states, latest_states, update_messages
from fleetscope.operators.updates import revision_edges, superseded_candidates

#: Recurrence of maintenance windows.
ONCE, INTERVAL, WEEKLY, MONTHLY_BY_WEEKDAY, MONTHLY_BY_DATE = range(1, 6)
#: Windows in which updates may be installed: those for all programs and those for software updates.
PATCH_WINDOWS = [1, 4]
MISSING = 2


def _counted(first: Column, last: Column) -> Column:
    """The numbers from ``first`` to ``last``; none if it lies before."""
    return F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))


def _month(index: Column) -> Column:
    return F.make_date(F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"), F.lit(1))


def _month_index(day: Column) -> Column:
    return F.year(day).cast("bigint") * 12 + F.month(day) - 1


def _weekday_in_month(index: Column) -> Column:
    """The month's ``week``-th ``weekday`` (1: Sunday); the fifth is the last one."""
    first, last = _month(index), F.last_day(_month(index))
    counted = F.date_add(first, F.pmod(F.col("weekday") - F.dayofweek(first), F.lit(7)) + 7 * (F.col("week") - 1))
    return F.when(F.col("week") == 5, F.date_sub(last, F.pmod(F.dayofweek(last) - F.col("weekday"), F.lit(7)))).when(F.col("week").between(1, 4), counted)


def _date_in_month(index: Column) -> Column:
    """Day ``month_day`` of the month (0: the last one); NULL in months without it."""
    last = F.last_day(_month(index))
    return F.when(F.col("month_day") == 0, last).when(F.col("month_day") <= F.dayofmonth(last), F.date_add(_month(index), F.col("month_day") - 1))


def maintenance_calendar(windows: DataFrame, begin: dt.datetime, end: dt.datetime) -> DataFrame:
    """Every occurrence of the maintenance windows that starts from ``begin`` on and before ``end``.

    ``windows`` are rows of ``compliance.maintenance_windows``. Only occurrences near the period are worked out, within each
    window's row, so a window that has recurred for decades costs no more than a new one. None comes before the window's start.
    """
    first, last = ntz_literal(begin), ntz_literal(end)
    start, day = F.col("start"), F.to_date("start")
    every = F.greatest(F.col("every_n"), F.lit(1)).cast("bigint")

    minutes = F.greatest(F.col("interval_minutes"), F.lit(1)).cast("bigint")
    since = lambda moment: F.floor((ts_micros(moment) - ts_micros("start")) / 60_000_000 / minutes)
    steps = F.when(F.col("interval_minutes") == 0, F.array(F.lit(0).cast("bigint"))).otherwise(_counted(F.greatest(since(first), F.lit(0)), since(last)))
    by_interval = F.transform(steps, lambda i: F.timestamp_add("MINUTE", i * minutes, start))

    weekday = F.date_add(day, F.pmod(F.col("weekday") - F.dayofweek(day), F.lit(7)))
    weeks = lambda moment: F.floor(F.datediff(F.to_date(moment), weekday) / (7 * every))
    weekly = F.transform(_counted(F.greatest(weeks(first), F.lit(0)), weeks(last)), lambda i: F.date_add(weekday, (i * 7 * every).cast("int")))
    months = F.filter(_counted(F.greatest(_month_index(first), _month_index(day)), _month_index(last)), lambda i: (i - _month_index(day)) % every == 0)

    kind, has_weekday = F.col("recur_type"), F.col("weekday") > 0
    days = (
        F.when((kind == WEEKLY) & has_weekday, weekly)
        .when((kind == MONTHLY_BY_WEEKDAY) & has_weekday, F.transform(months, _weekday_in_month))
        .when(kind == MONTHLY_BY_DATE, F.transform(months, _date_in_month))
    )
    at_time = lambda d: F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), F.hour(start), F.minute(start), F.second(start))
    starts = F.when(kind == ONCE, F.array(start)).when(kind == INTERVAL, by_interval).otherwise(F.transform(days, at_time))
    found = windows.select("machine_id", "window_id", "start", F.explode(starts).alias("start_time"), "duration_minutes", "window_type")
    inside = (F.col("start_time") >= first) & (F.col("start_time") < last) & (F.col("start_time") >= F.col("start"))
    return found.filter(inside).select("machine_id", "window_id", "start_time", F.timestamp_add("MINUTE", F.col("duration_minutes"), "start_time").alias("end_time"), "window_type")


def patch_rollout_plan(devices: DataFrame, messages: DataFrame, revisions: DataFrame, reboots: DataFrame, disks: DataFrame, calendar: DataFrame) -> DataFrame:
    """Clients that miss updates, with a pending reboot, free disk space and their next window for updates.

    ``reboots`` and ``disks`` are results of ``compliance.pending_reboot`` and ``inventory.disk_rollup``. Of windows that start together, the
    one that ends last counts. Updates that the catalogue lacks or has declined aren't missed.
    """
    offered = revisions.filter("NOT declined").select(F.lower("update_id").alias("update_id")).distinct()
    missed = latest_states(update_messages(messages)).filter(F.col("state_id") == MISSING).join(offered, "update_id", "left_semi")
    missed = missed.groupBy("machine_id").agg(F.count(F.lit(1)).alias("missing_updates"))
    soonest = F.min(F.struct("start_time", (-ts_micros("end_time")).alias("later"), "end_time"))
    windows = calendar.filter(F.col("window_type").isin(PATCH_WINDOWS)).groupBy("machine_id").agg(soonest.alias("next"))
    return (
        devices.filter(F.col("client") == 1)
        .select("machine_id", "name")
        .join(missed, "machine_id")
        .join(reboots.select("machine_id", "reboot_pending"), "machine_id", "left")
        .join(disks.select("machine_id", "free_mb"), "machine_id", "left")
        .join(windows, "machine_id", "left")
        .select("machine_id", "name", "missing_updates", "reboot_pending", "free_mb", F.col("next.start_time").alias("window_start"), F.col("next.end_time").alias("window_end"))
    )


def decline_impact(revisions: DataFrame, messages: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Superseded updates about to be declined: devices that miss or have them, and updates that still need them.

    An update needs another if one of its revisions names one of the other's as bundled or as a prerequisite. Updates that are declined, or
    about to be, need nothing.
    """
    candidates = superseded_candidates(revisions, as_of, days).select("revision_id", "update_id", "title", "local_update_id")
    going = candidates.select("local_update_id").distinct()
    staying = revisions.filter("NOT declined").join(going, "local_update_id", "left_anti")
    parents = staying.select(F.col("revision_id").alias("parent"), F.col("local_update_id").alias("needing"))
    children = revisions.join(going, "local_update_id", "left_semi").select(F.col("revision_id").alias("child"), "local_update_id")
    needs = revision_edges(staying).join(children, "child").join(parents, "parent").select("local_update_id", "needing").distinct()
    needed = needs.groupBy("local_update_id").agg(F.count(F.lit(1)).alias("needed_by"))
    states = count_states(latest_states(update_messages(messages))).select(F.col("update_id").alias("key"), "missing", "installed")
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    joined = candidates.withColumn("key", F.lower("update_id")).join(states, "key", "left").join(needed, "local_update_id", "left")
    return joined.select("revision_id", "update_id", "title", *map(zero, ("missing", "installed", "needed_by"))).withColumn("safe", (F.col("missing") == 0) & (F.col("needed_by") == 0))


def update_install_delay(messages: DataFrame) -> DataFrame:
    """How long devices take to install each update after they first report it missing; times in hours."""
    told = messages.filter((F.col("topic_type") == UPDATE_TOPIC) & F.col("state_id").isin(2, 3)).select(F.lower("topic_id").alias("update_id"), "machine_id", "state_id", ts_micros("message_time").alias("at"))
    keys = ["update_id", "machine_id"]
    missing = F.min(F.when(F.col("state_id") == 2, F.col("at"))).over(Window.partitionBy(*keys))
    installed = F.min(F.when((F.col("state_id") == 3) & (F.col("at") > F.col("missing")), F.col("at")))
    waits = told.withColumn("missing", missing).filter("missing IS NOT NULL").groupBy(*keys, "missing").agg(installed.alias("installed"))
    hours = (F.col("installed") - F.col("missing")) / 3_600_000_000
    return waits.groupBy("update_id").agg(
        F.count(F.lit(1)).alias("devices"), F.count("installed").alias("installed"), F.median(hours).alias("median_hours"), F.max(hours).alias("longest_hours")
    )
