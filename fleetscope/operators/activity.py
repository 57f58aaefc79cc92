"""When each device was last heard of."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def client_activity(devices: DataFrame, snapshots: DataFrame, states: DataFrame, results: DataFrame, as_of: dt.datetime, days: int) -> DataFrame:
    """Latest sign of life of every device record up to ``as_of``, its source, and whether it is over ``days`` old or missing.

    Signs are logons, snapshots, state messages and deployment results; of equally late ones the first of these counts. All sources
    are combined by device in one aggregation, so a device with very many messages is reduced before the shuffle.
    """
    known = F.struct("name", "active")
    sources = [(devices, "ad_last_logon", "logon"), (snapshots, "collected_at", "snapshot"), (states, "message_time", "state"), (results, "last_compliance_time", "deployment")]
    as_of_time = F.lit(as_of).cast("timestamp_ntz")
    signs = None
    for rank, (rows, time, source) in enumerate(sources):
        seen = F.when(F.col(time) <= as_of_time, F.struct(F.col(time).alias("time"), F.lit(-rank).alias("rank"), F.lit(source).alias("source")))
        device = known if rows is devices else F.lit(None).cast("struct<name: string, active: int>")
        part = rows.select("machine_id", seen.alias("seen"), device.alias("device"))
        signs = part if signs is None else signs.unionByName(part)
    latest = signs.groupBy("machine_id").agg(F.max("seen").alias("seen"), F.max("device").alias("device")).filter(F.col("device").isNotNull())
    silent = F.coalesce(F.col("seen.time") < F.lit(as_of - dt.timedelta(days=days)).cast("timestamp_ntz"), F.lit(True))
    return latest.select("machine_id", "device.*", F.col("seen.time").alias("last_seen"), F.col("seen.source").alias("last_source"), silent.alias("silent"))
