"""One timeline per host from everything that is known of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def host_event_timeline(records: DataFrame, statuses: DataFrame, states: DataFrame, results: DataFrame, devices: DataFrame) -> DataFrame:
    """Events of log records, status messages, state messages and deployment results: host, event_time, source, code and detail.

    Repeated deliveries count once; a log record is an event of its own wherever it stands. Hosts are upper-cased and trimmed, and
    events without host or time are left out. Rows are sorted by host and time. The sort deals them out by ranges of both, so a host with very
    many events is spread over several tasks, and each output file holds a short stretch of the fleet's hosts.
    """
    names = devices.select("machine_id", F.col("name").alias("host"))

    def events(rows: DataFrame, source: str, host: str, time: str, code: str, detail: str) -> DataFrame:
        return rows.select(
            F.upper(F.trim(host)).alias("host"), F.col(time).alias("event_time"), F.lit(source).alias("source"),
            F.col(code).cast("int").alias("code"), F.col(detail).alias("detail"),
        )

    merged = (
        events(records, "log", "host", "ts", "severity", "message")
        .unionByName(events(statuses.dropDuplicates(["record_id"]), "status", "machine_name", "msg_time", "message_id", "component"))
        .unionByName(events(states.distinct().join(names, "machine_id"), "state", "host", "message_time", "state_id", "topic_id"))
        .unionByName(events(results.distinct().join(names, "machine_id"), "deployment", "host", "last_compliance_time", "enforcement_state", "application_name"))
    )
    return merged.filter((F.col("host") != "") & F.col("event_time").isNotNull()).orderBy("host", "event_time")
