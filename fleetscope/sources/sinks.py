"""Report writers: dated CSV reports, JSON verdict lines, trace-format audit logs, tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dated_name(prefix: str, as_of: dt.date) -> str:
    """``<prefix>_M-d-yyyy`` without zero padding."""
    return f"{prefix}_{as_of.month}-{as_of.day}-{as_of.year}"


def write_csv_report(df: DataFrame, folder: str, prefix: str, as_of: dt.date) -> str:
    """Write a headed CSV report named after the day, replacing an earlier one of that name."""
    path = f"{folder.rstrip('/')}/{dated_name(prefix, as_of)}"
    df.write.mode("overwrite").option("header", True).csv(path)
    return path


def write_json_verdicts(df: DataFrame, path: str) -> str:
    """One compact JSON object per row, NULL fields written out."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return path


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a Parquet table and return it read back (lineage ends at the files).

    A partitioned write is rebalanced on the partition columns first: AQE
    splits a hot partition value over several tasks and merges small ones, so
    neither one task nor thousands of tiny files carry the table.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def trace_records(df: DataFrame, message: str, component: str, severity: str, ts: str | None = None) -> DataFrame:
    """Format rows as trace-log records ``<![LOG[...]LOG]!><time=... date=... ...>``.

    ``severity`` names a column holding 1 (info), 2 (warning) or 3 (error).
    """
    when = F.col(ts) if ts else F.current_timestamp()
    return df.select(
        F.format_string(
            '<![LOG[%s]LOG]!><time="%s+000" date="%s" component="%s" context="" type="%s" thread="0" file="fleetscope">',
            F.col(message),
            F.date_format(when, "HH:mm:ss.SSS"),
            F.date_format(when, "MM-dd-yyyy"),
            F.lit(component) if component else F.lit(""),
            F.col(severity).cast("string"),
        ).alias("value")
    )


def write_trace_log(records: DataFrame, path: str) -> str:
    """Append trace records (a ``value`` text column) to a log folder."""
    records.write.mode("append").text(path)
    return path
