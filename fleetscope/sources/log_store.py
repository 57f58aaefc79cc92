"""Landed log lines stored by kind and day, so that a report on one day reads only that day's files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.sources.sinks import write_table

#: Web logs carry their day in the file name, as in u_ex260501.log for 2026-05-01.
WEB_LOG_DAY = r"(?:^|/)u_ex(\d\d)(\d\d)(\d\d)[^/]*$"


def store_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write landed lines partitioned by ``kind`` (first folder of the file's path) and ``day`` (NULL if its name has none)."""
    part = lambda i: F.regexp_extract("file_path", WEB_LOG_DAY, i)
    day = F.concat(F.lit("20"), part(1), F.lit("-"), part(2), F.lit("-"), part(3)).try_cast("date")
    stored = lines.select("file_path", "line_no", "line", F.substring_index("file_path", "/", 1).alias("kind"), day.alias("day"))
    return write_table(stored, path, ["kind", "day"])


def lines_of_day(stored: DataFrame, kind: str, day: dt.date) -> DataFrame:
    """Lines of one kind from the files of one day; other partitions aren't read."""
    return stored.filter((F.col("kind") == kind) & (F.col("day") == F.lit(day))).select("file_path", "line_no", "line")
