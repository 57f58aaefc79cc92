"""W3C extended web server logs: ``#`` directives, a ``#Fields:`` header, space-separated records.

Each file's header is reduced to one row per file and joined back to the
file's lines, so values are taken by field name whatever the field order.
Files with two different headers are quarantined whole; lines whose token
count differs from their header are quarantined one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIELDS_PREFIX = "#Fields:"
REQUEST_COLUMNS = [
    "file_path", "line_no", "ts", "c_ip", "s_port", "cs_method", "cs_uri_stem", "cs_uri_query", "sc_status", "time_taken",
]


def _by_name(name: str) -> F.Column:
    pos = F.array_position("_fields", name)
    return F.when(pos > 0, F.try_element_at("_tokens", pos.cast("int")))


def flag_web_lines(lines: DataFrame, prefix: str = "iislogs/") -> DataFrame:
    """Every record line under ``prefix`` with its fields and ``outcome``.

    Outcomes: request, bad_file (the file has different headers) or bad_line (the line doesn't fit its header). The ``line`` itself
    is kept for bad lines only.
    """
    rows = lines.filter(F.col("file_path").startswith(prefix)).select("file_path", "line_no", "line")
    headers = rows.filter(F.col("line").startswith(FIELDS_PREFIX)).select(
        "file_path", F.trim(F.col("line").substr(F.lit(len(FIELDS_PREFIX) + 1), F.length("line"))).alias("_h")
    )
    per_file = headers.groupBy("file_path").agg((F.countDistinct("_h") > 1).alias("_mixed"), F.split(F.min("_h"), " ", -1).alias("_fields"))
    data = rows.filter(~F.col("line").startswith("#")).join(per_file, "file_path", "left").withColumn("_tokens", F.split("line", " ", -1))
    fits = F.coalesce(F.size("_tokens") == F.size("_fields"), F.lit(False))
    query = _by_name("cs-uri-query")
    return data.withColumn("outcome", F.when(F.col("_mixed"), "bad_file").when(fits, "request").otherwise("bad_line")).select(
        "file_path",
        "line_no",
        F.concat(_by_name("date"), F.lit(" "), _by_name("time")).try_cast("timestamp_ntz").alias("ts"),
        _by_name("c-ip").alias("c_ip"),
        _by_name("s-port").try_cast("int").alias("s_port"),
        _by_name("cs-method").alias("cs_method"),
        _by_name("cs-uri-stem").alias("cs_uri_stem"),
        F.when(query != "-", query).alias("cs_uri_query"),
        _by_name("sc-status").try_cast("int").alias("sc_status"),
        _by_name("time-taken").try_cast("int").alias("time_taken"),
        "outcome",
        F.when(F.col("outcome") != "request", F.col("line")).alias("line"),
    )


def parse_web_lines(lines: DataFrame, prefix: str = "iislogs/") -> tuple[DataFrame, DataFrame, DataFrame]:
    """(requests, quarantined files, quarantined lines) of ``flag_web_lines``."""
    flagged = flag_web_lines(lines, prefix)
    of = lambda outcome: flagged.filter(F.col("outcome") == outcome)
    return of("request").select(*REQUEST_COLUMNS), of("bad_file").select("file_path").distinct(), of("bad_line").select("file_path", "line_no", "line")
