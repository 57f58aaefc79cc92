"""Client trace logs: ``<![LOG[message]LOG]!><time=".." date=".." component=".." ...>`` records.

Lines arrive one row each (file_path, line_no, line) and are cut before every
``<![LOG[``, where a record starts. It runs until its attribute list
closes, so multi-line messages stay whole and a line may hold several records.
Each part finds its record with running aggregates over the file's parts in
order; parts outside any well-formed record are returned separately for quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.session import cut_lineage

START = "<![LOG["
BEFORE_START = r"(?=<!\[LOG\[)"
END_PATTERN = (
    r'\]LOG\]!><time="([^"]*)" date="([^"]*)" component="([^"]*)" '
    r'context="([^"]*)" type="([^"]*)" thread="([^"]*)" file="([^"]*)">'
)
RECORD_PATTERN = r"(?s)<!\[LOG\[(.*?)" + END_PATTERN
RECORD_COLUMNS = [
    "host", "file_path", "line_no", "message", "ts", "bias", "component", "context", "severity", "thread", "source_file",
]


DATE_PATTERN = r"^(\d{2})-(\d{2})-(\d{4})$"
TIME_PATTERN = r"^(\d{2}):(\d{2}):(\d{2}\.\d{3})$"


def _field(i: int) -> F.Column:
    return F.regexp_extract("text", RECORD_PATTERN, i)


def _parse_ts(date: F.Column, time12: F.Column) -> F.Column:
    """``MM-dd-yyyy`` plus ``HH:mm:ss.fff`` as a zone-less timestamp; NULL when either does not parse."""
    return F.try_make_timestamp_ntz(
        F.regexp_extract(date, DATE_PATTERN, 3).try_cast("int"),
        F.regexp_extract(date, DATE_PATTERN, 1).try_cast("int"),
        F.regexp_extract(date, DATE_PATTERN, 2).try_cast("int"),
        F.regexp_extract(time12, TIME_PATTERN, 1).try_cast("int"),
        F.regexp_extract(time12, TIME_PATTERN, 2).try_cast("int"),
        F.regexp_extract(time12, TIME_PATTERN, 3).try_cast("decimal(5,3)"),
    )


BLOCK_LINES = 1 << 16
#: While records are assembled, ``line_no`` holds the line number and, in so many low bits, the part of the line.
PART_BITS = 20


def _last_marks(rows: DataFrame) -> DataFrame:
    """Add ``_rec`` (last start line at or before each line) and ``_end`` (last closing line before it).

    Lines are cut into blocks of ``BLOCK_LINES`` consecutive line numbers;
    running maxima are taken within each block, and the value carried in from
    earlier blocks comes from a per-block summary (one row per block). A huge
    file is therefore spread over many tasks instead of one.
    """
    rows = rows.withColumn("_blk", F.floor(F.shiftright("line_no", PART_BITS) / BLOCK_LINES))
    in_block = Window.partitionBy("file_path", "_blk").orderBy("line_no")
    starts = F.when(F.col("_start"), F.col("line_no"))
    ends = F.when(F.col("_close"), F.col("line_no"))
    local = rows.withColumn(
        "_rec_local", F.max(starts).over(in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn("_end_local", F.max(ends).over(in_block.rowsBetween(Window.unboundedPreceding, -1)))
    blocks = rows.groupBy("file_path", "_blk").agg(F.max(starts).alias("_s"), F.max(ends).alias("_e"))
    earlier = Window.partitionBy("file_path").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select(
        "file_path", "_blk", F.max("_s").over(earlier).alias("_rec_carry"), F.max("_e").over(earlier).alias("_end_carry")
    )
    return local.join(carry, ["file_path", "_blk"], "left").select(
        "file_path", "line_no", "line", "_start", "_close",
        F.coalesce("_rec_local", "_rec_carry").alias("_rec"),
        F.coalesce("_end_local", "_end_carry").alias("_end"),
    )


def parse_trace_lines(lines: DataFrame, prefix: str = "clientlogs/", materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """(records, quarantined lines) from landed trace-log lines under ``prefix``.

    A line belongs to the record of the last start line at or before it,
    unless a closing line came between them. Lines before the first start,
    after a record closed, or in a record that never closes are quarantined;
    only complete records are assembled into text. With ``materialize`` the
    marked lines are checkpointed once, so writing both outputs does not
    repeat the marking.
    """
    parts = lines.filter(F.col("file_path").startswith(prefix)).select(
        "file_path", "line_no", F.posexplode_outer(F.split("line", BEFORE_START)).alias("part", "line")
    )
    place = F.shiftleft(F.col("line_no").cast("long"), PART_BITS) + F.coalesce("part", F.lit(0))
    rows = parts.select("file_path", place.alias("line_no"), "line")
    marked = _last_marks(
        rows.withColumn("_start", F.instr("line", START) > 0).withColumn("_close", F.col("line").rlike(END_PATTERN))
    )
    if materialize:
        marked = cut_lineage(marked)
    inside = F.col("_rec").isNotNull() & (F.col("_end").isNull() | (F.col("_end") < F.col("_rec")))
    member = marked.filter(inside)
    stray = marked.filter(~inside).select("file_path", "line_no", "line")
    closed = member.groupBy("file_path", "_rec").agg(F.max(F.col("_close").cast("int")).alias("_closed"))
    member = member.join(closed, ["file_path", "_rec"])
    unclosed = member.filter(F.col("_closed") == 0).select("file_path", "line_no", "line")
    grouped = member.filter(F.col("_closed") == 1).groupBy("file_path", F.col("_rec").alias("line_no")).agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_lines")
    )
    texts = grouped.select(
        "file_path",
        "line_no",
        F.array_join(F.transform("_lines", lambda x: x["line"]), "\n").alias("_all"),
        F.transform("_lines", lambda x: x["line_no"]).alias("_nos"),
    ).withColumn("text", F.col("_all").substr(F.instr("_all", START), F.length("_all")))
    ok = F.col("text").rlike(RECORD_PATTERN)
    good = texts.filter(ok)
    bad = texts.filter(~ok).select("file_path", F.explode("_nos").alias("line_no")).join(rows, ["file_path", "line_no"])
    time = _field(2)
    records = good.select(
        F.try_element_at(F.split("file_path", "/"), F.lit(2)).alias("host"),
        "file_path",
        F.shiftright("line_no", PART_BITS).alias("line_no"),
        _field(1).alias("message"),
        _parse_ts(_field(3), time.substr(F.lit(1), F.lit(12))).alias("ts"),
        time.substr(F.lit(13), F.length(time)).try_cast("int").alias("bias"),
        _field(4).alias("component"),
        _field(5).alias("context"),
        _field(6).try_cast("int").alias("severity"),
        _field(7).try_cast("int").alias("thread"),
        _field(8).alias("source_file"),
    )
    quarantine = stray.unionByName(unclosed).unionByName(bad.select("file_path", "line_no", "line"))
    return records, quarantine.withColumn("line_no", F.shiftright("line_no", PART_BITS))
