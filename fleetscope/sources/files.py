"""Readers for raw landed files: text lines, JSON-lines snapshots, device CSV lists, file listings.

They produce the same shapes as the landed tables (``file_lines``,
``host_snapshots``), so every parser and job works on either source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SNAPSHOT_SCHEMA = "machine_id bigint, namespace string, class_name string, collected_at timestamp_ntz, properties string"


def relative_path(full: Column, base: str) -> Column:
    """A file's path below the folder ``base``, from its full path or URL."""
    base = base.rstrip("/")
    local = base.split("://", 1)[-1] if "://" in base else base
    full = F.url_decode(full)
    at = F.instr(full, local + "/")
    return F.when(at > 0, full.substr(at + F.lit(len(local) + 1), F.length(full))).otherwise(full)


def split_file_texts(files: DataFrame, base: str) -> DataFrame:
    """(file_path, line_no, line) from whole-file rows (``_full`` path, ``value`` text).

    ``file_path`` is made relative to ``base``; line numbers start at 1 and a
    final line break does not add an empty last line.
    """
    text = F.regexp_replace("value", r"\r?\n$", "")
    return files.select(relative_path(F.col("_full"), base).alias("file_path"), F.posexplode(F.split(text, r"\r?\n", -1)).alias("_i", "line")).select(
        "file_path", (F.col("_i") + 1).cast("bigint").alias("line_no"), "line"
    )


def read_landed_lines(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """(file_path, line_no, line) for every line of the text files under ``path`` (recursively).

    Large files are read by many tasks, each a stretch of the file. The lines of every stretch are counted first, and
    the lines before a stretch give its first line's number. ``file_path`` is relative to ``path``; a line
    may end in LF or CR LF, and an empty file has no lines.
    """
    raw = spark.read.text(path.rstrip("/"), lineSep="\n", recursiveFileLookup=True, pathGlobFilter=pattern)
    # Within a task the ids rise by one from line to line. Both uses below read the same list of files, so they see the same ids.
    lines = raw.select(F.col("_metadata.file_path").alias("_full"), F.col("_metadata.file_block_start").alias("_from"), F.monotonically_increasing_id().alias("_id"), "value")
    stretches = lines.groupBy("_full", "_from").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_full").orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select("_full", "_from", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return lines.join(stretches, ["_full", "_from"]).select(
        relative_path(F.col("_full"), path).alias("file_path"), (F.col("_id") + F.col("_shift")).alias("line_no"), F.regexp_replace("value", r"\r$", "").alias("line")
    )


def read_snapshot_files(spark: SparkSession, path: str) -> DataFrame:
    """Host snapshots landed as JSON lines; ``properties`` keeps each instance object as JSON text."""
    return spark.read.schema(SNAPSHOT_SCHEMA).option("recursiveFileLookup", True).json(path)


def read_device_list(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """A ``ComputerName,MAC`` CSV (``header``) or a headerless list of host names, values trimmed."""
    if header:
        df = spark.read.option("header", True).schema("ComputerName string, MAC string").csv(path)
        return df.select(F.trim("ComputerName").alias("computer_name"), F.trim("MAC").alias("mac"))
    df = spark.read.schema("ComputerName string").csv(path)
    return df.select(F.trim("ComputerName").alias("computer_name"), F.lit(None).cast("string").alias("mac"))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_path`` and size of every file under ``path``, without reading file contents."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select(F.col("path").alias("file_path"), F.col("length").alias("bytes"))
    )


def read_jdbc_table(
    spark: SparkSession, url: str, table: str, partition_column: str, lower: int, upper: int, partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """A database table read in ``partitions`` parallel ranges of a numeric key."""
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower, upperBound=upper, numPartitions=partitions,
        properties=properties or {},
    )
