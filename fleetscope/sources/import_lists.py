"""Device import lists landed as text lines: ``ComputerName,MAC`` CSV, with or without header."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEADER = "computername,mac"


def read_import_lists(lines: DataFrame, prefix: str = "imports/") -> DataFrame:
    """Request rows (file_path, line_no, computer_name, mac) from landed import files.

    A file whose first line is the ``ComputerName,MAC`` header splits its
    other lines at the first comma; a file without it lists one name per line.
    The header test is a join on the file's first line, not a per-file window,
    so one very large file never lands in a single task.
    """
    rows = lines.filter(F.col("file_path").startswith(prefix)).select("file_path", "line_no", "line")
    headed = rows.filter((F.col("line_no") == 1) & (F.lower(F.trim("line")) == HEADER)).select(
        "file_path", F.lit(True).alias("_headed")
    )
    tagged = rows.join(headed, "file_path", "left").withColumn("_headed", F.coalesce("_headed", F.lit(False)))
    tagged = tagged.filter(~(F.col("_headed") & (F.col("line_no") == 1)))
    comma = F.instr("line", ",")
    name = F.when(F.col("_headed") & (comma > 0), F.substring_index("line", ",", 1)).otherwise(F.col("line"))
    mac = F.when(F.col("_headed") & (comma > 0), F.col("line").substr(comma + 1, F.length("line")))
    return tagged.select("file_path", "line_no", F.trim(name).alias("computer_name"), F.trim(mac).alias("mac"))
