"""Host snapshots: instance dumps landed from clients as one JSON object per row.

Properties are parsed once into ``map<string,string>``; a text that is not a
JSON object parses to NULL, which is how malformed deliveries are recognised.
Typed values are read from the map with ``try_cast`` so one bad value never
fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SNAPSHOT_COLUMNS = ["machine_id", "namespace", "class_name", "collected_at", "properties"]


def parsed_properties(col: str = "properties") -> Column:
    """The properties of a text that is exactly one JSON object; NULL for any other text."""
    # Inside an array, text after the object is an error instead of being ignored.
    objects = F.from_json(F.concat(F.lit("["), F.col(col), F.lit("]")), "array<map<string,string>>", {"allowSingleQuotes": "false"})
    return F.when(F.size(objects) == 1, F.get(objects, F.lit(0)))


def flag_snapshots(snapshots: DataFrame) -> DataFrame:
    """Distinct rows without system classes (``__*``), with ``parsed``: whether the properties are one JSON object."""
    rows = snapshots.select(*SNAPSHOT_COLUMNS).filter(~F.col("class_name").startswith("__")).distinct()
    return rows.withColumn("parsed", parsed_properties().isNotNull())


def split_snapshots(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, quarantine) of ``flag_snapshots``."""
    flagged = flag_snapshots(snapshots)
    return flagged.filter("parsed").drop("parsed"), flagged.filter("NOT parsed").drop("parsed")


def snapshot_class(snapshots: DataFrame, class_name: str, distinct: bool = False) -> DataFrame:
    """Parsable snapshots of one class with a ``props`` map column.

    Repeated deliveries are kept unless ``distinct`` is set.
    """
    rows = snapshots.filter(F.col("class_name") == class_name).select(*SNAPSHOT_COLUMNS)
    if distinct:
        rows = rows.distinct()
    return rows.withColumn("props", parsed_properties()).filter(F.col("props").isNotNull())


def prop(name: str, dtype: str | None = None) -> Column:
    value = F.col("props").getItem(name)
    return F.expr(f"try_cast(props['{name}'] as {dtype})") if dtype else value


def prop_array(name: str, element: str = "string") -> Column:
    return F.from_json(F.col("props").getItem(name), f"array<{element}>")


def prop_bool(name: str) -> Column:
    return F.expr(f"try_cast(props['{name}'] as boolean)")


def latest_by(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    A hash aggregate of ``max(struct(order..., rest...))`` keeps partial
    aggregation on the map side, so a host with many snapshots costs no sort.
    Map-typed columns must be dropped first (maps are not orderable).
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    return df.groupBy(*keys).agg(F.max(packed).alias("_latest")).select(*keys, "_latest.*")
