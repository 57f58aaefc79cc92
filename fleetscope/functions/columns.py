"""Reusable column expressions: name folding, site rules, maker and OS normalisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered maker rules: the first substring found (case-insensitive) names the maker.
MAKER_RULES = [
    (("dell",), "Dell"),
    (("ibm",), "IBM"),
    (("compaq",), "Compaq"),
    (("lenovo",), "Lenovo"),
    (("fujitsu",), "Fujitsu Siemens"),
    (("hp", "hewlett"), "Hewlett-Packard"),
    (("vm",), "VMWare"),
]

# Words removed, in this order, from an OS caption to get its short name.
OS_NAME_REMOVALS = ["(?i)enterprise", "(?i)standard", "(?i)edition", "®", r"(?i)\(R\)", ",", "(?i)Microsoft"]

# Editions recognised in an OS caption, first match wins.
OS_EDITIONS = ["Standard", "Enterprise", "Datacenter"]


def folded(col: Column | str) -> Column:
    """Case-insensitive key ignoring trailing blanks."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def trimmed_folded(col: Column | str) -> Column:
    """Case-insensitive key ignoring outer blanks."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def contains_ci(col: Column, needle: str) -> Column:
    return F.instr(F.lower(col), needle.lower()) > 0


def site_of(name: Column, rules: Sequence[tuple[str, str]], default: str = "Global") -> Column:
    """Site of the first (pattern, site) rule whose pattern occurs anywhere in ``name``."""
    expr = None
    for pattern, site in rules:
        cond = F.coalesce(contains_ci(name, pattern), F.lit(False))
        expr = F.when(cond, F.lit(site)) if expr is None else expr.when(cond, F.lit(site))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def maker_of(manufacturer: Column) -> Column:
    expr = None
    for needles, label in MAKER_RULES:
        cond = None
        for n in needles:
            c = contains_ci(manufacturer, n)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(manufacturer)


def os_name_of(caption: Column) -> Column:
    out = caption
    for pattern in OS_NAME_REMOVALS:
        out = F.regexp_replace(out, pattern, "")
    return F.coalesce(F.trim(out), F.lit(""))


def os_edition_of(caption: Column) -> Column:
    expr = None
    for edition in OS_EDITIONS:
        cond = F.coalesce(contains_ci(caption, edition), F.lit(False))
        expr = F.when(cond, F.lit(edition)) if expr is None else expr.when(cond, F.lit(edition))
    return expr.otherwise(F.lit(""))


def ts_micros(col: Column | str) -> Column:
    """Microseconds since the epoch of a zone-less timestamp, independent of the session zone."""
    c = F.col(col) if isinstance(col, str) else col
    day_us = F.unix_date(F.to_date(c)).cast("bigint") * 86_400_000_000
    time_us = F.hour(c).cast("bigint") * 3_600_000_000 + F.minute(c).cast("bigint") * 60_000_000
    sec_us = (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("bigint")
    return day_us + time_us + sec_us


def hour_of(col: Column | str) -> Column:
    """Zone-less timestamp truncated to the hour."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def ts_text(col: Column | str, millis: bool = False) -> Column:
    """A zone-less timestamp as ``yyyy-MM-dd HH:mm:ss``, with ``millis`` also ``.SSS``; the rest of the fraction is cut off.

    The session's time zone plays no part, unlike in ``date_format``, which moves times that daylight saving skips there.
    """
    text = (F.col(col) if isinstance(col, str) else col).cast("timestamp_ntz").cast("string")
    seconds = F.substring(text, 1, 19)
    return F.concat(seconds, F.lit("."), F.rpad(F.substring(text, 21, 3), 3, "0")) if millis else seconds


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal that does not depend on the session or Python time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
