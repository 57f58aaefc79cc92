"""Default parameters of the ready-to-run jobs."""

from __future__ import annotations

import datetime as dt

# Ordered (name pattern, site) rules; the first pattern found anywhere in a device name wins.
SITE_RULES = [("NRT", "Narita"), ("OSL", "Oslo"), ("VIE", "Vienna"), ("PDX", "Portland"), ("AKL", "Auckland")]
DEFAULT_SITE = "Global"
DEFAULT_DOMAIN = "WORKGROUP"

# Reporting day: reports look back from here instead of the wall clock.
AS_OF = dt.datetime(2026, 9, 1, 0, 0, 0)
AS_OF_DATE = AS_OF.date()


def sql_site_case(column: str) -> str:
    """The site rules as a SQL CASE over ``column``."""
    whens = " ".join(f"WHEN contains(lower({column}), '{p.lower()}') THEN '{s}'" for p, s in SITE_RULES)
    return f"CASE {whens} ELSE '{DEFAULT_SITE}' END"


def sql_str(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"
