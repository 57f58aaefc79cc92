"""Device import: validate requests, plan actions against existing records, apply them.

Every lookup is an equi-join against one-row-per-key aggregates of the
device table (names, MAC owners), never a per-request scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.columns import trimmed_folded

MAC_LENGTH = 17


def _known_names(devices: DataFrame) -> DataFrame:
    return devices.select(trimmed_folded("name").alias("_name")).filter(F.col("_name").isNotNull()).distinct()


def mac_owners(devices: DataFrame) -> DataFrame:
    """One row per upper-cased MAC: owner count and smallest and largest owner id."""
    return (
        devices.select("machine_id", F.explode("mac_addresses").alias("mac"))
        .filter(F.col("mac").isNotNull())
        .select(F.upper("mac").alias("_mac"), "machine_id")
        .distinct()
        .groupBy("_mac")
        .agg(
            F.count(F.lit(1)).alias("_owners"),
            F.min("machine_id").alias("_min_owner"),
            F.max("machine_id").alias("_max_owner"),
        )
    )


def validate_imports(requests: DataFrame, devices: DataFrame) -> DataFrame:
    """Verdict per request, first rule wins; valid and known names are staged upper-cased."""
    r = (
        requests.withColumn("_name", trimmed_folded("computer_name"))
        .withColumn("_mac", F.upper("mac"))
        .join(_known_names(devices).withColumn("_known", F.lit(True)), "_name", "left")
        .join(mac_owners(devices).select("_mac", F.lit(True).alias("_owned")), "_mac", "left")
    )
    known = F.coalesce("_known", F.lit(False))
    owned = F.coalesce("_owned", F.lit(False))
    mac_len = F.length("mac")
    full_mac = F.coalesce(mac_len == MAC_LENGTH, F.lit(False))
    short_mac = F.col("mac").isNull() | (mac_len < MAC_LENGTH)
    verdict = (
        F.when(F.col("computer_name").isNull() | (F.col("computer_name") == ""), F.lit("empty_name"))
        .when(known & full_mac, F.lit("known"))
        .when(known & short_mac, F.lit("known_short_mac"))
        .when(~known & short_mac, F.lit("short_mac"))
        .when(~known & owned, F.lit("mac_taken"))
        .when(F.length("computer_name") >= 2, F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )
    out = r.withColumn("verdict", verdict)
    return out.select(
        "file_path", "line_no", "computer_name", "mac", "verdict",
        F.when(F.col("verdict").isin("valid", "known"), F.upper("computer_name")).alias("staged_name"),
    )


def directory_prefix_check(requests: DataFrame, devices: DataFrame) -> DataFrame:
    """Whether some device name (outer blanks trimmed) starts with each requested name, case-insensitively.

    Instead of comparing every request with every device, each device name
    is cut to the distinct request lengths only (a short list, at most the
    longest requested name) and the cuts are equi-joined with the requests.
    """
    reqs = requests.filter(F.col("computer_name").isNotNull() & (F.col("computer_name") != "")).withColumn(
        "_k", F.lower("computer_name")
    )
    lengths = reqs.agg(F.collect_set(F.length("_k"))).scalar()
    names = devices.select(F.lower(F.trim("name")).alias("_n"), lengths.alias("_lengths")).filter(F.col("_n").isNotNull())
    cuts = F.filter(
        F.transform("_lengths", lambda n: F.when(F.length("_n") >= n, F.col("_n").substr(F.lit(1), n))),
        lambda x: x.isNotNull(),
    )
    prefixes = names.select(F.explode(cuts).alias("_k")).distinct().withColumn("has_prefix_match", F.lit(True))
    return reqs.join(prefixes, "_k", "left").select(
        "file_path", "line_no", "computer_name", F.coalesce("has_prefix_match", F.lit(False)).alias("has_prefix_match")
    )


def plan_imports(requests: DataFrame, devices: DataFrame) -> DataFrame:
    """Action per usable request and matching device: new, replace_discovered, mac_conflict, change_mac, reinstall."""
    usable = requests.filter(
        F.col("computer_name").isNotNull() & (F.col("computer_name") != "") & (F.length("mac") == MAC_LENGTH)
    ).withColumn("_name", trimmed_folded("computer_name")).withColumn("_mac", F.upper("mac"))
    dev = devices.select(
        "machine_id",
        trimmed_folded("name").alias("_name"),
        F.transform("mac_addresses", lambda m: F.upper(m)).alias("_macs"),
    ).filter(F.col("_name").isNotNull())
    matched = usable.join(dev, "_name", "left").join(mac_owners(devices), "_mac", "left")
    other_owner = F.coalesce(
        (F.col("_min_owner") != F.col("machine_id")) | (F.col("_max_owner") != F.col("machine_id")), F.lit(False)
    )
    has_mac = F.coalesce(F.array_contains("_macs", F.col("_mac")), F.lit(False))
    action = (
        F.when(F.col("machine_id").isNull(), F.lit("new"))
        .when(F.col("machine_id").cast("string").startswith("20"), F.lit("replace_discovered"))
        .when(other_owner, F.lit("mac_conflict"))
        .when(~has_mac, F.lit("change_mac"))
        .otherwise(F.lit("reinstall"))
    )
    return matched.select("file_path", "line_no", "computer_name", "mac", "machine_id", action.alias("action"))


#: New devices are numbered in so many groups by the hash of their name.
ID_GROUPS = 4096


def number_devices(names: DataFrame, first_id: int) -> DataFrame:
    """Add ``machine_id`` to distinct names (``name_u``): consecutive numbers from ``first_id`` on, without bringing all names into one task."""
    grouped = names.withColumn("_g", F.pmod(F.xxhash64("name_u"), F.lit(ID_GROUPS)))
    sizes = grouped.groupBy("_g").agg(F.count("*").alias("_n"))
    earlier = Window.orderBy("_g").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_g", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_g").orderBy("name_u")) - 1
    return grouped.withColumn("_i", place).join(offsets, "_g").withColumn("machine_id", F.lit(first_id) + F.col("_before") + F.col("_i")).drop("_g", "_i", "_before")


def apply_imports(devices: DataFrame, plan: DataFrame, id_base: int) -> tuple[DataFrame, DataFrame]:
    """(new device table, imported devices as machine_id and name) after applying a plan; conflicts change nothing.

    ``replace_discovered`` deletes the discovered record and adds a client
    record; ``new`` adds one; ``change_mac`` and ``reinstall`` set the upper-cased
    name on the existing record, and ``change_mac`` its MAC. New ids follow the
    greatest one in use, from ``id_base`` on, so equal inputs give equal ids.
    """
    acts = plan.filter(F.col("action") != "mac_conflict")
    name_u = F.upper(F.trim("computer_name"))
    first_id = max(id_base, (devices.agg(F.max("machine_id")).first()[0] or 0) + 1)
    deleted = acts.filter(F.col("action") == "replace_discovered").select("machine_id")
    updates = (
        acts.filter(F.col("action").isin("change_mac", "reinstall"))
        .groupBy("machine_id")
        .agg(
            F.max(F.struct("file_path", "line_no", name_u.alias("name_u"))).alias("u"),
            F.max(F.when(F.col("action") == "change_mac", F.struct("file_path", "line_no", F.upper("mac").alias("mac_u")))).alias("m"),
        )
        .select("machine_id", "u.name_u", "m.mac_u")
    )
    inserts = (
        acts.filter(F.col("action").isin("new", "replace_discovered"))
        .groupBy(name_u.alias("name_u"))
        .agg(F.max(F.struct("file_path", "line_no", F.upper("mac").alias("mac_u"))).alias("u"))
        .select("name_u", "u.mac_u")
    )
    inserts = number_devices(inserts, first_id)
    imported = updates.select("machine_id", F.col("name_u").alias("name")).union(inserts.select("machine_id", "name_u"))
    kept = devices.join(deleted, "machine_id", "left_anti").join(updates, "machine_id", "left")
    kept = kept.withColumn("name", F.coalesce("name_u", "name")).withColumn(
        "mac_addresses", F.when(F.col("mac_u").isNotNull(), F.array("mac_u")).otherwise(F.col("mac_addresses"))
    ).drop("name_u", "mac_u")
    fresh = inserts.select(
        "machine_id",
        F.col("name_u").alias("name"),
        F.lit("Workstation").alias("system_role"),
        F.lit(1).alias("active"),
        F.lit(0).alias("obsolete"),
        F.lit(0).alias("client"),
        F.array("mac_u").alias("mac_addresses"),
        F.array().cast("array<string>").alias("ip_addresses"),
        F.array().cast("array<string>").alias("ip_subnets"),
    )
    return kept.unionByName(fresh, allowMissingColumns=True), imported
