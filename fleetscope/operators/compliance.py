"""Fleet compliance from host snapshots: reboots, CPU support, certificates, TLS, schedules, drift.

Each check that the original tooling ran on one machine is a job over the
snapshot table of the whole fleet. Snapshot properties are read from the
parsed ``props`` map; the latest snapshot per key is a hash aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.lookups import (
    SERVICE_WINDOW_TYPES,
    TLS12_CIPHER_SUITES,
    TLS12_LEGACY_HOTFIX,
    WEEKDAY_BITS,
    map_lookup,
)
from fleetscope.session import cut_lineage
from fleetscope.sources.snapshots import (
    SNAPSHOT_COLUMNS,
    latest_by,
    parsed_properties,
    prop,
    prop_array,
    prop_bool,
    snapshot_class,
)

SNAP = ["machine_id", "collected_at", "properties"]


def latest_snapshot(snaps: DataFrame, keys: list[str]) -> DataFrame:
    """Latest snapshot per ``keys`` (ties: greatest properties text), with ``props`` re-attached.

    ``snaps`` should already be parsable rows of one class (see ``snapshot_class``).
    """
    cols = list(dict.fromkeys(keys + ["collected_at", "properties"]))
    latest = latest_by(snaps.select(*cols), keys, ["collected_at", "properties"])
    return latest.withColumn("props", parsed_properties())


REBOOT_FLAGS = ["servicing", "windows_update", "sdk", "rename_or_join", "file_rename"]


def reboot_flags() -> list[Column]:
    """Why a host needs a reboot, from the ``props`` of its reboot signals; NULL where a signal doesn't exist on it."""
    none = F.array().cast("array<string>")
    has = lambda keys, key: F.array_contains(F.coalesce(prop_array(keys), none), key)
    hard, soft = prop_bool("SdkHard"), prop_bool("SdkSoft")
    renamed = F.coalesce(prop("ActiveComputerName") != prop("PendingComputerName"), F.lit(False))
    flags = [
        F.when(~F.coalesce(prop("Build", "int") < 6001, F.lit(False)), has("ServicingKeys", "RebootPending")),
        has("UpdateKeys", "RebootRequired"),
        F.when(hard.isNotNull() | soft.isNotNull(), F.coalesce(hard, F.lit(False)) | F.coalesce(soft, F.lit(False))),
        renamed | has("NetlogonKeys", "JoinDomain") | has("NetlogonKeys", "AvoidSpnSet"),
        F.size(F.coalesce(prop_array("FileRenames"), none)) > 0,
    ]
    return [flag.alias(name) for flag, name in zip(flags, REBOOT_FLAGS, strict=True)]


def reboot_pending() -> Column:
    """Whether any of the reboot flags is set."""
    return F.greatest(*(F.coalesce(F.col(name), F.lit(False)) for name in REBOOT_FLAGS))


def pending_reboot(snapshots: DataFrame, devices: DataFrame, materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """(report, errors): reboot signals from each host's latest parsable reboot-signal snapshot.

    With ``materialize`` the latest snapshots are checkpointed once for both outputs.
    """
    latest = latest_snapshot(snapshot_class(snapshots, "RebootSignals"), ["machine_id"])
    if materialize:
        latest = cut_lineage(latest.drop("props")).withColumn("props", parsed_properties())
    errors = latest.filter(prop("Error").isNotNull()).select("machine_id", prop("Error").alias("error"))
    ok = latest.filter(prop("Error").isNull())
    report = ok.select("machine_id", *reboot_flags()).withColumn("reboot_pending", reboot_pending())
    report = report.join(devices.select("machine_id", "name"), "machine_id", "left")
    return (
        report.select("machine_id", "name", *REBOOT_FLAGS, "reboot_pending"),
        errors,
    )


def cpu_supported(maker: Column, arch: Column, family: Column, revision: Column, platform: Column,
                  atomics: Column, register: Column) -> Column:
    """Whether a processor is on the upgrade's supported list; NULL inputs a rule needs give False."""
    mk = F.lower(maker)
    model = F.shiftright(revision, 8).bitwiseAND(255)
    stepping = revision.bitwiseAND(255)
    x86 = arch.isin(0, 9)
    intel = (
        F.when(family.isNull() | model.isNull(), F.lit(False))
        .when((family >= 6) & (model <= 95) & ~((family == 6) & (model == 85)), F.lit(False))
        .when((family == 6) & (stepping == 9) & (model == 142), platform == 16)
        .when((family == 6) & (stepping == 9) & (model == 158), platform == 8)
        .otherwise(F.lit(True))
    )
    amd = (
        F.when(family.isNull() | model.isNull(), F.lit(False))
        .when(family < 23, F.lit(False))
        .when((family == 23) & model.isin(1, 17), F.lit(False))
        .otherwise(F.lit(True))
    )
    arm = F.coalesce(F.instr(mk, "qualcomm") > 0, F.lit(False)) & (
        F.coalesce(atomics, F.lit(False)) | F.coalesce(F.shiftright(register, 20).bitwiseAND(15) >= 2, F.lit(False))
    )
    verdict = (
        F.when((mk == "genuineintel") & x86, intel)
        .when((mk == "authenticamd") & x86, amd)
        .when(arch == 12, arm)
        .otherwise(F.lit(False))
    )
    return F.coalesce(verdict, F.lit(False))


def first_cpu(cpus: DataFrame) -> DataFrame:
    """Each device's processor row with the lowest ordinal."""
    rest = [c for c in cpus.columns if c not in ("machine_id", "ordinal")]
    return cpus.groupBy("machine_id").agg(F.min(F.struct("ordinal", *rest)).alias("c")).select("machine_id", "c.*")


def cpu_support(cpus: DataFrame) -> DataFrame:
    c = first_cpu(cpus)
    return c.select(
        "machine_id",
        cpu_supported(F.col("manufacturer"), F.col("architecture"), F.col("family"), F.col("revision"),
                      F.col("platform_id"), F.col("arm_atomics"), F.col("arm_register")).alias("supported"),
    )


def _certs(snapshots: DataFrame, distinct: bool = False) -> DataFrame:
    return snapshot_class(snapshots, "Certificate", distinct=distinct)


def certificate_compliance(snapshots: DataFrame, devices: DataFrame, serial: str) -> DataFrame:
    """Counts of a root certificate in the machine and user root stores; compliant if not in the
    machine store or also in the user store."""
    # Filter to the one serial first, then drop repeated deliveries: the dedupe shuffle only
    # carries the matching certificates, not every certificate snapshot of the fleet.
    certs = _certs(snapshots).filter(
        (F.lower(prop("Store")) == "root") & (F.lower(prop("SerialNumber")) == serial.lower())
    ).dropDuplicates(SNAPSHOT_COLUMNS)
    loc = F.lower(prop("Location"))
    counts = certs.groupBy("machine_id").agg(
        F.count_if(loc == "localmachine").alias("machine_count"), F.count_if(loc == "currentuser").alias("user_count")
    )
    rows = devices.filter(F.col("client") == 1).select("machine_id").join(counts, "machine_id", "left").select(
        "machine_id",
        F.coalesce("machine_count", F.lit(0)).cast("bigint").alias("machine_count"),
        F.coalesce("user_count", F.lit(0)).cast("bigint").alias("user_count"),
    )
    compliant = (F.col("machine_count") < 1) | (F.col("user_count") >= 1)
    return rows.withColumn("compliant", compliant).withColumn(
        "status", F.when(compliant, F.lit("Compliant")).otherwise(F.lit("Non-Compliant"))
    )


def misplaced_root_certs(snapshots: DataFrame) -> DataFrame:
    """Machine root-store certificates that are not self-signed (issuer differs from subject)."""
    certs = _certs(snapshots).filter((F.lower(prop("Location")) == "localmachine") & (F.lower(prop("Store")) == "root"))
    certs = certs.filter(~F.lower(prop("Issuer")).eqNullSafe(F.lower(prop("Subject")))).withColumn("thumbprint", prop("Thumbprint"))
    latest = latest_snapshot(certs, ["machine_id", "thumbprint"])
    return latest.select(
        "machine_id", "thumbprint", prop("Subject").alias("subject"), prop("Issuer").alias("issuer"), prop("SerialNumber").alias("serial")
    )


CERT_STORES = ["my", "sms", "root", "ca"]


def certificate_inventory(snapshots: DataFrame, thumbprint: str | None = None) -> DataFrame:
    certs = _certs(snapshots).filter(F.lower(prop("Store")).isin(CERT_STORES))
    if thumbprint is not None:
        certs = certs.filter(F.lower(prop("Thumbprint")) == thumbprint.lower())
    keyed = certs.select(
        "machine_id", "collected_at", "properties",
        prop("Location").alias("location"), prop("Store").alias("store"), prop("Thumbprint").alias("thumbprint"),
    )
    latest = latest_snapshot(keyed, ["machine_id", "location", "store", "thumbprint"])
    return latest.select(
        "machine_id", "location", "store", "thumbprint",
        prop("Subject").alias("subject"),
        prop_array("DnsNames").alias("dns_names"),
        prop("Issuer").alias("issuer"),
        prop_array("Usages").alias("usages"),
        prop("NotAfter", "timestamp_ntz").alias("not_after"),
        prop_bool("HasPrivateKey").alias("has_private_key"),
        prop_bool("Archived").alias("archived"),
        prop("FriendlyName").alias("friendly_name"),
    )


def version_parts(version: Column) -> Column:
    return F.transform(F.split(version, r"\.", -1), lambda p: p.try_cast("int"))


def tls_readiness(devices: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Legacy-OS hotfix need and the required TLS 1.2 cipher suites missing per client."""
    fix = (
        snapshot_class(snapshots, "QuickFixEngineering")
        .filter(F.upper(prop("HotFixID")) == TLS12_LEGACY_HOTFIX.upper())
        .select("machine_id")
        .distinct()
        .withColumn("_fix", F.lit(True))
    )
    ciphers = (
        snapshot_class(snapshots, "CipherSuite")
        .filter(prop("Name").isin(TLS12_CIPHER_SUITES))
        .groupBy("machine_id")
        .agg(F.collect_set(prop("Name")).alias("_have"))
    )
    clients = devices.filter(F.col("client") == 1).select("machine_id", "os_version")
    needed = version_parts(F.col("os_version")) < F.array(F.lit(6), F.lit(3))
    rows = clients.join(fix, "machine_id", "left").join(ciphers, "machine_id", "left")
    wanted = F.array(*[F.lit(c) for c in TLS12_CIPHER_SUITES])
    have = F.coalesce(F.col("_have"), F.array().cast("array<string>"))
    return rows.select(
        "machine_id",
        needed.alias("hotfix_needed"),
        F.when(needed == F.lit(False), F.lit(True)).otherwise(F.coalesce("_fix", F.lit(False))).alias("hotfix_ok"),
        F.filter(wanted, lambda c: ~F.array_contains(have, c)).alias("missing_ciphers"),
    )


def token_field(value: Column, offset: int, width: int) -> Column:
    """``width`` bits starting ``offset`` bits below the most significant bit of a 64-bit token."""
    return F.shiftrightunsigned(value, 64 - offset - width).bitwiseAND((1 << width) - 1).cast("int")


def decode_schedule(token: Column) -> dict[str, Column]:
    """Decode a 16-hex-digit schedule token; every field is NULL for a malformed token or start date."""
    valid_hex = F.coalesce(token.rlike("^[0-9A-Fa-f]{16}$"), F.lit(False))
    v = F.when(valid_hex, F.conv(token, 16, -10).try_cast("bigint"))
    start = F.try_make_timestamp_ntz(
        F.lit(1970) + token_field(v, 20, 6), token_field(v, 16, 4), token_field(v, 11, 5),
        token_field(v, 6, 5), token_field(v, 0, 6), F.lit(0),
    )
    ok = start.isNotNull()
    rtype = token_field(v, 42, 3)

    def on(cond, val):
        return F.when(ok & cond, val)

    return {
        "start": start,
        "duration_minutes": on(F.lit(True), token_field(v, 26, 6) + 60 * token_field(v, 32, 5) + 1440 * token_field(v, 37, 5)),
        "recur_type": on(F.lit(True), rtype),
        "interval_minutes": on(rtype == 2, token_field(v, 45, 6) + 60 * token_field(v, 51, 5) + 1440 * token_field(v, 56, 5)),
        "weekday": on(rtype.isin(3, 4), token_field(v, 45, 3)),
        "week": on(rtype == 4, token_field(v, 52, 3)),
        "month_day": on(rtype == 5, token_field(v, 45, 5)),
        "every_n": on(rtype == 3, token_field(v, 48, 3))
        .when(ok & (rtype == 4), token_field(v, 48, 4))
        .when(ok & (rtype == 5), token_field(v, 50, 4)),
    }


def maintenance_windows(snapshots: DataFrame, with_label: bool = False) -> DataFrame:
    """Decoded maintenance windows per host, business-hours windows (type 6) dropped.

    With ``with_label`` a ``window_type_name`` column names the window type.
    """
    wins = snapshot_class(snapshots, "ServiceWindow").withColumn("window_id", prop("ServiceWindowID"))
    latest = latest_snapshot(wins, ["machine_id", "window_id"])
    latest = latest.withColumn("window_type", prop("ServiceWindowType", "int")).filter(
        ~F.coalesce(F.col("window_type") == 6, F.lit(False))
    )
    d = decode_schedule(prop("Schedules"))
    out = latest.select(
        "machine_id", "window_id", "window_type",
        d["start"].alias("start"), d["duration_minutes"].alias("duration_minutes"), d["recur_type"].alias("recur_type"),
        d["interval_minutes"].alias("interval_minutes"), d["weekday"].alias("weekday"), d["week"].alias("week"),
        d["month_day"].alias("month_day"), d["every_n"].alias("every_n"),
    )
    if with_label:
        out = out.withColumn("window_type_name", map_lookup(SERVICE_WINDOW_TYPES, F.col("window_type")))
    return out


def working_days(mask: Column) -> Column:
    """Names of the weekday bits set in ``mask``, Sunday first, blank-separated; NULL stays NULL."""
    days = F.array(*[F.struct(F.lit(bit).alias("bit"), F.lit(name).alias("name")) for bit, name in WEEKDAY_BITS])
    chosen = F.filter(days, lambda d: mask.bitwiseAND(d["bit"]) != 0)
    return F.when(mask.isNotNull(), F.array_join(F.transform(chosen, lambda d: d["name"]), " "))


def business_hours(snapshots: DataFrame) -> DataFrame:
    latest = latest_snapshot(snapshot_class(snapshots, "BusinessHours"), ["machine_id"])
    return latest.select(
        "machine_id",
        prop("StartTime", "int").alias("start_hour"),
        prop("EndTime", "int").alias("end_hour"),
        working_days(prop("WorkingDays", "bigint")).alias("days"),
    )


def config_drift(devices: DataFrame, snapshots: DataFrame, desired: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Desired registry values (path, name, value) missing or different on each client.

    ``desired`` is a short parameter list; it is expanded on each client row
    as an array literal (no join), then left-joined to the latest values.
    """
    regs = snapshot_class(snapshots, "RegistryValue").select(
        "machine_id", "collected_at", "properties",
        F.lower(prop("Path")).alias("_p"), F.lower(prop("Name")).alias("_n"),
    )
    actual = latest_snapshot(regs, ["machine_id", "_p", "_n"]).select("machine_id", "_p", "_n", prop("Value").alias("actual"))
    wanted = F.array(
        *[F.struct(F.lit(p).alias("path"), F.lit(n).alias("name"), F.lit(v).alias("desired")) for p, n, v in desired]
    )
    pairs = (
        devices.filter(F.col("client") == 1)
        .select("machine_id", F.explode(wanted).alias("w"))
        .select("machine_id", "w.path", "w.name", "w.desired", F.lower("w.path").alias("_p"), F.lower("w.name").alias("_n"))
    )
    rows = pairs.join(actual, ["machine_id", "_p", "_n"], "left")
    status = F.when(F.col("actual").isNull(), F.lit("missing")).when(F.col("actual") != F.col("desired"), F.lit("different"))
    return rows.withColumn("status", status).filter(F.col("status").isNotNull()).select(
        "machine_id", "path", "name", "desired", "actual", "status"
    )


def problem_devices(snapshots: DataFrame) -> DataFrame:
    pnp = snapshot_class(snapshots, "PnPEntity").withColumn("error_code", prop("ConfigManagerErrorCode", "int"))
    pnp = pnp.filter(~F.coalesce(F.col("error_code") == 0, F.lit(False))).withColumn("device_id", prop("DeviceID"))
    latest = latest_snapshot(pnp, ["machine_id", "device_id", "error_code"])
    return latest.select("machine_id", "device_id", "error_code", prop("Name").alias("name"), prop("Status").alias("status"))


def client_hotfixes(snapshots: DataFrame) -> DataFrame:
    """Hotfixes per host: earliest parsable install date and the number of distinct snapshots."""
    qfe = snapshot_class(snapshots, "QuickFixEngineering", distinct=True)
    return (
        qfe.select(
            "machine_id",
            F.upper(prop("HotFixID")).alias("hotfix_id"),
            F.try_to_date(prop("InstalledOn"), "M/d/yyyy").alias("installed_on"),
        )
        .groupBy("machine_id", "hotfix_id")
        .agg(F.min("installed_on").alias("installed_on"), F.count(F.lit(1)).alias("snapshots"))
    )


URL_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^@/?#]*@)?(\[[^\]]*\]|[^:/?#]*)(?::([0-9]+))?(?:[/?#].*)?$"


def update_server_endpoints(snapshots: DataFrame) -> DataFrame:
    regs = snapshot_class(snapshots, "RegistryValue").filter(F.lower(prop("Name")) == "wuserver")
    latest = latest_snapshot(regs, ["machine_id"])
    url = prop("Value")
    parsed = F.coalesce(url.rlike(URL_PATTERN), F.lit(False))
    return latest.select(
        "machine_id",
        url.alias("url"),
        F.when(parsed, F.lower(F.regexp_extract(url, URL_PATTERN, 1))).alias("server_host"),
        F.when(parsed, F.regexp_extract(url, URL_PATTERN, 2).try_cast("int")).alias("port"),
    )


def matching_enrollments(snapshots: DataFrame, url: str) -> DataFrame:
    regs = snapshot_class(snapshots, "RegistryValue").filter(
        (F.lower(prop("Name")) == "discoveryservicefullurl") & (F.lower(prop("Value")) == url.lower())
    )
    return regs.groupBy("machine_id", prop("Path").alias("path")).agg(F.max("collected_at").alias("seen_at"))



def wmi_datetime(text: F.Column) -> F.Column:
    """A WMI date string ``yyyyMMddHHmmss.ffffff+zzz`` as a zone-less timestamp (NULL if malformed)."""
    digits = F.regexp_extract(text, r"^(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})(\d{2})", 0)
    return F.when(
        digits != "",
        F.try_make_timestamp_ntz(
            F.substring(text, 1, 4).try_cast("int"), F.substring(text, 5, 2).try_cast("int"),
            F.substring(text, 7, 2).try_cast("int"), F.substring(text, 9, 2).try_cast("int"),
            F.substring(text, 11, 2).try_cast("int"), F.substring(text, 13, 2).try_cast("int"),
        ),
    )


def _formatted(text: F.Column) -> F.Column:
    return F.coalesce(F.date_format(wmi_datetime(text), "yyyy/MM/dd HH:mm:ss"), F.lit("N/A"))


def client_deployments(assignments: DataFrame, distributions: DataFrame) -> DataFrame:
    """Compliance, application, update, package and task-sequence deployments per host, by id.

    ``assignments`` (machine_id, kind in 'compliance'/'application'/'update', assignment_id,
    assignment_name, start_time, deadline) and ``distributions`` (machine_id, class_name, adv_id,
    pkg_name, start_time); distributions of class ``CCM_TaskSequence`` are task sequences, the rest
    packages. Dates are WMI strings, shown as ``yyyy/MM/dd HH:mm:ss`` or ``N/A``.
    """
    a = assignments.select(
        "machine_id", "kind", F.col("assignment_id").alias("id"), F.col("assignment_name").alias("name"),
        _formatted(F.col("start_time")).alias("start"), _formatted(F.col("deadline")).alias("deadline"),
    )
    d = distributions.select(
        "machine_id",
        F.when(F.col("class_name") == "CCM_TaskSequence", F.lit("task_sequence")).otherwise(F.lit("package")).alias("kind"),
        F.col("adv_id").alias("id"), F.col("pkg_name").alias("name"),
        _formatted(F.col("start_time")).alias("start"),
    )
    return a.unionByName(d, allowMissingColumns=True).withColumn(
        "deadline", F.coalesce("deadline", F.lit("N/A"))
    ).orderBy("machine_id", "id")


def hotfix_coverage(devices: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per client OS version and hotfix: clients that have it, all clients of that version, and the share."""
    clients = devices.filter(F.col("client") == 1).select("machine_id", "os_version")
    totals = clients.groupBy("os_version").agg(F.count(F.lit(1)).alias("clients"))
    fixes = (
        snapshot_class(snapshots, "QuickFixEngineering")
        .select("machine_id", F.upper(prop("HotFixID")).alias("hotfix_id"))
        .filter(F.col("hotfix_id").isNotNull())
        .distinct()
    )
    having = fixes.join(clients, "machine_id").groupBy("os_version", "hotfix_id").agg(F.count(F.lit(1)).alias("clients_with"))
    joined = having.join(totals, having["os_version"].eqNullSafe(totals["os_version"])).drop(totals["os_version"])
    return joined.select(
        "os_version", "hotfix_id", "clients_with", "clients",
        (F.col("clients_with").cast("double") / F.col("clients").cast("double")).alias("coverage"),
    )


def hotfix_id(text: Column) -> Column:
    """Hotfix ids compare without case and outer blanks."""
    return F.upper(F.trim(text))


def required_hotfix_gaps(requirements: DataFrame, devices: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One row per client and hotfix that its OS version requires and none of its snapshots reports.

    Required and reported hotfixes meet as two short lists on each client's row. ``reported`` is false for clients without any
    hotfix snapshot, which lack all that is required.
    """
    required = requirements.groupBy("os_version").agg(F.collect_set(hotfix_id(F.col("hotfix_id"))).alias("required"))
    installed = snapshot_class(snapshots, "QuickFixEngineering").groupBy("machine_id").agg(F.collect_set(hotfix_id(prop("HotFixID"))).alias("installed"))
    clients = devices.filter(F.col("client") == 1).select("machine_id", "name", "os_version")
    missing = F.array_except("required", F.coalesce("installed", F.array().cast("array<string>")))
    return (
        clients.join(required, "os_version")
        .join(installed, "machine_id", "left")
        .select("machine_id", F.explode(missing).alias("hotfix_id"), "name", "os_version", F.col("installed").isNotNull().alias("reported"))
    )
