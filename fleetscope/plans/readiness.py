"""Upgrade readiness per host: storage, memory, TPM, processor and secure-boot checks.

Each check yields PASS, FAIL or UNDETERMINED (the probe reported an error
for it). A failure beats undetermined, which beats a pass; hosts without a
probe snapshot are FAILED TO RUN. The verdict is written as one compact
JSON object per host.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.columns import site_of
from fleetscope.jobs.settings import DEFAULT_SITE, SITE_RULES, sql_site_case
from fleetscope.operators.compliance import cpu_supported, first_cpu, latest_snapshot
from fleetscope.session import output_dir
from fleetscope.sources.sinks import write_json_verdicts
from fleetscope.sources.snapshots import prop, prop_bool, snapshot_class
from fleetscope.sources.tables import Fleet

# Upgrade minimums.
MIN_OS_DISK_GB = 64
MIN_MEMORY_GB = 4
MIN_CLOCK_MHZ = 1000
MIN_LOGICAL_CORES = 2
REQUIRED_ADDRESS_WIDTH = 64

# A processor accepted only in these device models, whatever else failed.
EXCEPTION_CPU = "i7-7820hq cpu @ 2.90ghz"
EXCEPTION_MODELS = ["surface studio 2", "precision 5520"]

CHECKS = ["Storage", "Memory", "TPM", "Processor", "SecureBoot"]
RESULT_LABELS = {0: "CAPABLE", 1: "NOT CAPABLE", -1: "UNDETERMINED", -2: "FAILED TO RUN"}


def _probe_error(check: str) -> Column:
    """Whether the probe reported an error for ``check`` (keys compared case-insensitively)."""
    errs = F.from_json(prop("ProbeErrors"), "map<string,string>")
    keys = F.transform(F.coalesce(F.map_keys(errs), F.array().cast("array<string>")), lambda k: F.lower(k))
    return F.array_contains(keys, check.lower())


def _status(error: Column, passed: Column) -> Column:
    return F.when(error, F.lit("UNDETERMINED")).when(F.coalesce(passed, F.lit(False)), F.lit("PASS")).otherwise(F.lit("FAIL"))


def hardware_readiness(snapshots: DataFrame, memory: DataFrame, cpus: DataFrame, devices: DataFrame) -> DataFrame:
    probes = latest_snapshot(snapshot_class(snapshots, "SystemProbe"), ["machine_id"])
    probes = probes.select(
        "machine_id",
        F.bround(prop("SystemDriveBytes", "double") / float(2**30), 0).alias("disk_gb"),
        prop_bool("TpmPresent").alias("tpm_present"),
        prop("TpmSpecVersion").alias("tpm_version"),
        F.lower(prop("SecureBoot")).alias("secure_boot"),
        *[_probe_error(c).alias(f"err_{c}") for c in CHECKS],
    )
    mem = memory.groupBy("machine_id").agg(F.bround(F.sum("capacity_mb") / 1024.0, 0).alias("memory_gb"))
    cpu = first_cpu(cpus).select(
        "machine_id",
        F.col("name").alias("cpu_name"),
        (
            (F.col("address_width") == REQUIRED_ADDRESS_WIDTH)
            & (F.col("max_clock_mhz") > MIN_CLOCK_MHZ)
            & (F.col("logical_cores") >= MIN_LOGICAL_CORES)
            & cpu_supported(F.col("manufacturer"), F.col("architecture"), F.col("family"), F.col("revision"),
                            F.col("platform_id"), F.col("arm_atomics"), F.col("arm_register"))
        ).alias("cpu_ok"),
    )
    hosts = devices.filter(F.col("client") == 1).select("machine_id", "model")
    j = hosts.join(probes, "machine_id", "left").join(mem, "machine_id", "left").join(cpu, "machine_id", "left")
    tpm_major = F.split(F.col("tpm_version"), ",")[0].try_cast("double")
    status = {
        "Storage": _status(F.col("err_Storage"), F.col("disk_gb") >= MIN_OS_DISK_GB),
        "Memory": _status(F.col("err_Memory"), F.col("memory_gb") >= MIN_MEMORY_GB),
        "TPM": _status(F.col("err_TPM"), F.col("tpm_present") & (tpm_major >= 2)),
        "Processor": _status(F.col("err_Processor"), F.col("cpu_ok")),
        "SecureBoot": F.when(F.col("err_SecureBoot"), F.lit("UNDETERMINED"))
        .when(F.col("secure_boot").isin("on", "off"), F.lit("PASS"))
        .when(F.col("secure_boot") == "unsupported", F.lit("FAIL"))
        .otherwise(F.lit("UNDETERMINED")),
    }
    j = j.select("*", *[s.alias(f"st_{c}") for c, s in status.items()])
    sts = [F.col(f"st_{c}") for c in CHECKS]
    any_fail = F.array_contains(F.array(*sts), "FAIL")
    any_und = F.array_contains(F.array(*sts), "UNDETERMINED")
    ran = F.col("err_Storage").isNotNull()
    exception = F.coalesce(
        F.lower(F.col("cpu_name")).contains(EXCEPTION_CPU) & F.lower(F.trim("model")).isin(EXCEPTION_MODELS), F.lit(False)
    )
    code = (
        F.when(~ran, F.lit(-2))
        .when(exception, F.lit(0))
        .when(any_fail, F.lit(1))
        .when(any_und, F.lit(-1))
        .otherwise(F.lit(0))
    )
    reason = F.concat(*[F.when(F.col(f"st_{c}") == "FAIL", F.lit(f"{c}, ")).otherwise(F.lit("")) for c in CHECKS])
    logging = F.concat(
        F.format_string("Storage: OSDiskSize=%sGB. %s; ", F.coalesce(F.col("disk_gb").cast("bigint").cast("string"), F.lit("Undetermined")), F.col("st_Storage")),
        F.format_string("Memory: System_Memory=%sGB. %s; ", F.coalesce(F.col("memory_gb").cast("bigint").cast("string"), F.lit("Undetermined")), F.col("st_Memory")),
        F.format_string("TPM: TPMVersion=%s. %s; ", F.coalesce(F.col("tpm_version"), F.lit("Undetermined")), F.col("st_TPM")),
        F.format_string("Processor: %s. %s; ", F.coalesce(F.col("cpu_name"), F.lit("Undetermined")), F.col("st_Processor")),
        F.format_string("SecureBoot: %s. %s; ", F.coalesce(F.col("secure_boot"), F.lit("Undetermined")), F.col("st_SecureBoot")),
    )
    result = F.when(code == 0, "CAPABLE").when(code == 1, "NOT CAPABLE").when(code == -1, "UNDETERMINED").otherwise("FAILED TO RUN")
    return j.select(
        "machine_id",
        code.alias("returnCode"),
        result.alias("returnResult"),
        F.when(ran, reason).otherwise(F.lit("")).alias("returnReason"),
        F.when(ran, logging).otherwise(F.lit("")).alias("logging"),
    )


def readiness_by_site(verdicts: DataFrame, devices: DataFrame, rules: Sequence[tuple[str, str]], default: str = "Global") -> DataFrame:
    sites = devices.select("machine_id", site_of(F.col("name"), rules, default).alias("site"))
    code = F.col("returnCode")
    return (
        verdicts.join(sites, "machine_id")
        .groupBy("site")
        .agg(
            F.count_if(code == 0).alias("capable"),
            F.count_if(code == 1).alias("not_capable"),
            F.count_if(code == -1).alias("undetermined"),
            F.count_if(code == -2).alias("failed_to_run"),
        )
    )


def _verdicts(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return hardware_readiness(f.host_snapshots, f.memory_modules, f.cpus, f.devices)


def hardware_readiness_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict per client, written as one JSON object per host."""
    verdicts = _verdicts(spark, root)
    path = write_json_verdicts(verdicts, output_dir(spark, "readiness/verdicts"))
    return spark.read.schema(verdicts.schema).json(path)


def readiness_by_site_report(spark: SparkSession, root: str) -> DataFrame:
    return readiness_by_site(_verdicts(spark, root), Fleet(spark, root).devices, SITE_RULES, DEFAULT_SITE)


_OK = "json_valid(properties) AND json_type(properties) = 'OBJECT'"


def _err(check: str) -> str:
    return (
        "coalesce(list_contains(list_transform(json_keys(json_extract(properties, '$.ProbeErrors')), "
        f"lambda k: lower(k)), '{check.lower()}'), false)"
    )


def _st(err: str, passed: str) -> str:
    return f"CASE WHEN {err} THEN 'UNDETERMINED' WHEN coalesce({passed}, false) THEN 'PASS' ELSE 'FAIL' END"


_CPU_OK = """coalesce(CASE
  WHEN mk = 'genuineintel' AND architecture IN (0, 9) THEN
    CASE WHEN family IS NULL OR model IS NULL THEN false
         WHEN family >= 6 AND model <= 95 AND NOT (family = 6 AND model = 85) THEN false
         WHEN family = 6 AND stepping = 9 AND model = 142 THEN platform_id = 16
         WHEN family = 6 AND stepping = 9 AND model = 158 THEN platform_id = 8
         ELSE true END
  WHEN mk = 'authenticamd' AND architecture IN (0, 9) THEN
    CASE WHEN family IS NULL OR model IS NULL THEN false WHEN family < 23 THEN false
         WHEN family = 23 AND model IN (1, 17) THEN false ELSE true END
  WHEN architecture = 12 THEN
    coalesce(contains(mk, 'qualcomm'), false) AND (coalesce(arm_atomics, false) OR coalesce(((arm_register >> 20) & 15) >= 2, false))
  ELSE false END, false)"""

HARDWARE_READINESS_VERDICTS_SQL = f"""
WITH p AS (
  SELECT machine_id,
    round_even(TRY_CAST(json_extract_string(properties, '$.SystemDriveBytes') AS DOUBLE) / {float(2**30)}, 0) AS disk_gb,
    TRY_CAST(json_extract_string(properties, '$.TpmPresent') AS BOOLEAN) AS tpm_present,
    json_extract_string(properties, '$.TpmSpecVersion') AS tpm_version,
    lower(json_extract_string(properties, '$.SecureBoot')) AS secure_boot,
    {_err('Storage')} AS e_storage, {_err('Memory')} AS e_memory, {_err('TPM')} AS e_tpm,
    {_err('Processor')} AS e_cpu, {_err('SecureBoot')} AS e_sb
  FROM host_snapshots WHERE class_name = 'SystemProbe' AND {_OK}
  QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY collected_at DESC, properties DESC) = 1),
m AS (SELECT machine_id, round_even(sum(capacity_mb) / 1024.0, 0) AS memory_gb FROM memory_modules GROUP BY 1),
c0 AS (
  SELECT *, (revision >> 8) & 255 AS model, revision & 255 AS stepping, lower(manufacturer) AS mk FROM cpus
  QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY ordinal) = 1),
c AS (
  SELECT machine_id, name AS cpu_name,
    address_width = {REQUIRED_ADDRESS_WIDTH} AND max_clock_mhz > {MIN_CLOCK_MHZ} AND logical_cores >= {MIN_LOGICAL_CORES}
      AND {_CPU_OK} AS cpu_ok
  FROM c0),
j AS (
  SELECT d.machine_id, d.model AS device_model, p.*, m.memory_gb, c.cpu_name, c.cpu_ok, p.machine_id IS NOT NULL AS ran,
    {_st('p.e_storage', f'p.disk_gb >= {MIN_OS_DISK_GB}')} AS s_storage,
    {_st('p.e_memory', f'm.memory_gb >= {MIN_MEMORY_GB}')} AS s_memory,
    {_st('p.e_tpm', "p.tpm_present AND TRY_CAST(string_split(p.tpm_version, ',')[1] AS DOUBLE) >= 2")} AS s_tpm,
    {_st('p.e_cpu', 'c.cpu_ok')} AS s_cpu,
    CASE WHEN p.e_sb THEN 'UNDETERMINED' WHEN p.secure_boot IN ('on', 'off') THEN 'PASS'
         WHEN p.secure_boot = 'unsupported' THEN 'FAIL' ELSE 'UNDETERMINED' END AS s_sb
  FROM devices d LEFT JOIN p ON p.machine_id = d.machine_id LEFT JOIN m ON m.machine_id = d.machine_id
  LEFT JOIN c ON c.machine_id = d.machine_id
  WHERE d.client = 1),
k AS (
  SELECT *, CASE
    WHEN NOT ran THEN -2
    WHEN coalesce(contains(lower(cpu_name), '{EXCEPTION_CPU}') AND lower(trim(device_model)) IN ('{EXCEPTION_MODELS[0]}', '{EXCEPTION_MODELS[1]}'), false) THEN 0
    WHEN 'FAIL' IN (s_storage, s_memory, s_tpm, s_cpu, s_sb) THEN 1
    WHEN 'UNDETERMINED' IN (s_storage, s_memory, s_tpm, s_cpu, s_sb) THEN -1
    ELSE 0 END AS code
  FROM j)
SELECT machine_id, code AS returnCode,
  CASE code WHEN 0 THEN 'CAPABLE' WHEN 1 THEN 'NOT CAPABLE' WHEN -1 THEN 'UNDETERMINED' ELSE 'FAILED TO RUN' END AS returnResult,
  CASE WHEN ran THEN
    (CASE WHEN s_storage = 'FAIL' THEN 'Storage, ' ELSE '' END) || (CASE WHEN s_memory = 'FAIL' THEN 'Memory, ' ELSE '' END) ||
    (CASE WHEN s_tpm = 'FAIL' THEN 'TPM, ' ELSE '' END) || (CASE WHEN s_cpu = 'FAIL' THEN 'Processor, ' ELSE '' END) ||
    (CASE WHEN s_sb = 'FAIL' THEN 'SecureBoot, ' ELSE '' END)
  ELSE '' END AS returnReason,
  CASE WHEN ran THEN
    'Storage: OSDiskSize=' || coalesce(CAST(CAST(disk_gb AS BIGINT) AS VARCHAR), 'Undetermined') || 'GB. ' || s_storage || '; ' ||
    'Memory: System_Memory=' || coalesce(CAST(CAST(memory_gb AS BIGINT) AS VARCHAR), 'Undetermined') || 'GB. ' || s_memory || '; ' ||
    'TPM: TPMVersion=' || coalesce(tpm_version, 'Undetermined') || '. ' || s_tpm || '; ' ||
    'Processor: ' || coalesce(cpu_name, 'Undetermined') || '. ' || s_cpu || '; ' ||
    'SecureBoot: ' || coalesce(secure_boot, 'Undetermined') || '. ' || s_sb || '; '
  ELSE '' END AS logging
FROM k
"""

READINESS_BY_SITE_SQL = f"""
WITH v AS ({HARDWARE_READINESS_VERDICTS_SQL})
SELECT {sql_site_case('d.name')} AS site,
  count(*) FILTER (WHERE v.returnCode = 0) AS capable, count(*) FILTER (WHERE v.returnCode = 1) AS not_capable,
  count(*) FILTER (WHERE v.returnCode = -1) AS undetermined, count(*) FILTER (WHERE v.returnCode = -2) AS failed_to_run
FROM v JOIN devices d ON d.machine_id = v.machine_id GROUP BY 1
"""
