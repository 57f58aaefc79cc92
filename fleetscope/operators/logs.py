"""Log analysis over parsed web and trace logs, and captured command output."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.columns import hour_of, ntz_literal
from fleetscope.functions.lookups import SCAN_ERROR_CODES

SCAN_DONE = "successfully completed scan."


def recent_requests(requests: DataFrame, n: int) -> DataFrame:
    """The last ``n`` requests of each log file, latest first (rank 1 = latest).

    ``row_number() <= n`` is planned as a per-partition group limit before
    the shuffle, so a very large file sends at most ``n`` rows per task.
    """
    w = Window.partitionBy("file_path").orderBy(F.desc_nulls_last("ts"), F.desc("line_no"))
    return (
        requests.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("file_path", "line_no", "rank", "ts", "c_ip", "cs_uri_stem", "sc_status")
    )


def requests_from_client(requests: DataFrame, ip: str, n: int = 1000) -> DataFrame:
    """Requests from one address among the last ``n`` of each file (the tail is taken first)."""
    return recent_requests(requests, n).filter(F.col("c_ip") == ip)


def latency_percentiles(requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Request count and approximate median and 95th percentile of time taken per endpoint and status."""
    timed = requests.filter(F.col("time_taken").isNotNull())
    q = F.percentile_approx("time_taken", [0.5, 0.95], accuracy)
    return (
        timed.groupBy("cs_uri_stem", "sc_status")
        .agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"))
        .select("cs_uri_stem", "sc_status", "requests", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def scan_completions(records: DataFrame) -> DataFrame:
    return records.filter(F.instr(F.lower("message"), SCAN_DONE) > 0)


def successful_scans(records: DataFrame, last_only: bool = False) -> DataFrame:
    """Scan completions; with ``last_only`` the latest per host (ties: greatest path, then line)."""
    scans = scan_completions(records).select("host", "file_path", "line_no", "ts")
    if not last_only:
        return scans
    latest = scans.filter(F.col("ts").isNotNull()).groupBy("host").agg(
        F.max(F.struct("ts", "file_path", "line_no")).alias("_l")
    )
    return latest.select("host", "_l.file_path", "_l.line_no", "_l.ts")


def errors_after_last_scan(records: DataFrame) -> DataFrame:
    """Records naming a known update-agent error, logged after the host's last successful scan."""
    last = scan_completions(records).groupBy("host").agg(F.max("ts").alias("last_scan"))
    msg = F.lower("message")
    has_code = None
    for code in SCAN_ERROR_CODES:
        c = F.instr(msg, code.lower()) > 0
        has_code = c if has_code is None else (has_code | c)
    return (
        records.filter(has_code)
        .join(last, "host")
        .filter(F.col("ts") > F.col("last_scan"))
        .select("host", "file_path", "line_no", "ts", "message", "last_scan")
    )


FIREWALL_PROFILES = ["Domain", "Private", "Public"]


def firewall_state(lines: DataFrame) -> DataFrame:
    """Profile state per captured ``captures/<host>/firewall.txt``: last word two lines below each heading."""
    rows = lines.filter(F.col("file_path").rlike(r"^captures/[^/]+/firewall\.txt$")).select("file_path", "line_no", "line")
    heads = rows.groupBy("file_path").agg(
        *[
            F.min(F.when(F.col("line").startswith(f"{p} Profile Settings:"), F.col("line_no"))).alias(p)
            for p in FIREWALL_PROFILES
        ]
    )
    targets = heads.select(
        "file_path",
        F.explode(F.array(*[F.struct(F.lit(p).alias("profile"), (F.col(p) + 2).alias("line_no")) for p in FIREWALL_PROFILES])).alias("t"),
    ).select("file_path", "t.profile", "t.line_no").filter(F.col("line_no").isNotNull())
    states = targets.join(rows, ["file_path", "line_no"]).select(
        "file_path", "profile", F.element_at(F.split(F.rtrim("line"), " ", -1), -1).alias("state")
    )
    wide = states.groupBy("file_path").agg(
        *[F.max(F.when(F.col("profile") == p, F.col("state"))).alias(f"{p.lower()}_state") for p in FIREWALL_PROFILES]
    )
    return heads.select("file_path").join(wide, "file_path", "left").select(
        F.element_at(F.split("file_path", "/"), 2).alias("host"),
        *[f"{p.lower()}_state" for p in FIREWALL_PROFILES],
    )


def stale_scan_hosts(lines: DataFrame, records: DataFrame, as_of, days: int) -> DataFrame:
    """Hosts with client logs whose last successful scan is missing or older than ``days`` before ``as_of``.

    Hosts come from the paths of the landed ``lines``, so one whose logs hold no readable record is listed too.
    """
    logs = lines.filter(F.col("file_path").startswith("clientlogs/"))
    hosts = logs.select(F.element_at(F.split("file_path", "/"), 2).alias("host")).distinct()
    last = scan_completions(records).groupBy("host").agg(F.max("ts").alias("last_scan"))
    cutoff = ntz_literal(as_of)
    return (
        hosts.join(last, "host", "left")
        .withColumn("days_since", F.datediff(cutoff, F.col("last_scan")))
        .filter(F.col("last_scan").isNull() | (F.col("days_since") > days))
    )


def web_error_rate(requests: DataFrame) -> DataFrame:
    """Per web server (the folder under the log root) and hour: requests, server errors (status 500
    and above) and their share; requests without a time are left out."""
    rows = requests.filter(F.col("ts").isNotNull()).select(
        F.element_at(F.split("file_path", "/"), 2).alias("server"), hour_of("ts").alias("hour"), "sc_status"
    )
    return (
        rows.groupBy("server", "hour")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("sc_status") >= 500).alias("server_errors"))
        .withColumn("error_share", F.col("server_errors").cast("double") / F.col("requests").cast("double"))
    )


def client_request_load(requests: DataFrame, devices: DataFrame) -> DataFrame:
    """Requests per web server and client address, the client's busiest hour there and the devices with that address.

    Requests are first counted by hour, so a client that sends a third of them is only a few rows when its hours are compared. The
    earliest of equally busy hours counts; requests without a time have no hour.
    """
    server = F.element_at(F.split("file_path", "/"), 2)
    hours = requests.filter(F.col("c_ip").isNotNull()).groupBy(server.alias("server"), "c_ip", hour_of("ts").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    busiest = F.min(F.when(F.col("hour").isNotNull(), F.struct((-F.col("n")).alias("less"), "hour")))
    load = hours.groupBy("server", "c_ip").agg(F.sum("n").alias("requests"), busiest.alias("busiest"))
    owners = devices.select("machine_id", F.explode("ip_addresses").alias("c_ip")).groupBy("c_ip").agg(F.array_sort(F.collect_set("machine_id")).alias("machine_ids"))
    return load.join(owners, "c_ip", "left").select(
        "server", "c_ip", "requests", F.col("busiest.hour").alias("busiest_hour"),
        F.coalesce(-F.col("busiest.less"), F.lit(0)).cast("bigint").alias("busiest_hour_requests"),
        F.coalesce("machine_ids", F.array().cast("array<bigint>")).alias("machine_ids"),
    )


GUID = "[0-9a-fA-F]{8}-(?:[0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}"
#: What lies between two runs of digits, error codes such as 0x80240022 included.
BEFORE_DIGITS = r"\G((?:0[xX][0-9a-fA-F]++|[^0-9]++)*+)[0-9]+"


def error_patterns(records: DataFrame) -> DataFrame:
    """Errors in client logs by component and pattern: records, hosts, first and last time seen.

    The pattern is the message with ``#`` for every GUID and number; error codes stay, and white space is made even.
    """
    numbers = F.regexp_replace(F.regexp_replace("message", GUID, "#"), BEFORE_DIGITS, "$1#")
    pattern = F.trim(F.regexp_replace(numbers, r"[ \t\r\n]+", " "))
    return (
        records.filter(F.col("severity") == 3)
        .groupBy("component", pattern.alias("pattern"), "host")
        .agg(F.count("*").alias("records"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
        .groupBy("component", "pattern")
        .agg(F.sum("records").alias("records"), F.count("host").alias("hosts"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    )
