"""Site-server operators: management-point load, cloud gateway apps, services, distribution
status, state messages, gateway assignments and column overrides.

Mutations return the new table state; callers write it as a new snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Update and compliance state codes by state-message type.
STATE_MESSAGE_CODES = [
    (500, 1, "Update is not required"),
    (500, 2, "Update is required"),
    (500, 3, "Update is installed"),
    (300, 1, "Compliant"),
    (300, 2, "Non-compliant"),
    (302, 1, "Activated"),
    (302, 2, "Success"),
    (302, 3, "Failed"),
]

# Guidelines for a powerful management-point server.
MAX_AGENT_THREADS = 200
MAX_CONNECTIONS = 500
WEB_PORTS = [80, 8530]
MANAGEMENT_POINT = "SMS Management Point"


def management_points(servers: DataFrame) -> DataFrame:
    """State of every management point that reports clients, one row for each distinct set of role flags.

    ``servers`` has one row per server with lists of roles, clients and connections. The lists are folded within
    their row, so a server with a million clients costs one pass over its list and no shuffle. Online clients are NULL
    if no client's status is known; unknown threads don't count as overload.
    """
    flags = F.transform(
        F.filter("roles", lambda r: r["role_name"] == MANAGEMENT_POINT),
        lambda r: F.struct(r["internet_enabled"].alias("internet_enabled"), r["shared"].alias("shared"), r["ssl_state"].alias("ssl_state")),
    )
    online = F.aggregate(
        "clients", F.lit(None).cast("bigint"), lambda n, c: F.coalesce(n + c["online_status"], n, c["online_status"].cast("bigint"))
    )
    on_web_port = lambda c: (F.lower(c["state"]) == "established") & c["local_port"].isin(WEB_PORTS)
    established = F.aggregate("connections", F.lit(0).cast("bigint"), lambda n, c: n + F.when(on_web_port(c), 1).otherwise(0))
    threads = F.col("thread_count")
    return (
        servers.filter(F.size("clients") > 0)
        .select(
            "server_id", "site_code", F.lower("server_name").alias("server_name"), F.explode(F.array_distinct(flags)).alias("role"), "report_time",
            online.alias("online_clients"), established.alias("connections"), threads.alias("threads"),
        )
        .select(
            "server_id", "site_code", "server_name", "role.*", "report_time", "online_clients", "connections", "threads",
            (F.coalesce(F.col("threads") >= MAX_AGENT_THREADS, F.lit(False)) | (F.col("connections") >= MAX_CONNECTIONS)).alias("overloaded"),
        )
    )


def online_clients_per_server(roles: DataFrame, servers: DataFrame, status: DataFrame, role: str) -> DataFrame:
    """Sum of online status per management point by site, server, three flags and report time.

    ``roles`` (server_id, role_name), ``servers`` (server_id, site_code, server_name, is_internet,
    is_intranet, is_cloud), ``status`` (server_id, report_time, online long).
    """
    mp = roles.filter(F.col("role_name") == role).select("server_id").distinct()
    return (
        servers.join(mp, "server_id", "left_semi")
        .join(status, "server_id")
        .groupBy("site_code", "server_name", "is_internet", "is_intranet", "is_cloud", "report_time")
        .agg(F.sum("online").alias("online"))
    )


def cloud_app_services(apps: DataFrame, relations: DataFrame, services: DataFrame) -> DataFrame:
    """Each registered app with its tombstone flag and linked service name (NULL if unlinked).

    ``apps`` (app_id, client_id, name, is_tombstoned), ``relations`` (id, app_id),
    ``services`` (id, service_name): the service is matched on the relation's own id.
    """
    return (
        apps.join(relations.withColumnRenamed("id", "relation_id"), "app_id", "left")
        .join(services.withColumnRenamed("id", "relation_id"), "relation_id", "left")
        .select("app_id", "client_id", "name", "is_tombstoned", "service_name")
    )


def remove_cloud_apps(apps: DataFrame, links: DataFrame, client_ids: Sequence[str]) -> DataFrame:
    """Apps left after deleting the listed ones that no service links to (linked apps stay)."""
    ids = [c.lower() for c in client_ids]
    linked = links.filter(F.col("service_name").isNotNull()).select("app_id").distinct()
    doomed = apps.filter(F.lower("client_id").isin(ids)).join(linked, "app_id", "left_anti").select("app_id")
    return apps.join(doomed, "app_id", "left_anti")


def service_endpoints(endpoints: DataFrame, role: str) -> DataFrame:
    """Role endpoints whose name contains ``role`` (case-insensitive)."""
    return endpoints.filter(F.instr(F.lower("endpoint_name"), role.lower()) > 0)


def service_state(services: DataFrame, name: str) -> DataFrame:
    """State and configuration version of one named service."""
    return services.filter(F.col("service_name") == name).select("service_name", "state", "config_version")


def apply_state_overrides(table: DataFrame, key: str, column: str, value, keys: DataFrame | None = None) -> DataFrame:
    """Set ``column`` to ``value`` on all rows, or on the rows whose ``key`` is in ``keys``."""
    if keys is None:
        return table.withColumn(column, F.lit(value).cast(table.schema[column].dataType))
    chosen = keys.select(F.col(key)).distinct().withColumn("_hit", F.lit(True))
    out = table.join(chosen, key, "left")
    new = F.when(F.col("_hit"), F.lit(value).cast(table.schema[column].dataType)).otherwise(F.col(column))
    return out.withColumn(column, new).select(*table.columns)


def reset_distribution_status(
    status: DataFrame, messages: DataFrame, summary: DataFrame, points: Sequence[str]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """For the chosen distribution points (non-empty name fragments): drop their status rows and
    messages, zero errors and in-progress counts, and set installed to the target total.

    ``status`` (nal_path, package_id, state), ``messages`` (dp_name, message_id),
    ``summary`` (dp_name, package_id, number_errors, number_in_progress, number_installed, number_total).
    """
    fragments = [p.lower() for p in points if p]
    if not fragments:
        raise ValueError("name at least one distribution point")

    def chosen(col):
        hit = None
        for frag in fragments:
            c = F.instr(F.lower(col), frag) > 0
            hit = c if hit is None else (hit | c)
        return F.coalesce(hit, F.lit(False))

    new_status = status.filter(~chosen(F.col("nal_path")))
    new_messages = messages.filter(~chosen(F.col("dp_name")))
    pick = chosen(F.col("dp_name"))
    new_summary = (
        summary.withColumn("number_errors", F.when(pick, F.lit(0)).otherwise(F.col("number_errors")))
        .withColumn("number_in_progress", F.when(pick, F.lit(0)).otherwise(F.col("number_in_progress")))
        .withColumn("number_installed", F.when(pick, F.col("number_total")).otherwise(F.col("number_installed")))
    )
    return new_status, new_messages, new_summary


def decode_state_messages(messages: DataFrame, topic: str) -> DataFrame:
    """State messages whose topic id contains ``topic``, decoded by (type, state)."""
    codes = messages.sparkSession.createDataFrame(STATE_MESSAGE_CODES, "state_type int, state_id int, state_name string")
    return messages.filter(F.instr(F.lower("topic_id"), topic.lower()) > 0).join(
        F.broadcast(codes), ["state_type", "state_id"], "left"
    )


def server_load(connections: DataFrame, counters: DataFrame) -> DataFrame:
    """Established connections on the web ports per server, flagged against the load guidelines.

    ``connections`` (server, local_port, state), ``counters`` (server, agent_threads).
    """
    est = connections.filter((F.upper("state") == "ESTABLISHED") & F.col("local_port").isin(WEB_PORTS))
    per = est.groupBy("server").agg(F.count(F.lit(1)).alias("connections"))
    out = per.join(counters, "server", "full")
    return out.select(
        "server",
        F.coalesce("connections", F.lit(0)).alias("connections"),
        "agent_threads",
        (F.coalesce(F.col("agent_threads") >= MAX_AGENT_THREADS, F.lit(False)) | (F.coalesce("connections", F.lit(0)) >= MAX_CONNECTIONS)).alias(
            "overloaded"
        ),
    )


def gateway_assignments(clients: DataFrame, candidates: DataFrame, internet_only: bool = False) -> DataFrame:
    """Match each client's ';' list of gateways to candidate points: (gateway path, role id).

    ``clients`` (client_id, gateways), ``candidates`` (client_id, path, type): a candidate matches
    when the first '/' segment of its path is one of the client's gateways; the last segment is its
    role id.
    """
    gws = clients.select("client_id", F.explode(F.split("gateways", ";")).alias("gateway")).filter(F.col("gateway") != "")
    cand = candidates
    if internet_only:
        cand = cand.filter(F.col("type") == "Internet")
    cand = cand.select(
        "client_id", "path", "type",
        F.substring_index("path", "/", 1).alias("gateway"),
        F.substring_index("path", "/", -1).alias("role_id"),
    )
    return gws.join(cand, ["client_id", "gateway"])
