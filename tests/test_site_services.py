"""Operators whose source tables are not landed yet, checked on small invented rows."""

from fleetscope.operators import compliance as cp
from fleetscope.operators import database as db
from fleetscope.operators import site_services as ss


def test_online_clients_per_server(spark):
    roles = spark.createDataFrame([(1, "SMS Management Point"), (2, "SMS Distribution Point")], "server_id int, role_name string")
    servers = spark.createDataFrame(
        [(1, "PAA", "mp1", True, False, False), (2, "PAA", "dp1", False, True, False)],
        "server_id int, site_code string, server_name string, is_internet boolean, is_intranet boolean, is_cloud boolean",
    )
    status = spark.createDataFrame([(1, "2026-06-01", 5), (1, "2026-06-01", 7), (2, "2026-06-01", 9)], "server_id int, report_time string, online long")
    rows = ss.online_clients_per_server(roles, servers, status, "SMS Management Point").collect()
    assert [(r.server_name, r.online) for r in rows] == [("mp1", 12)]


def test_cloud_apps_listing_and_guarded_removal(spark):
    apps = spark.createDataFrame(
        [(1, "AAA", "web", False), (2, "BBB", "native", True), (3, "CCC", "spare", False)],
        "app_id int, client_id string, name string, is_tombstoned boolean",
    )
    relations = spark.createDataFrame([(10, 1)], "id int, app_id int")
    services = spark.createDataFrame([(10, "gateway-svc")], "id int, service_name string")
    links = ss.cloud_app_services(apps, relations, services)
    assert {(r.app_id, r.service_name) for r in links.collect()} == {(1, "gateway-svc"), (2, None), (3, None)}
    left = ss.remove_cloud_apps(apps, links, ["aaa", "ccc"])
    assert sorted(r.app_id for r in left.collect()) == [1, 2]


def test_state_overrides_all_or_chosen(spark):
    t = spark.createDataFrame([("a", 1), ("b", 1)], "service string, state int")
    assert {r.state for r in ss.apply_state_overrides(t, "service", "state", 6).collect()} == {6}
    keys = spark.createDataFrame([("b",)], "service string")
    got = {(r.service, r.state) for r in ss.apply_state_overrides(t, "service", "state", 0, keys).collect()}
    assert got == {("a", 1), ("b", 0)}


def test_reset_distribution_status_needs_a_selector(spark):
    status = spark.createDataFrame([("\\\\DP1\\share", "P1", 3), ("\\\\DP2\\share", "P1", 3)], "nal_path string, package_id string, state int")
    messages = spark.createDataFrame([("DP1", 1), ("DP2", 2)], "dp_name string, message_id int")
    summary = spark.createDataFrame(
        [("DP1", "P1", 4, 2, 1, 9), ("DP2", "P1", 4, 2, 1, 9)],
        "dp_name string, package_id string, number_errors int, number_in_progress int, number_installed int, number_total int",
    )
    s, m, y = ss.reset_distribution_status(status, messages, summary, ["dp1"])
    assert s.count() == 1 and m.count() == 1
    got = {r.dp_name: (r.number_errors, r.number_in_progress, r.number_installed) for r in y.collect()}
    assert got == {"DP1": (0, 0, 9), "DP2": (4, 2, 1)}
    try:
        ss.reset_distribution_status(status, messages, summary, [""])
        raise AssertionError("an empty selector must be refused")
    except ValueError:
        pass


def test_decode_state_messages(spark):
    msgs = spark.createDataFrame([("UPD-1", 500, 2), ("upd-2", 302, 3), ("CI-9", 300, 1), ("UPD-3", 500, 9)],
                                 "topic_id string, state_type int, state_id int")
    got = {(r.topic_id, r.state_name) for r in ss.decode_state_messages(msgs, "upd").collect()}
    assert got == {("UPD-1", "Update is required"), ("upd-2", "Failed"), ("UPD-3", None)}


def test_server_load_flags(spark):
    conns = spark.createDataFrame(
        [("mp1", 80, "ESTABLISHED")] * 3 + [("mp1", 8080, "ESTABLISHED"), ("mp1", 8530, "TIME_WAIT")],
        "server string, local_port int, state string",
    )
    counters = spark.createDataFrame([("mp1", 250), ("mp2", 10)], "server string, agent_threads int")
    got = {r.server: (r.connections, r.overloaded) for r in ss.server_load(conns, counters).collect()}
    assert got == {"mp1": (3, True), "mp2": (0, False)}


def test_gateway_assignments(spark):
    clients = spark.createDataFrame([("c1", "gw1;gw2")], "client_id string, gateways string")
    cands = spark.createDataFrame(
        [("c1", "gw1/x/72057594037927939", "Internet"), ("c1", "gw3/y/7", "Internet"), ("c1", "gw2/z/9", "Intranet")],
        "client_id string, path string, type string",
    )
    got = {(r.gateway, r.role_id) for r in ss.gateway_assignments(clients, cands).collect()}
    assert got == {("gw1", "72057594037927939"), ("gw2", "9")}
    only = {(r.gateway, r.role_id) for r in ss.gateway_assignments(clients, cands, internet_only=True).collect()}
    assert only == {("gw1", "72057594037927939")}


def test_index_report_thresholds(spark):
    stats = spark.createDataFrame([(1, 10, 1, 4.0), (1, 10, 2, 12.5), (1, 11, 1, 30.0), (1, 11, 2, 50.0)],
                                  "database_id int, object_id int, index_id int, fragmentation double")
    tables = spark.createDataFrame([(1, 10, 1, "t1"), (1, 11, 1, "t2")], "database_id int, object_id int, schema_id int, table_name string")
    schemas = spark.createDataFrame([(1, 1, "dbo")], "database_id int, schema_id int, schema_name string")
    indexes = spark.createDataFrame([(1, 10, 1, "a"), (1, 10, 2, "b"), (1, 11, 1, "c"), (1, 11, 2, None)],
                                    "database_id int, object_id int, index_id int, index_name string")
    got = [(r.index_name, r.action) for r in db.index_maintenance_report(stats, tables, schemas, indexes).collect()]
    assert got == [("c", "REBUILD WITH (FILLFACTOR = 80)"), ("b", "REORGANIZE")]


def test_database_size_report(spark):
    files = spark.createDataFrame([("SUSDB", "SUSDB", "before", 1000), ("SUSDB", "SUSDB", "after", 300)],
                                  "database string, name string, stage string, size_pages long")
    r = db.database_size_report(files).collect()[0]
    assert (r.before, r.after) == (7, 2)


def test_client_deployments_dates(spark):
    assignments = spark.createDataFrame(
        [(1, "update", "A2", "Patch", "20260105093000.000000+000", None), (1, "application", "A1", "App", "bad", "20260110120000.000000+000")],
        "machine_id long, kind string, assignment_id string, assignment_name string, start_time string, deadline string",
    )
    dists = spark.createDataFrame([(1, "CCM_TaskSequence", "A3", "OSD", None)],
                                  "machine_id long, class_name string, adv_id string, pkg_name string, start_time string")
    got = [(r.id, r.kind, r.start, r.deadline) for r in cp.client_deployments(assignments, dists).collect()]
    assert got == [
        ("A1", "application", "N/A", "2026/01/10 12:00:00"),
        ("A2", "update", "2026/01/05 09:30:00", "N/A"),
        ("A3", "task_sequence", "N/A", "N/A"),
    ]


def test_service_endpoints_and_state(spark):
    endpoints = spark.createDataFrame([("SMS_MP_HTTP",), ("sms_dp_https",), ("SMS_MP_HTTPS",)], "endpoint_name string")
    got = sorted(r.endpoint_name for r in ss.service_endpoints(endpoints, "mp_http").collect())
    assert got == ["SMS_MP_HTTP", "SMS_MP_HTTPS"]
    services = spark.createDataFrame([("CloudProxy", 0, 3), ("cloudproxy", 6, 1)], "service_name string, state int, config_version int")
    assert [(r.state, r.config_version) for r in ss.service_state(services, "CloudProxy").collect()] == [(0, 3)]
