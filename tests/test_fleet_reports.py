"""Reports on site servers, reported update states, hotfixes, deployments and logs: against SQL, and on hand-made rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fleetscope.jobs import deployments, logs, site_servers
from fleetscope.operators import compliance as cp
from fleetscope.operators import deployments as dep
from fleetscope.operators.logs import client_request_load
from fleetscope.operators.site_services import management_points
from fleetscope.operators.timeline import host_event_timeline
from fleetscope.operators.update_states import update_compliance
from fleetscope.sources.log_store import lines_of_day, store_lines
from fleetscope.streaming import jobs as streams
from tests.conftest import data_dir


def at(text):
    return dt.datetime.fromisoformat(text)


SERVERS = """server_id long, server_name string, site_code string, report_time timestamp_ntz, thread_count int,
    roles array<struct<role_name string, internet_enabled boolean, shared boolean, ssl_state int, endpoint_name string>>,
    clients array<struct<machine_id long, online_status int>>,
    connections array<struct<local_port int, remote_address string, state string>>"""


def test_management_points_fold_their_lists(spark):
    mp, now = "SMS Management Point", at("2026-08-31 10:00:00")
    web, other = (80, "10.0.0.1", "Established"), (8080, "10.0.0.1", "ESTABLISHED")
    rows = [
        # The same flags twice, once with NULLs; NULL states; ports and states that don't count.
        (1, "MP1.Example", "PAA", now, None, [(mp, None, True, 1, "a"), (mp, None, True, 1, "b"), (mp, True, True, 1, "c"), ("Other", False, False, 0, "d")],
         [(5, 1), (6, None), (7, 1), (5, 1)], [web, web, other, (8530, None, "TIME_WAIT"), (8530, None, "established"), (80, None, None)]),
        (2, "mp2", "PAA", now, 200, [(mp, False, False, 0, "a")], [(5, None)], []),
        (3, "mp3", "PAA", now, 199, [(mp, False, False, 0, "a")], [(5, 0)], [web] * 500),
        (4, "no clients", "PAA", now, 900, [(mp, False, False, 0, "a")], [], [web]),
        (5, "no role", "PAA", now, 900, [("Other", False, False, 0, "a")], [(5, 1)], [web]),
    ]
    report = management_points(spark.createDataFrame(rows, SERVERS))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("Generate") == 1
    got = {(r.server_id, r.internet_enabled): (r.server_name, r.online_clients, r.connections, r.threads, r.overloaded) for r in report.collect()}
    assert got == {
        (1, None): ("mp1.example", 3, 3, None, False),
        (1, True): ("mp1.example", 3, 3, None, False),
        (2, False): ("mp2", None, 0, 200, True),
        (3, False): ("mp3", 0, 500, 199, True),
    }


STATES = "machine_id long, topic_type int, topic_id string, state_id int, message_time timestamp_ntz"
REVISIONS = "revision_id long, update_id string, title string"


def state_rows():
    first, later = at("2026-06-01 10:00:00"), at("2026-06-02 10:00:00")
    return [
        (1, 500, "Upd-A", 2, first), (1, 500, "UPD-A", 3, later), (1, 500, "upd-a", 3, later),
        (2, 500, "upd-a", 3, first), (2, 500, "upd-a", 2, later), (2, 500, "upd-a", 0, at("2026-07-01 00:00:00")),
        (3, 500, "upd-a", 1, first), (3, 500, "upd-a", 2, first),
        (3, 500, "upd-b", 1, later), (4, 300, "upd-b", 1, later),
    ]


def test_later_states_replace_earlier_ones(spark):
    revisions = spark.createDataFrame([(1, "UPD-A", "old"), (2, "upd-A", "new")], REVISIONS)
    got = sorted(map(tuple, update_compliance(spark.createDataFrame(state_rows(), STATES), revisions).collect()))
    assert got == [("upd-a", "new", 0, 2, 1), ("upd-b", None, 1, 0, 0)]


@pytest.mark.parametrize("parts", [1, 4])
def test_streamed_states_equal_the_batch(spark, tmp_path, parts):
    root = data_dir("odd")
    messages = spark.read.parquet(f"{root}/state_messages.parquet")
    rows = messages.collect()
    random.Random(parts).shuffle(rows)
    landing, out = f"{tmp_path}/landing", f"{tmp_path}/out"
    for i in range(parts):
        spark.createDataFrame(rows[i::parts], messages.schema).coalesce(1).write.parquet(f"{landing}/messages-{i}.parquet")
        got = streams.update_compliance_stream(spark, landing, "*.parquet", messages.schema, out, max_files=1)
    batch = update_compliance(messages, spark.createDataFrame([], REVISIONS)).drop("title")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))


@pytest.mark.parametrize("parts", [1, 6, 50])
def test_streamed_status_volume_drops_nothing(spark, tmp_path, parts):
    """Repeats stand far from their originals, and old messages come after new ones."""
    start = at("2026-05-01 00:00:00")
    rows = [(i, start + dt.timedelta(hours=7 * i), "A" if i % 3 else "a") for i in range(300)]
    rows += rows[::4]
    random.Random(parts).shuffle(rows)
    schema = spark.createDataFrame(rows[:1], "record_id long, msg_time timestamp_ntz, component string").schema
    for i in range(parts):
        spark.createDataFrame(rows[i::parts], schema).coalesce(1).write.parquet(f"{tmp_path}/in/part-{i}.parquet")
    streams.status_volume_stream(spark, f"{tmp_path}/in", "part-0.parquet", schema, f"{tmp_path}/out")
    got = streams.status_volume_stream(spark, f"{tmp_path}/in", "*.parquet", schema, f"{tmp_path}/out2", max_files=max(1, parts // 6))
    want = {}
    for _, time, _ in {r[0]: r for r in rows}.values():
        want[time.date()] = want.get(time.date(), 0) + 1
    assert {r.day: r.messages for r in got.collect()} == want


def test_latest_deployment_result(spark):
    schema = "machine_id long, assignment_id long, ci_id long, application_name string, collection_name string, descript string, enforcement_state int, last_compliance_time timestamp_ntz"
    late = at("2026-03-08 02:30:00.999999")  # an hour that New York skips
    rows = [
        (1, 7, 1, "App", "All", "msi", 5000, None), (1, 7, 1, "App", "All", "exe", 1000, late), (1, 7, 1, "App", "All", "exe", None, late),
        (2, 7, 1, "App", "All", "msi", 5000, None), (2, 7, 1, "App", "All", "msi", None, None), (2, 7, 1, "app", "All", "msi", None, None),
    ]
    devices = spark.createDataFrame([(1, "PC1")], "machine_id long, name string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {(r.machine_id, r.application_name): tuple(r)[4:] for r in dep.host_deployments(spark.createDataFrame(rows, schema), devices).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == {(1, "App"): ("PC1", 2, 1000, "2026/03/08 02:30:00"), (2, "App"): (None, 1, 5000, "N/A"), (2, "app"): (None, 1, None, "N/A")}


def test_hotfix_gaps(spark):
    required = spark.createDataFrame([("10", "kb1 "), ("10", "KB1"), ("10", "KB2"), ("11", "KB3")], "os_version string, hotfix_id string")
    devices = spark.createDataFrame(
        [(1, "A", "10", 1), (2, "B", "10", 1), (3, "C", "11", 0), (4, "D", None, 1), (5, "E", "10", 1)], "machine_id long, name string, os_version string, client int"
    )
    day = at("2026-06-01 00:00:00")
    snaps = [(1, ' {"HotFixID": " Kb1"}'), (1, '{"HotFixID": "KB2"}'), (2, '{"HotFixID": "KB2"}'), (2, '{"HotFixID": "KB1'), (5, '{"HotFixID": null}')]
    snapshots = spark.createDataFrame(
        [(m, "cimv2", "QuickFixEngineering", day, text) for m, text in snaps], "machine_id long, namespace string, class_name string, collected_at timestamp_ntz, properties string"
    )
    got = {tuple(r) for r in cp.required_hotfix_gaps(required, devices, snapshots).select("machine_id", "hotfix_id", "reported").collect()}
    assert got == {(2, "KB1", True), (5, "KB1", True), (5, "KB2", True)}
    none = {tuple(r) for r in cp.required_hotfix_gaps(required, devices, snapshots.limit(0)).select("machine_id", "hotfix_id", "reported").collect()}
    assert none == {(m, k, False) for m in (1, 2, 5) for k in ("KB1", "KB2")}


def test_missing_servicing_keys_are_an_empty_list(spark):
    snapshots = spark.createDataFrame(
        [(m, "cimv2", "RebootSignals", at("2026-06-01 00:00:00"), text) for m, text in ((1, '{"Build": 19045}'), (2, '{"Build": 19045, "ServicingKeys": null}'), (3, '{"Build": 6000}'))],
        "machine_id long, namespace string, class_name string, collected_at timestamp_ntz, properties string",
    )
    report, _ = cp.pending_reboot(snapshots, spark.createDataFrame([], "machine_id long, name string"))
    assert {r.machine_id: r.servicing for r in report.collect()} == {1: False, 2: False, 3: None}


def test_stored_log_lines_are_pruned_to_a_day(spark, tmp_path):
    rows = [("iislogs/mp1/u_ex260501.log", 1, "a"), ("iislogs/mp1/u_ex260502_x.log", 1, "b"), ("iislogs/mp1/other.log", 1, "c"), ("clientlogs/h/u_ex260501.log", 1, "d"), ("iislogs/u_ex261399.log", 1, "e")]
    stored = store_lines(spark.createDataFrame(rows, "file_path string, line_no long, line string"), f"{tmp_path}/store")
    assert stored.count() == 5
    day = lines_of_day(stored, "iislogs", dt.date(2026, 5, 1))
    assert [r.line for r in day.collect()] == ["a"]
    scan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(kind" in scan
    root = data_dir("sf0.01")
    store_lines(spark.read.parquet(f"{root}/file_lines.parquet"), f"{tmp_path}/fleet")
    again = logs.web_requests_of_day(spark, root, dt.date(2026, 5, 5), f"{tmp_path}/fleet")
    assert {r.file_path for r in again.select("file_path").distinct().collect()} == {"iislogs/paa-mp03/u_ex260505_2.log"}


def test_busiest_hours_and_owners(spark):
    rows = [("iislogs/mp1/a.log", ip, t and at(t)) for ip, t in [
        ("1.1.1.1", "2026-05-01 10:59:59"), ("1.1.1.1", "2026-05-01 10:00:00"), ("1.1.1.1", "2026-05-01 08:00:00"), ("1.1.1.1", "2026-05-01 08:10:00"),
        ("1.1.1.1", None), ("1.1.1.1", None), ("1.1.1.1", None), ("2.2.2.2", None), (None, "2026-05-01 08:00:00")]]
    devices = spark.createDataFrame([(9, ["1.1.1.1", "1.1.1.1"]), (3, ["1.1.1.1", "3.3.3.3"])], "machine_id long, ip_addresses array<string>")
    got = client_request_load(spark.createDataFrame(rows, "file_path string, c_ip string, ts timestamp_ntz"), devices).collect()
    assert {r.c_ip: tuple(r)[2:] for r in got} == {"1.1.1.1": (7, at("2026-05-01 08:00:00"), 2, [3, 9]), "2.2.2.2": (1, None, 0, [])}


def test_timeline_is_sorted_and_splits_a_busy_host(spark):
    records = spark.createDataFrame([(" h1 ", at("2026-05-01 00:00:00") + dt.timedelta(minutes=i), 1, "m") for i in range(4000)], "host string, ts timestamp_ntz, severity int, message string")
    root = data_dir("sf0.01")
    tables = [spark.read.parquet(f"{root}/{t}.parquet").limit(0) for t in ("status_messages", "state_messages", "deployment_results", "devices")]
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = host_event_timeline(records, *tables).withColumn("part", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert [r.event_time for r in rows] == sorted(r.event_time for r in rows) and {r.host for r in rows} == {"H1"}
    assert len({r.part for r in rows}) > 4
