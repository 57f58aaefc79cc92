"""Silent clients, spread of deployments and kinds of log errors: against SQL and on hand-made rows."""

import datetime as dt

import pytest

from fleetscope.jobs import activity, deployments, logs
from fleetscope.operators.activity import client_activity
from fleetscope.operators.deployments import rollout_progress
from fleetscope.operators.logs import error_patterns
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (activity.client_activity_audit, activity.CLIENT_ACTIVITY_AUDIT_SQL),
    (deployments.deployment_rollout_progress, deployments.DEPLOYMENT_ROLLOUT_PROGRESS_SQL),
    (logs.client_log_error_patterns, logs.CLIENT_LOG_ERROR_PATTERNS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, sf):
    assert_same(job(spark, data_dir(sf)), data_dir(sf), sql)


def test_error_patterns(spark):
    at = dt.datetime(2026, 5, 1)
    messages = [
        " Job {0A1B2C3D-0000-1111-2222-0123456789ab} failed, error 0x80240022 after 12 s", "Job {ffffffff-0000-1111-2222-0123456789AB}  failed,\n error 0x80240022 after 7 s ",
        "Job {ffffffff-0000-1111-2222-0123456789AB} failed, error 0X8024 after 7 s", "10x5 0xg 0x1Fz9", "a" * 50_000 + "1",
    ]
    rows = [("Agent", m, f"h{i}", 3, at if i else None) for i, m in enumerate(messages)] + [("Agent", "fine 1", "h", 1, at)]
    got = error_patterns(spark.createDataFrame(rows, "component string, message string, host string, severity int, ts timestamp_ntz")).collect()
    assert {r.pattern: (r.records, r.hosts, r.first_seen) for r in got} == {
        "Job {#} failed, error 0x80240022 after # s": (2, 2, at), "Job {#} failed, error 0X8024 after # s": (1, 1, at),
        "#x# #xg 0x1Fz#": (1, 1, at), "a" * 50_000 + "#": (1, 1, at),
    }


def test_rollout_progress(spark):
    day = lambda d: dt.datetime(2026, 5, d, 23, 59)
    rows = [(1, 1, 1000, day(3)), (1, 1, 1999, day(2)), (1, 1, 1999, day(2)), (1, 2, 1001, day(4)), (1, 3, 2000, day(1)), (1, 4, 1000, None), (2, 1, 5000, day(1)), (1, 5, None, None)]
    got = rollout_progress(spark.createDataFrame(rows, "assignment_id long, machine_id long, enforcement_state int, last_compliance_time timestamp_ntz"))
    assert sorted(map(tuple, got.collect())) == [(1, dt.date(2026, 5, 2), 1, 1, 5, 0.2), (1, dt.date(2026, 5, 4), 1, 2, 5, 0.4)]


def test_last_sign_of_life(spark):
    as_of, old = dt.datetime(2026, 9, 1), dt.datetime(2026, 8, 25)
    devices = spark.createDataFrame([(1, "A", 1, old), (2, None, None, None), (3, "C", 0, as_of + dt.timedelta(seconds=1)), (4, "D", 1, None)], "machine_id long, name string, active int, ad_last_logon timestamp_ntz")
    seen = lambda name, *rows: spark.createDataFrame(list(rows), f"machine_id long, {name} timestamp_ntz")
    rest = seen("collected_at", (1, old), (9, as_of)), seen("message_time", (4, old - dt.timedelta(seconds=1))), seen("last_compliance_time", (3, None), (4, None))
    assert sorted(map(tuple, client_activity(devices, *rest, as_of, 7).collect())) == [
        (1, "A", 1, old, "logon", False), (2, None, None, None, None, True), (3, "C", 0, None, None, True), (4, "D", 1, old - dt.timedelta(seconds=1), "state", True),
    ]
