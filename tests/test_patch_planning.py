"""Patch planning: reports against SQL, the calendar against a walk over every day."""

import calendar
import datetime as dt
import random

import pytest

from fleetscope.jobs import patch_planning as pj
from fleetscope.operators import patch_planning as pp
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [(pj.decline_impact_report, pj.DECLINE_IMPACT_REPORT_SQL), (pj.update_install_delay, pj.UPDATE_INSTALL_DELAY_SQL)]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, sf):
    assert_same(job(spark, data_dir(sf)), data_dir(sf), sql)


WINDOWS = "machine_id long, window_id string, window_type int, start timestamp_ntz, duration_minutes int, recur_type int, interval_minutes int, weekday int, week int, month_day int, every_n int"
BEGIN, END = dt.datetime(2026, 9, 1), dt.datetime(2026, 10, 1)


def occurrences(start, recur, interval, weekday, week, month_day, every_n):
    """Starts in the period, found by looking at every day since the window's start."""
    if start is None:
        return []
    found, every = [], every_n or 1
    if recur == 1 or (recur == 2 and interval == 0):
        found = [start]
    elif recur == 2:
        found = [start + dt.timedelta(minutes=interval * i) for i in range(int((END - start).total_seconds() // 60 // interval) + 1)] if END > start else []
    first = None
    for i in range((END - start).days + 2):
        day = start + dt.timedelta(days=i)
        months = (day.year - start.year) * 12 + day.month - start.month
        length = calendar.monthrange(day.year, day.month)[1]
        right_day = day.isoweekday() % 7 + 1 == weekday
        if recur == 3 and right_day:
            first = first or day
            if (day - first).days % (7 * every) == 0:
                found.append(day)
        elif recur == 4 and right_day and months % every == 0 and (day.day > length - 7 if week == 5 else 1 <= week <= 4 and (day.day - 1) // 7 == week - 1):
            found.append(day)
        elif recur == 5 and months % every == 0 and day.day == (month_day or length):
            found.append(day)
    return [t for t in found if BEGIN <= t < END]


def test_calendar_matches_a_walk_over_days(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        start = BEGIN + dt.timedelta(minutes=rng.randrange(-60 * 24 * rng.choice([5, 60, 900]), 60 * 24 * 40))
        recur = rng.randrange(0, 7)
        rows.append((i, "w", 1, start if i % 50 else None, rng.choice([0, 90, 1500]), recur, rng.choice([0, 7, 600, 2880]), rng.randrange(0, 8), rng.randrange(0, 8), rng.choice([0, 1, 15, 29, 30, 31]), rng.randrange(0, 5)))
    got = pp.maintenance_calendar(spark.createDataFrame(rows, WINDOWS), BEGIN, END).collect()
    want = {(r[0], t, t + dt.timedelta(minutes=r[4])) for r in rows for t in occurrences(r[3], *r[5:])}
    assert {(r.machine_id, r.start_time, r.end_time) for r in got} == want
    assert len(got) == len(want) > 1000


def test_rollout_plan(spark):
    at = dt.datetime.fromisoformat
    devices = spark.createDataFrame([(1, "A", 1), (2, "B", 1), (3, "C", 0), (4, "D", 1)], "machine_id long, name string, client int")
    messages = spark.createDataFrame(
        [(m, 500, u, s, at(t)) for m, u, s, t in [(1, "U1", 2, "2026-08-01"), (1, "u1", 2, "2026-08-02"), (1, "u2", 2, "2026-08-01"), (1, "u3", 2, "2026-08-01"), (2, "u1", 2, "2026-08-01"),
                                                  (2, "u1", 3, "2026-08-02"), (3, "u1", 2, "2026-08-01"), (4, "u1", 2, "2026-08-01"), (4, "gone", 2, "2026-08-01")]],
        "machine_id long, topic_type int, topic_id string, state_id int, message_time timestamp_ntz",
    )
    revisions = spark.createDataFrame([("U1", False), ("U2", False), ("U3", True)], "update_id string, declined boolean")
    reboots = spark.createDataFrame([(1, True)], "machine_id long, reboot_pending boolean")
    disks = spark.createDataFrame([(1, 500)], "machine_id long, free_mb long")
    windows = [(1, "2026-09-03 01:00:00", "2026-09-03 02:00:00", 4), (1, "2026-09-02 01:00:00", "2026-09-02 02:00:00", 1), (1, "2026-09-02 01:00:00", "2026-09-02 03:00:00", 4), (1, "2026-09-01 01:00:00", "2026-09-01 03:00:00", 5)]
    windows = spark.createDataFrame([(m, at(a), at(b), t) for m, a, b, t in windows], "machine_id long, start_time timestamp_ntz, end_time timestamp_ntz, window_type int")
    got = {tuple(r) for r in pp.patch_rollout_plan(devices, messages, revisions, reboots, disks, windows).collect()}
    assert got == {(1, "A", 2, True, 500, at("2026-09-02 01:00:00"), at("2026-09-02 03:00:00")), (4, "D", 1, None, None, None, None)}


def test_whole_plan_is_written(spark):
    plan = pj.patch_rollout_plan(spark, data_dir("sf0.01"))
    assert plan.inputFiles() and plan.count() == plan.select("machine_id").distinct().count() > 0
