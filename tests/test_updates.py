import datetime as dt

import pytest

from fleetscope.jobs import updates as uj
from fleetscope.operators import updates as upd
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (uj.update_counts, uj.UPDATE_COUNTS_SQL),
    (uj.superseded_decline_candidates, uj.SUPERSEDED_DECLINE_CANDIDATES_SQL),
    (uj.decline_superseded, uj.DECLINE_SUPERSEDED_SQL),
    (uj.blocked_deletions, uj.BLOCKED_DELETIONS_SQL),
    (uj.prerequisite_closure, uj.PREREQUISITE_CLOSURE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, sf):
    root = data_dir(sf)
    assert_same(job(spark, root), root, sql)


REV_SCHEMA = (
    "revision_id long, local_update_id long, update_id string, title string, update_type string, "
    "explicitly_deployable boolean, is_latest_revision boolean, is_superseded boolean, declined boolean, "
    "is_locally_published boolean, is_obsolete boolean, creation_date timestamp_ntz, "
    "details_creation_date timestamp_ntz, bundled_revision_ids array<long>, prerequisite_revision_ids array<long>"
)


def _rev(rid, uid, bundled=(), prereq=(), obsolete=False, deployable=True, declined=False, utype="Software", local=False):
    t = dt.datetime(2026, 1, 1)
    return (rid, uid, f"G{uid}", f"t{uid}", utype, deployable, True, False, declined, local, obsolete, t, t, list(bundled), list(prereq))


def _sequential_model(revs, target):
    """Brute-force single-target deletion as a descending cursor over the candidate list."""
    by_id = {r[0]: r for r in revs}
    edges = [(r[0], c) for r in revs for c in list(r[13]) + list(r[14])]
    own = [r[0] for r in revs if r[1] == target]
    if any(c in own for _, c in edges):
        return set()
    cands = set(own)
    for p, c in [(r[0], c) for r in revs for c in r[13]]:
        if p in own and c in by_id and not by_id[c][5]:
            cands.add(c)
    for rid in sorted(cands, reverse=True):
        if any(c == rid and p not in cands for p, c in edges):
            cands.discard(rid)
    return cands


def test_deletion_plan_matches_sequential_model(spark):
    # Invented catalogue: update 1 bundles non-deployable 11 and 12; 12 is also required by update 3's revision.
    revs = [
        _rev(10, 1, bundled=[11, 12], obsolete=True),
        _rev(11, 2, deployable=False, prereq=[5]),
        _rev(12, 4, deployable=False),
        _rev(30, 3, prereq=[12]),
        _rev(5, 6, deployable=False),
        _rev(40, 7, obsolete=True),
        _rev(41, 7, obsolete=True),
        _rev(50, 8, obsolete=True),
        _rev(51, 9, prereq=[50]),
    ]
    df = spark.createDataFrame(revs, REV_SCHEMA)
    plan = upd.plan_update_deletion(df, upd.obsolete_targets(df))
    got = {r.revision_id for r in plan.collect()}
    want = set()
    for target in (1, 7, 8):
        want |= _sequential_model(revs, target)
    assert got == want == {10, 11, 40, 41}


def test_purge_repeats_until_stable(spark):
    # Invented chain: obsolete update 2 blocks obsolete update 1 until it is purged itself.
    revs = [_rev(1, 1, obsolete=True), _rev(2, 2, prereq=[1], obsolete=True), _rev(3, 3)]
    df = spark.createDataFrame(revs, REV_SCHEMA)
    after, deleted = upd.purge_obsolete(df)
    assert sorted(r.revision_id for r in after.collect()) == [3]
    assert sorted((r.revision_id, r.round) for r in deleted.collect()) == [(1, 2), (2, 1)]


def test_age_limit_is_validated(spark):
    df = spark.createDataFrame([_rev(1, 1)], REV_SCHEMA)
    for bad in (0, 100, "30", 30.0):
        with pytest.raises(ValueError):
            upd.superseded_candidates(df, dt.datetime(2026, 9, 1), bad)


def test_decline_by_id_is_case_and_blank_insensitive(spark):
    df = spark.createDataFrame([_rev(1, 1), _rev(2, 2)], REV_SCHEMA)
    out = upd.decline_updates(df, ["  g1 ", "unknown"])
    assert {(r.revision_id, r.declined) for r in out.collect()} == {(1, True), (2, False)}
    twice = upd.decline_updates(out, ["  g1 ", "unknown"])
    assert {(r.revision_id, r.declined) for r in twice.collect()} == {(1, True), (2, False)}


def test_sync_history_purge_keeps_null_rows(spark):
    ev = spark.createDataFrame(
        [(2, 381), (2, 100), (1, 381), (None, 381), (2, None)], "event_namespace_id int, event_id int"
    )
    kept = upd.purge_sync_history(ev)
    assert sorted(kept.collect(), key=str) == sorted(
        [r for r in ev.collect() if not (r[0] == 2 and r[1] == 381)], key=str
    )


def test_maintenance_job_conserves_counts(spark):
    from fleetscope.plans.catalogue_maintenance import update_catalogue_maintenance

    counts = {r.stage: r for r in update_catalogue_maintenance(spark, data_dir("sf0.01")).collect()}
    assert counts["after"].total <= counts["before"].total
    assert counts["after"].obsolete <= counts["before"].obsolete


def _pooled_model(rows, target_flag):
    """Plain-Python fixed point of the pooled purge over catalogue rows (dicts)."""
    current = {r["revision_id"]: r for r in rows}
    rounds = []
    while True:
        edges = [(rid, c, "bundle") for rid, r in current.items() for c in (r["bundled_revision_ids"] or []) if c is not None]
        edges += [(rid, c, "prereq") for rid, r in current.items() for c in (r["prerequisite_revision_ids"] or []) if c is not None]
        pointed = {c for _, c, _ in edges}
        targets = {r["local_update_id"] for r in current.values() if r[target_flag]}
        own = {}
        for rid, r in current.items():
            own.setdefault(r["local_update_id"], set()).add(rid)
        unblocked = [t for t in targets if not (own[t] & pointed)]
        own_ids = set().union(*[own[t] for t in unblocked]) if unblocked else set()
        cands = set(own_ids)
        for p, c, k in edges:
            if k == "bundle" and p in own_ids and c in current and not current[c]["explicitly_deployable"]:
                cands.add(c)
        if any(current[r]["is_locally_published"] for r in own_ids):
            for _, c, k in edges:
                if k == "prereq" and c in current and current[c]["is_locally_published"] and current[c]["update_type"] == "Category":
                    cands.add(c)
        spared = {c for p, c, _ in edges if c in cands and p not in cands}
        grew = True
        while grew:
            grew = False
            for p, c, _ in edges:
                if p in spared and p in cands and c in cands and p > c and c not in spared:
                    spared.add(c)
                    grew = True
        doomed = cands - spared
        doomed &= set(current)
        if not doomed:
            return set(current), rounds
        rounds.append(doomed)
        for rid in doomed:
            del current[rid]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("flag,purge", [("is_obsolete", upd.purge_obsolete), ("declined", upd.purge_declined)])
def test_purge_matches_plain_python_model(spark, sf, flag, purge):
    revisions = spark.read.parquet(f"{data_dir(sf)}/update_revisions.parquet")
    rows = [r.asDict() for r in revisions.collect()]
    want_left, want_rounds = _pooled_model(rows, flag)
    after, deleted = purge(revisions)
    assert {r.revision_id for r in after.collect()} == want_left
    got_rounds = {}
    for r in deleted.collect():
        got_rounds.setdefault(r.round, set()).add(r.revision_id)
    assert [got_rounds[k] for k in sorted(got_rounds)] == want_rounds


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_maintenance_after_counts_match_python_model(spark, sf):
    from fleetscope.jobs.settings import AS_OF
    from fleetscope.plans.catalogue_maintenance import run_maintenance

    revisions = spark.read.parquet(f"{data_dir(sf)}/update_revisions.parquet")
    rows = [r.asDict() for r in revisions.collect()]
    cutoff = AS_OF - dt.timedelta(days=30)
    hit = {r["local_update_id"] for r in rows if r["is_latest_revision"] and r["is_superseded"] and not r["declined"] and r["creation_date"] < cutoff}
    for r in rows:
        r["declined"] = r["declined"] or r["local_update_id"] in hit
    left, _ = _pooled_model(rows, "is_obsolete")
    rows = [r for r in rows if r["revision_id"] in left]
    left, _ = _pooled_model(rows, "declined")
    final = {}
    for r in rows:
        if r["revision_id"] in left:
            f = final.setdefault(r["local_update_id"], [False, False, False])
            f[0] |= r["declined"]
            f[1] |= r["is_superseded"]
            f[2] |= r["is_obsolete"]
    want = (
        len(final), sum(not d for d, _, _ in final.values()), sum(s for _, s, _ in final.values()),
        sum(s and not d for d, s, _ in final.values()), sum(d for d, _, _ in final.values()),
        sum(s and d for d, s, _ in final.values()), sum(o for _, _, o in final.values()),
    )
    _, counts, _ = run_maintenance(revisions, AS_OF, 30)
    after = counts.filter("stage = 'after'").collect()[0]
    assert tuple(after[1:]) == want


def test_survivors_do_not_name_deleted_revisions(spark):
    from fleetscope.operators.updates import without_edges_to

    schema = "revision_id long, title string, bundled_revision_ids array<long>, prerequisite_revision_ids array<long>"
    kept = spark.createDataFrame([(5, "a", [8, 6], [8]), (6, None, [], [7])], schema)
    found = without_edges_to(kept, spark.createDataFrame([(8,), (9,)], "revision_id long"))
    assert found.columns == kept.columns
    assert [tuple(r) for r in found.orderBy("revision_id").collect()] == [(5, "a", [6], []), (6, None, [], [7])]
