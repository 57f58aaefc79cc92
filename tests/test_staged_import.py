"""Import of staged devices, and versions of the fleet that later runs start from."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetscope.jobs import collections as cj
from fleetscope.operators.staged_imports import import_staged, judge_requests
from fleetscope.plans import device_import
from fleetscope.plans.staged_import import COLLECTION_IMPORT_RUN_SQL, collection_import_run
from fleetscope.sources.versions import VersionedFleet
from tests.conftest import data_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_outcomes_match_sql(spark, sf):
    assert_same(collection_import_run(spark, data_dir(sf)), data_dir(sf), COLLECTION_IMPORT_RUN_SQL)


def mac(n):
    return f"02:00:00:00:00:{n:02X}"


DEVICES = [
    (1, "PC1 ", [mac(1)]), (2, "pc2", [mac(2)]), (2001, "PC2", None), (2002, "pc3", [mac(3)]), (5, None, [mac(5)]), (6, "PC6", [mac(6)]), (7, "pc6", [mac(6)]),
]
COLLECTIONS = [("PAA1", "Pilot"), ("PAA2", "Twice"), ("PAA3", "twice "), ("PBB1", "Pilot"), ("PAA4", "Rest")]
RULES = [("PAA1", "direct", "PC1", 1, None), ("PAA4", "direct", "PC2", 2001, None), ("PAA4", "include", None, None, "PAA1")]
REQUESTS = [
    (1, " pc1", mac(1).lower(), "PAA", "pilot", "existing", "PAA1"),
    (2, "PC2", f" {mac(99)} ", "PBB", "Pilot", "replaced", "PBB1"),
    (3, "PC3", mac(1), "PAA", "Pilot", "replaced", "PAA1"),  # being replaced comes before the conflict
    (4, "PC4", mac(4), "PAA", "Rest", "new", "PAA4"),
    (5, "pc4 ", mac(44), "PAA", "Rest", "new", "PAA4"),
    (6, "PC7", mac(5), "PAA", "Pilot", "mac_conflict", "PAA1"),
    (7, "PC1", mac(2), "PAA", "Pilot", "mac_conflict", "PAA1"),
    (8, "PC6", mac(6), "PAA", "Pilot", "existing", "PAA1"),
    (9, "PC8", mac(8), "PAA", "Twice", "no_collection", None),
    (10, "PC8", mac(8), "PCC", "Pilot", "no_collection", None),
    (11, "  ", mac(8), "PAA", "Pilot", "invalid", "PAA1"),
    (12, "PC8", "02:00", "PAA", None, "invalid", None),
    (13, None, None, "PAA", "Pilot", "invalid", "PAA1"),
]


def test_run_on_hand_made_rows(spark):
    devices = spark.createDataFrame(DEVICES, "machine_id long, name string, mac_addresses array<string>")
    collections = spark.createDataFrame(COLLECTIONS, "collection_id string, name string")
    rules = spark.createDataFrame(RULES, "collection_id string, rule_type string, rule_name string, resource_id long, ref_collection_id string")
    requests = spark.createDataFrame([r[:5] for r in REQUESTS], "request_id long, computer_name string, mac string, site_code string, collection_name string")
    judged = judge_requests(requests, devices, collections)
    assert {r.request_id: (r.outcome, r.collection_id) for r in judged.collect()} == {r[0]: r[5:] for r in REQUESTS}

    after, new_rules = import_staged(judged, devices, rules, 3000)
    rows = {r.machine_id: (r.name, r.mac_addresses) for r in after.collect()}
    fresh = {name: (i, macs) for i, (name, macs) in rows.items() if i >= 3000}
    assert set(rows) == {1, 2, 5, 6, 7} | {i for i, _ in fresh.values()}
    assert {name: macs for name, (_, macs) in fresh.items()} == {"PC3": [mac(1)], "PC4": [mac(4)]}
    direct = Counter((r.collection_id, r.resource_id) for r in new_rules.collect() if r.rule_type == "direct")
    assert direct == Counter({("PAA1", 1), ("PBB1", 2), ("PAA1", fresh["PC3"][0]), ("PAA4", fresh["PC4"][0]), ("PAA1", 6), ("PAA1", 7)})
    assert new_rules.filter("rule_type = 'include'").count() == 1

    again, same_rules = import_staged(judge_requests(requests, after, collections), after, new_rules, 4000)
    assert sorted(map(str, again.select(after.columns).collect())) == sorted(map(str, after.collect()))
    assert sorted(map(str, same_rules.select(new_rules.columns).collect())) == sorted(map(str, new_rules.collect()))


def test_runs_continue_from_the_written_version(spark, tmp_path):
    root, store = data_dir("sf0.01"), f"{tmp_path}/store"
    first = {r.outcome: r["count"] for r in collection_import_run(spark, root, store).groupBy("outcome").count().collect()}
    one = VersionedFleet(spark, root, store)
    second = {r.outcome: r["count"] for r in collection_import_run(spark, root, store).groupBy("outcome").count().collect()}
    two = VersionedFleet(spark, root, store)
    assert (one.version, two.version) == (1, 2)
    assert first["new"] and "new" not in second and "replaced" not in second
    for table in ("devices", "collection_rules"):
        count = lambda fleet: getattr(fleet, table).groupBy(*getattr(fleet, table).columns).count()
        assert count(one).exceptAll(count(two)).isEmpty() and count(two).exceptAll(count(one)).isEmpty()


def test_membership_jobs_read_each_others_versions(spark, tmp_path):
    root, store = data_dir("sf0.01"), f"{tmp_path}/store"
    added = cj.add_direct_memberships(spark, root, store)
    again = cj.add_direct_memberships(spark, root, store)
    assert sorted(map(str, added.collect())) == sorted(map(str, again.collect()))
    left = cj.remove_direct_memberships(spark, root, store)
    assert left.count() < added.count()
    device_import.device_import_run(spark, root, store)
    fleet = VersionedFleet(spark, root, store)
    assert fleet.version == 4 and set(fleet.tables) == {"devices", "collection_rules"}
    assert fleet.collection_rules.filter("rule_type = 'direct'").count() >= left.count()
    landed = VersionedFleet(spark, root)
    assert landed.collection_rules.filter("rule_type <> 'direct'").count() == fleet.collection_rules.filter(F.col("rule_type") != "direct").count()
