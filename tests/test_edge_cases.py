"""Hand-computed cases for rules whose results are easy to get subtly wrong."""

import datetime as dt
import json

from pyspark.sql import functions as F

from fleetscope.operators import collections as col
from fleetscope.operators import compliance as cp
from fleetscope.operators import imports as imp
from fleetscope.operators import inventory as inv
from fleetscope.operators.health import clients_per_management_point
from fleetscope.plans.readiness import hardware_readiness
from fleetscope.sources.versions import with_direct_rules

SNAP = "machine_id long, namespace string, class_name string, collected_at timestamp_ntz, properties string"
T0 = dt.datetime(2026, 6, 1)


def _snaps(spark, rows):
    return spark.createDataFrame(
        [(m, "root", cls, T0 + dt.timedelta(minutes=i), json.dumps(p) if isinstance(p, dict) else p) for i, (m, cls, p) in enumerate(rows)],
        SNAP,
    )


def test_schedule_token_example(spark):
    df = _snaps(spark, [(1, "ServiceWindow", {"ServiceWindowID": "w1", "ServiceWindowType": 1, "Schedules": "14413D8020080000"}),
                        (1, "ServiceWindow", {"ServiceWindowID": "w2", "ServiceWindowType": 6, "Schedules": "14413D8020080000"}),
                        (1, "ServiceWindow", {"ServiceWindowID": "w3", "ServiceWindowType": 4, "Schedules": "NOTHEX0000000000"})])
    rows = {r.window_id: r for r in cp.maintenance_windows(df).collect()}
    assert set(rows) == {"w1", "w3"}
    w1 = rows["w1"]
    assert (w1.start, w1.duration_minutes, w1.recur_type) == (dt.datetime(2024, 3, 1, 2, 5), 240, 1)
    assert (w1.interval_minutes, w1.weekday, w1.week, w1.month_day, w1.every_n) == (None,) * 5
    assert rows["w3"].start is None and rows["w3"].duration_minutes is None
    labels = {r.window_id: r.window_type_name for r in cp.maintenance_windows(df, with_label=True).collect()}
    assert labels == {"w1": "All Deployments", "w3": "Software Updates"}


def test_working_day_names(spark):
    df = _snaps(spark, [(m, "BusinessHours", {"StartTime": 8, "EndTime": 17, "WorkingDays": wd}) for m, wd in
                        [(1, 62), (2, 65), (3, 0), (4, None), (5, 128 + 1)]])
    got = {r.machine_id: r.days for r in cp.business_hours(df).collect()}
    assert got == {1: "Monday Tuesday Wednesday Thursday Friday", 2: "Sunday Saturday", 3: "", 4: None, 5: "Sunday"}


def test_ou_and_mp_and_disk_examples(spark):
    dev = spark.createDataFrame(
        [(1, "CN=A,OU=Laptops,DC=x", "mp1"), (2, "CN=A", "MP1"), (3, "CN=A,DC", ""), (4, None, None)],
        "machine_id long, distinguished_name string, last_mp_server string",
    )
    assert {r.machine_id: r.ou for r in inv.device_ou(dev).collect()} == {1: "Laptops", 2: None, 3: None, 4: None}
    assert [(r.server, r.clients) for r in clients_per_management_point(dev).collect()] == [("MP1", 2)]
    disks = spark.createDataFrame([(1, 100, 50), (1, 300, 50), (2, 0, 0), (3, None, 5)], "machine_id long, size_mb long, free_mb long")
    got = {r.machine_id: (r.total_mb, r.free_mb, r.percent_free) for r in inv.disk_rollup(disks).collect()}
    assert got == {1: (400, 100, 25.0), 2: (0, 0, None), 3: (None, 5, None)}


def test_address_list_example(spark):
    dev = spark.createDataFrame([(1, ["192.0.2.1", "169.1.1.1", "0.0.0.0", "fe80::1"], [], None)],
                                "machine_id long, ip_addresses array<string>, ip_subnets array<string>, mac_addresses array<string>")
    r = inv.network_address_lists(dev).collect()[0]
    assert (r.ip_list, r.subnet_list, r.mac_list) == ("192.0.2.1", None, None)


def test_import_apply_and_membership_idempotence(spark):
    # Invented device records: 2000... is a discovered record sharing its name with client 1600...
    devices = spark.createDataFrame(
        [(1600, "PC01", ["02:00:00:00:00:01"]), (2000, "PC02", None), (1601, "PC03", ["02:00:00:00:00:03"]),
         (1602, "PC04", ["02:00:00:00:00:09"])],
        "machine_id long, name string, mac_addresses array<string>",
    )
    reqs = spark.createDataFrame(
        [("f", 1, "pc01", "02:00:00:00:00:99"), ("f", 2, "pc02", "02:00:00:00:00:02"), ("f", 3, "pc03", "02:00:00:00:00:09"),
         ("f", 4, "new01", "02:00:00:00:00:04")],
        "file_path string, line_no long, computer_name string, mac string",
    )
    plan = imp.plan_imports(reqs, devices)
    assert {(r.line_no, r.action) for r in plan.collect()} == {(1, "change_mac"), (2, "replace_discovered"), (3, "mac_conflict"), (4, "new")}
    after, imported = imp.apply_imports(devices, plan, 5_000_000)
    assert {r.name for r in imported.collect()} == {"PC01", "PC02", "NEW01"}
    rows = {r.name: (r.machine_id, r.mac_addresses) for r in after.collect()}
    assert rows["PC01"] == (1600, ["02:00:00:00:00:99"])
    assert rows["PC03"] == (1601, ["02:00:00:00:00:03"])
    assert 2000 not in {v[0] for v in rows.values()} and rows["PC02"][1] == ["02:00:00:00:00:02"]
    assert rows["NEW01"][0] >= 5_000_000
    colls = spark.createDataFrame(
        [("C1", [("direct", "PC01", 1600, None)])], "collection_id string, rules array<struct<rule_type string, rule_name string, resource_id long, ref_collection_id string>>"
    )
    once = col.add_memberships(colls, reqs, devices, "C1")
    rules = with_direct_rules(col.collection_rules(colls), once)
    twice = col.add_memberships(colls, reqs, devices, "C1", rules)

    def key(df):
        return sorted((r.collection_id, r.resource_id, r.rule_name) for r in df.collect())

    assert key(once) == key(twice) == [("C1", 1600, "PC01"), ("C1", 1601, "PC03"), ("C1", 2000, "PC02")]


def test_readiness_boundaries(spark):
    gib = 2**30
    probes = _snaps(spark, [
        (1, "SystemProbe", {"SystemDriveBytes": int(63.5 * gib), "TpmPresent": True, "TpmSpecVersion": "2.0, 0, 1.38", "SecureBoot": "on", "ProbeErrors": {}}),
        (2, "SystemProbe", {"SystemDriveBytes": int(64.4 * gib), "TpmPresent": True, "TpmSpecVersion": "1.2, 2, 3", "SecureBoot": "off", "ProbeErrors": {}}),
        (3, "SystemProbe", {"SystemDriveBytes": 500 * gib, "TpmPresent": True, "TpmSpecVersion": "2.0", "SecureBoot": "on", "ProbeErrors": {"Tpm": "denied"}}),
        (4, "SystemProbe", {"SystemDriveBytes": 500 * gib, "TpmPresent": True, "TpmSpecVersion": "2.0", "SecureBoot": "on", "ProbeErrors": {}}),
    ])
    memory = spark.createDataFrame([(m, 4096) for m in (1, 2, 3, 4)], "machine_id long, capacity_mb long")
    cpus = spark.createDataFrame(
        [(m, 0, "Intel(R) Core(TM) i7-7820HQ CPU @ 2.90GHz" if m == 2 else "cpu", "GenuineIntel", 4, 1001 if m != 4 else 1000, 9, 64, 6, (158 << 8) | 10, 0, None, None)
         for m in (1, 2, 3, 4)],
        "machine_id long, ordinal int, name string, manufacturer string, logical_cores int, max_clock_mhz int, architecture int, "
        "address_width int, family int, revision int, platform_id int, arm_atomics boolean, arm_register long",
    )
    devices = spark.createDataFrame([(m, 1, "Precision 5520 " if m == 2 else "x") for m in (1, 2, 3, 4, 5)], "machine_id long, client int, model string")
    got = {r.machine_id: (r.returnCode, r.returnReason) for r in hardware_readiness(probes, memory, cpus, devices).collect()}
    assert got[1] == (0, "")                       # 63.5 GiB rounds (half to even) to 64
    assert got[2] == (0, "TPM, ")                  # the named CPU in a named model passes, reason kept
    assert got[3] == (-1, "")                      # probe error: undetermined
    assert got[4] == (1, "Processor, ")            # 1000 MHz is not above 1000
    assert got[5] == (-2, "")                      # no probe at all


def test_vm_serial_prefix_and_memory_details(spark):
    dev = spark.createDataFrame([(1, "Model", "3")], "machine_id long, model string, chassis_type string")
    bios = spark.createDataFrame([(1, 10, "VMware-42 84"), (1, 11, "VMWare*")], "machine_id long, instance_key long, serial_number string")
    assert inv.classify_chassis(dev, bios).collect()[0].device_type == "Virtual Machine"
    bios2 = spark.createDataFrame([(1, 10, "VMware-42 84")], "machine_id long, instance_key long, serial_number string")
    assert inv.classify_chassis(dev, bios2).collect()[0].device_type == "Desktop"
    assert inv.classify_chassis(dev, bios2, vm_serial_prefix=True).collect()[0].device_type == "Virtual Machine"
    mem = spark.createDataFrame([(1, 8192, 8, "Samsung"), (1, 8192, 12, "Hynix"), (1, None, 8, None)],
                                "machine_id long, capacity_mb long, form_factor int, manufacturer string")
    r = inv.memory_rollup(mem, details=True).collect()[0]
    assert (r.slot_count, r.memory_mb, r.memory_text, r.form_factor, r.memory_makers) == (3, 16384, "16384 MB", 12, "Hynix/Samsung")


def test_optional_forms(spark):
    from fleetscope.operators.health import status_message_volume
    from fleetscope.operators.updates import purge_obsolete

    msgs = spark.createDataFrame([(dt.datetime(2026, 6, 1, 23, 59),), (dt.datetime(2026, 6, 2, 0, 0),), (dt.datetime(2026, 6, 3),)],
                                 "msg_time timestamp_ntz")
    assert status_message_volume(msgs, dt.date(2026, 6, 1), daily=False).collect()[0].messages == 2
    colls = spark.createDataFrame([("A", "Pilot Ring", "/", 1), ("B", "Other", "/", 2)],
                                  "collection_id string, name string, object_path string, member_count long")
    names = spark.createDataFrame([("PILOT RING  ",)], "name string")
    assert [r.collection_id for r in col.collections_by_name(colls, names).collect()] == ["A"]
    t = dt.datetime(2026, 1, 1)
    revs = spark.createDataFrame(
        [(1, 1, "G1", "t", "Software", True, True, False, False, False, False, t, t, [], []),
         (2, 2, "G2", "t", "Software", True, True, False, False, False, False, t, t, [], [])],
        "revision_id long, local_update_id long, update_id string, title string, update_type string, "
        "explicitly_deployable boolean, is_latest_revision boolean, is_superseded boolean, declined boolean, "
        "is_locally_published boolean, is_obsolete boolean, creation_date timestamp_ntz, "
        "details_creation_date timestamp_ntz, bundled_revision_ids array<long>, prerequisite_revision_ids array<long>",
    )
    listed = spark.createDataFrame([(2,)], "local_update_id long")
    after, _ = purge_obsolete(revs, listed)
    assert [r.revision_id for r in after.collect()] == [1]


def test_shortest_hops_matches_breadth_first_search(spark):
    import random

    from fleetscope.operators.graphs import shortest_hops

    rng = random.Random(7)
    for n, m in [(6, 8), (12, 20), (30, 45)]:
        edges = {(rng.randrange(n), rng.randrange(n)) for _ in range(m)}
        got = {(r.src, r.dst): r.hops for r in shortest_hops(spark.createDataFrame(sorted(edges), "src int, dst int")).collect()}
        want = {}
        for s in range(n):
            frontier, dist = {s}, 0
            seen = set()
            while frontier:
                dist += 1
                nxt = {d for (a, d) in edges if a in frontier}
                for d in nxt:
                    if (s, d) not in want:
                        want[(s, d)] = dist
                frontier = nxt - seen
                seen |= nxt
        assert got == want


def test_import_keeps_adapters_and_leaves_conflicts_out(spark):
    from fleetscope.plans.device_import import run_import

    # Devices made up for the test: 1 has two adapters, 2 and 3 share a name, 4 owns the MAC requested for that name.
    devices = spark.createDataFrame(
        [(1, "A01", ["02:00:00:00:00:01", "02:00:00:00:00:11"]), (2, "B01", ["02:00:00:00:00:02"]), (3, "B01", ["02:00:00:00:00:03"]), (4, "C01", ["02:00:00:00:00:04"]), (6_000_000, "D01", None)],
        "machine_id long, name string, mac_addresses array<string>",
    )
    plan = spark.createDataFrame(
        [("f", 1, "a01", "02:00:00:00:00:01", 1, "reinstall"), ("f", 2, "b01", "02:00:00:00:00:02", 2, "reinstall"), ("f", 3, "b01", "02:00:00:00:00:04", 3, "mac_conflict")]
        + [("f", 10 + i, f"new{i}", f"02:00:00:00:01:{i:02}", None, "new") for i in range(50)],
        "file_path string, line_no long, computer_name string, mac string, machine_id long, action string",
    )
    after, imported = imp.apply_imports(devices, plan, 5_000_000)
    rows = {r.machine_id: r for r in after.collect()}
    assert len(rows) == 55 and rows[1].mac_addresses == ["02:00:00:00:00:01", "02:00:00:00:00:11"]
    assert set(rows) == {1, 2, 3, 4, *range(6_000_000, 6_000_051)}
    assert {r.machine_id for r in imported.collect()} == set(rows) - {3, 4, 6_000_000}

    colls = spark.createDataFrame([("C1", [])], "collection_id string, rules array<struct<rule_type string, rule_name string, resource_id long, ref_collection_id string>>")
    requests = spark.createDataFrame([("f", 1, "a01", "02:00:00:00:00:01")], "file_path string, line_no long, computer_name string, mac string")
    _, _, rules = run_import(requests, devices, colls, "C1", 5_000_000)
    assert [tuple(r) for r in rules.select("collection_id", "resource_id", "rule_name").collect()] == [("C1", 1, "A01")]
