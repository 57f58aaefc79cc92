"""Members of collections against a recursive walk in plain Python, on the given tables and on random graphs."""

import random

import pytest

from fleetscope.jobs.collections import collection_members as members_job
from fleetscope.operators.membership import collection_members
from fleetscope.sources.tables import Fleet
from tests.conftest import data_dir

SCHEMA = "collection_id string, limit_to_collection_id string, rules array<struct<rule_type: string, resource_id: bigint, ref_collection_id: string>>"


def by_hand(collections, machines):
    """collections: id -> (limit, rules); returns members with their direct flag, and circular ids."""
    known = {c: x for c, x in collections.items() if not c.startswith("GLB")}
    rules = lambda c, kind: {r[2] for r in known[c][1] if r[0] == kind and r[2] in known}
    limit = lambda c: {known[c][0]} & known.keys()
    below = lambda c: rules(c, "include") | rules(c, "exclude") | limit(c)

    def circular(c):
        seen, todo = set(), below(c)
        while todo:
            seen |= todo
            todo = {y for x in todo for y in below(x)} - seen
        return c in seen

    loops = {c for c in known if circular(c)}

    def members(c):
        if c in loops:
            return set()
        found = {r[1] for r in known[c][1] if r[0] == "direct"} & machines
        found = found.union(*map(members, rules(c, "include"))).difference(*map(members, rules(c, "exclude")))
        return found.intersection(*map(members, limit(c)))

    return {(c, m, ("direct", m) in {r[:2] for r in known[c][1]}) for c in known for m in members(c)}, loops


def as_dict(rows):
    return {r.collection_id: (r.limit_to_collection_id, [(x.rule_type, x.resource_id, x.ref_collection_id) for x in r.rules or []]) for r in rows}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_given_tables(spark, sf):
    f = Fleet(spark, data_dir(sf))
    expected, _ = by_hand(as_dict(f.collections.collect()), {r.machine_id for r in f.devices.collect()})
    got = [tuple(r) for r in members_job(spark, data_dir(sf)).collect()]
    assert len(got) == len(expected) and set(got) == expected


@pytest.mark.parametrize("seed", [1, 2])
def test_random_collections(spark, seed):
    rng = random.Random(seed)
    names = [f"C{i:02}" for i in range(24)] + ["GLB1"]
    rows = []
    for i, name in enumerate(names):
        ref = lambda: rng.choice([*names[: max(1, i)], *names[: max(1, i)], rng.choice(names), "none", None])
        rules = [("direct", rng.choice([None, *range(12)]), None) for _ in range(rng.randrange(9))] + [(rng.choice(["include", "include", "exclude", "query"]), None, ref()) for _ in range(rng.randrange(3))]
        rows.append((name, rng.choice([None, None, "GLB1", ref()]), rules * rng.choice([1, 2])))
    rows += [("SELF", "SELF", [("direct", 1, None)]), ("OVER", None, [("direct", 1, None), ("exclude", None, "SELF")]), ("UNDER", "SELF", [("direct", 1, None)])]
    frame = spark.createDataFrame(rows, SCHEMA)
    members, circular = collection_members(frame, spark.range(10).toDF("machine_id"))
    expected, loops = by_hand(as_dict(frame.collect()), set(range(10)))
    assert len(expected) > 10 and ("OVER", 1, True) in expected
    assert sorted(map(tuple, members.collect())) == sorted(expected) and {r[0] for r in circular.collect()} == loops
