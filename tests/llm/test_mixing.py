"""Budgets against a plain water-filling, and the selected rows against their budgets."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetscope.llm.mixing import leaf_budgets, mix_documents

WEIGHTS = {"domain": {"a": 3}, "lang": {"en": 4, "fr": 0.5}}
LEVELS = ["domain", "lang", "source"]


def split(budget, children):
    """Shares of (room, weight) children, by filling the fullest first."""
    part, left = {}, dict(children)
    while left:
        even = budget / sum(w for _, w in left.values())
        full = {k for k, (room, w) in left.items() if room <= even * w}
        for k in full or left:
            part[k] = left[k][0] if full else even * left[k][1]
        budget -= sum(part[k] for k in full)
        left = {k: v for k, v in left.items() if k not in full} if full else {}
    return part


def by_hand(leaves, budget, epochs, depth=0, path=()):
    if depth == len(LEVELS):
        return {path: budget}
    room = Counter()
    for leaf, tokens in leaves.items():
        if leaf[:depth] == path:
            room[leaf[depth]] += tokens * epochs
    weight = WEIGHTS.get(LEVELS[depth], {})
    out = {}
    for name, part in split(budget, {k: (r, weight.get(k, 1)) for k, r in room.items()}).items():
        out |= by_hand(leaves, part, epochs, depth + 1, (*path, name))
    return out


LEAVES = {("a", "en", "s1"): 100, ("a", "en", "s2"): 5000, ("a", "fr", "s1"): 40, ("b", "en", "s1"): 10, ("b", "de", ""): 7, ("c", "de", "s3"): 900}


@pytest.mark.parametrize("share", [0.1, 0.5, 1.0, 1.9, 5.0])
def test_budgets(spark, share):
    leaves = spark.createDataFrame([(*k, v) for k, v in LEAVES.items()], "domain string, lang string, source string, tokens long")
    found = {tuple(r[c] for c in LEVELS): r["budget"] for r in leaf_budgets(leaves, LEVELS, WEIGHTS, share, 2).collect()}
    assert found == pytest.approx(by_hand(LEAVES, share * sum(LEAVES.values()), 2))


def test_selection_fills_each_budget(spark):
    rows = [(i, *leaf, 1 + i % 9, "old") for i, leaf in enumerate([*LEAVES] * 300)] + [(9000, None, None, None, 5, "old"), (9001, "a", "en", "s1", None, "old"), (9002, "a", "en", "s1", 0, "old")]
    docs = spark.createDataFrame(rows, "doc_id long, domain string, lang string, source string, size int, epoch string")
    supply = Counter()
    for r in rows:
        supply[tuple(x or "" for x in r[1:4])] += r[4] or 0
    found = mix_documents(docs, LEVELS, F.col("size"), WEIGHTS, share=0.9, epochs=2).collect()
    taken, times = Counter(), defaultdict(list)
    for r in found:
        taken[tuple(r[c] or "" for c in LEVELS)] += r["n_tokens"]
        times[r["doc_id"]].append(r["epoch"])
    budgets = by_hand(supply, 0.9 * sum(supply.values()), 2)
    assert all(0 <= budget - taken[leaf] < 9.001 for leaf, budget in budgets.items())
    assert all(sorted(epochs) == list(range(len(epochs))) for epochs in times.values())
    assert not {9001, 9002} & times.keys()
    again = mix_documents(docs.repartition(5), LEVELS, F.col("size"), WEIGHTS, share=0.9, epochs=2).collect()
    assert sorted(again, key=str) == sorted(found, key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, domain string, lang string, source string, size int")
    assert mix_documents(docs, LEVELS, F.col("size")).count() == 0
