"""Classes and links against comparing all pairs of documents."""

import random
from collections import defaultdict

import pytest

from fleetscope.llm import similarity_join
from fleetscope.llm.similarity_join import fewest_matches, near_duplicates, one_of_each_class


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def rows_with_groups():
    """Texts made up for the test: groups of near copies, exact copies, short, empty and null texts."""
    rng = random.Random(3)
    make = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    texts = []
    for size in [1] * 30 + [2] * 10 + [3] * 5 + [12, 40]:
        base = make(rng.randrange(60, 300))
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randrange(0, 3)):
                copy[rng.randrange(len(copy))] = make(1)[0]
            texts.append(" ".join(copy))
    texts += [texts[40], texts[40].replace(" ", "\n"), "one two", "one  two", "one three", "", None, None]
    rng.shuffle(texts)
    return list(enumerate(texts, 10))


@pytest.mark.parametrize(("all_pairs_up_to", "hubs", "block_texts"), [(1000, 4, 2048), (4, 4, 2048), (2, 1, 7)])
def test_same_as_all_pairs(spark, monkeypatch, all_pairs_up_to, hubs, block_texts):
    monkeypatch.setattr(similarity_join, "ALL_PAIRS_UP_TO", all_pairs_up_to)
    monkeypatch.setattr(similarity_join, "HUBS", hubs)
    monkeypatch.setattr(similarity_join, "BLOCK_TEXTS", block_texts)
    rows = rows_with_groups()
    sets = {i: shingles(t) for i, t in rows}
    texts = {i: tuple((t or "").split()) for i, t in rows}
    group, links = {i: i for i, _ in rows}, defaultdict(set)
    for i, a in sets.items():
        for j, b in sets.items():
            if i != j and a and b and len(a & b) >= 0.8 * len(a | b):
                group.update(dict.fromkeys([k for k, v in group.items() if v in (group[i], group[j])], min(group[i], group[j])))
                if texts[i] != texts[j]:
                    links[i].add(texts[j])
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, class_id int, signature string")
    found = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    assert {i: r["class_id"] for i, r in found.items()} == group
    assert {i: r["n_links"] for i, r in found.items()} == {i: len(links[i]) for i in found}
    assert {i: r["n_copies"] for i, r in found.items()} == {i: sum(bool(t) and t == u for u in texts.values()) or 1 for i, t in texts.items()}
    kept = one_of_each_class(docs.union(spark.createDataFrame([(None, "x y", 0, "x")], docs.schema)))
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(group.values()) | {None}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_fewest_matches_follow_the_posterior():
    counts = fewest_matches(0.8, 1e-4)
    assert counts == sorted(counts) and all(m < 0.8 * n for m, n in zip(counts, range(12, 121, 12)))
