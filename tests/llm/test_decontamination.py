"""Leaked passages against a comparison of every window with every item."""

import random
from collections import Counter

import pytest

from fleetscope.llm.decontamination import contaminated_passages, remove_contaminated_documents

STRIP = ".,;:!?\"'()[]\t\r\f"


def words(text):
    return [w for w in (x.strip(STRIP) for x in (text or "").lower().replace("\n", " ").replace("\t", " ").split(" ")) if w]


def shingles(w):
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)}


def windows(text, size):
    """Start and words of all windows of a text; at its ends, they hold what is left of them."""
    return {(max(0, i), len(text[max(0, i) : i + size])): text[max(0, i) : i + size] for i in range(5 - size, len(text) - 4)}.items()


def brute_force(docs, items):
    parts = {i: words(t) for i, t in items if len(words(t)) >= 5}
    often = Counter(s for w in parts.values() for s in shingles(w))
    out = {}
    for d, text in docs:
        w = words(text)
        for i, item in parts.items():
            mine = shingles(item)
            for _, part in windows(w, len(item)):
                window = shingles(part)
                score = sum(1 / often[s] for s in mine & window) / (sum(1 / often[s] for s in mine) + len(window - mine))
                if score >= 0.8:
                    out[d, i] = max(out.get((d, i), 0), score)
    return out


def test_same_as_comparing_all_windows(spark):
    rng = random.Random(11)
    make = lambda n: [f"w{rng.randrange(400)}" for _ in range(n)]
    items = [(i, make(rng.randrange(16, 60))) for i in range(20)]
    items += [(20, items[0][1]), (21, items[1][1][:12] + make(10)), (22, make(4)), (23, [])]
    docs = []
    for d in range(150):
        text, item = make(rng.randrange(0, 150)), list(rng.choice(items)[1])
        kind = d % 5
        if kind == 1 and item:
            item[rng.choice([0, -1, len(item) // 2])] = "changed"
        if kind == 2:
            item = item[2:]
        if kind == 3:
            item.insert(len(item) // 2, "more")
        at = rng.randrange(len(text) + 1)
        docs.append((d, " ".join(text[:at] + ([] if kind == 4 else [w.upper() + "," for w in item]) + text[at:]).replace(" w7 ", "\nw7 ")))
    items = [(i, " ".join(w)) for i, w in items] + [(24, None)]
    docs += [(900, None), (901, ""), (902, items[3][1])]
    frame = spark.createDataFrame([(*r, 1, "x") for r in [*docs, docs[1], (None, items[3][1])]], "doc_id long, text string, start int, item_id string")
    benchmark = spark.createDataFrame([*items, items[2]], "item_id long, text string")
    found = {}
    for r in contaminated_passages(frame, benchmark).collect():
        found[r["doc_id"], r["item_id"]] = max(found.get((r["doc_id"], r["item_id"]), 0), r["similarity"])
    expected = brute_force(docs, items)
    assert found.keys() == expected.keys()
    assert all(v == pytest.approx(expected[k]) for k, v in found.items())
    kept = remove_contaminated_documents(frame, benchmark)
    assert kept.columns == frame.columns and {r["doc_id"] for r in kept.collect()} == {d for d, _ in docs} - {d for d, _ in found} | {None}


def test_every_window_is_compared(spark):
    rng = random.Random(4)
    make = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    items = [make(38) for _ in range(60)] + [make(120), "a b c a b c a b c a b c d e f g".split()]
    docs = [make(9) + item[:35] + make(12) for item in items[:60]]
    # Two words inserted at the thirds leave no long run in place.
    docs += [make(3) + items[60][:40] + ["x"] + items[60][40:80] + ["y"] + items[60][80:] + make(3), ["a", "b", "c"] * 4 + items[61] + make(20), items[5], items[5][:35]]
    of = lambda name, rows: spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(rows)], f"{name} long, text string")
    found = contaminated_passages(of("doc_id", docs), of("item_id", items)).collect()
    often = Counter(s for w in items for s in shingles(w))
    expected = {}
    for d, words_of in enumerate(docs):
        for i, item in enumerate(items):
            mine = shingles(item)
            for at, part in windows(words_of, len(item)):
                window = shingles(part)
                score = sum(1 / often[s] for s in mine & window) / (sum(1 / often[s] for s in mine) + len(window - mine))
                if score >= 0.8:
                    expected[d, i, *at] = score
    scores = {(r["doc_id"], r["item_id"], r["start"], r["size"]): r["similarity"] for r in found}
    assert len(scores) == len(found)
    assert scores.keys() ^ expected.keys() == set() and scores == pytest.approx(expected)
    assert {d for d, *_ in expected} == set(range(64))


def test_texts_that_begin_or_end_within_an_item(spark):
    item, other = [f"w{i}" for i in range(200)], [f"o{i}" for i in range(300)]
    # Two words inserted at the thirds leave no long run in place.
    changed = [*item[:65], "x", *item[65:130], "y", *item[130:]]
    docs = [other + changed[:-14], changed[14:] + other, changed[10:-10], other + changed[:60]]
    frame = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(docs)], "doc_id long, text string")
    found = contaminated_passages(frame, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert {r["doc_id"] for r in found} == {0, 1, 2}


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert remove_contaminated_documents(docs, none).count() == 1
    assert contaminated_passages(docs.limit(0), none).count() == 0
