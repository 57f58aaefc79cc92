"""Repeated passages against a brute-force search over all windows."""

import hashlib
import random
import re

import numpy as np
import pytest

from fleetscope.llm import passages
from fleetscope.llm.fm_index import WaveletTree
from fleetscope.llm.substring_dedup import remove_repeated_byte_passages, remove_repeated_word_passages
from fleetscope.llm.suffix_arrays import earlier_windows, suffix_array


def brute_force(rows, window, words):
    split = (lambda t: re.findall(rb"[^\x20\x09-\x0D]+", t)) if words else (lambda t: t)
    first, out = {}, {}
    texts = [(i, split((t or "").encode())) for i, t in rows]
    cut = lambda s, a: tuple(s[a : a + window])
    for i, s in texts:
        if i is not None:
            for a in range(len(s) - window + 1):
                first[cut(s, a)] = min(i, first.get(cut(s, a), i))
    for i, s in texts:
        gone = set()
        if i is not None:
            for a in range(len(s) - window + 1):
                if first[cut(s, a)] < i:
                    gone.update(range(a, a + window))
        kept = [s[a : a + 1] if not words else s[a] for a in range(len(s)) if a not in gone]
        out.setdefault(i, []).append((len(s), len(gone), hashlib.sha256((b" " if words else b"").join(kept)).hexdigest()))
    return {k: sorted(v) for k, v in out.items()}


def rows_with_copies(seed):
    """Texts made up for the test: exact and near copies, shared passages, odd characters, empty and null texts."""
    rng = random.Random(seed)
    vocabulary = ["to", "the", "of", "naïve", "x\x00y", "日本語", "a", "b-c", "tion", "ed.", "é"] + [f"w{i}" for i in range(60)]
    make = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    shared, texts = make(25), []
    for _ in range(60):
        words = make(rng.randrange(0, 90))
        kind = rng.random()
        if texts and kind < 0.3:
            words = list(rng.choice(texts))
            for _ in range(rng.randrange(0, 3)):
                if words:
                    words[rng.randrange(len(words))] = rng.choice(vocabulary)
        elif kind < 0.6:
            at = rng.randrange(len(words) + 1)
            words[at:at] = shared
        texts.append(words)
    rows = [(i, "".join(w + rng.choice([" ", "\n", "\t ", " ", " "]) for w in t)) for i, t in enumerate(texts)]
    rows += [(900, ""), (901, None), (None, rows[3][1]), (902, "ab" * 300), (903, "ab" * 200), (904, " ".join(["la"] * 120)), (905, " ".join(["la"] * 90))]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("words", [True, False])
@pytest.mark.parametrize("seed", [1, 2])
def test_same_as_brute_force(spark, words, seed):
    rows = rows_with_copies(seed)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, kept string, starts int").repartition(3)
    operator = remove_repeated_word_passages if words else remove_repeated_byte_passages
    found = {}
    for r in operator(docs, window=12, gram=4).collect():
        removed = sum(s["end"] - s["start"] for s in r["removed"])
        found.setdefault(r["doc_id"], []).append((r["n_symbols"], removed, hashlib.sha256(bytes(r["kept"])).hexdigest()))
    assert {k: sorted(v) for k, v in found.items()} == brute_force(rows, 12, words)


@pytest.mark.parametrize("operator", [remove_repeated_word_passages, remove_repeated_byte_passages])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_suffix_array_sorts_suffixes():
    text = np.random.default_rng(3).integers(0, 3, 400).astype(np.uint8)
    data = text.tobytes()
    assert suffix_array(text).tolist() == sorted(range(len(data)), key=lambda i: data[i:])


def test_wavelet_tree_counts():
    values = np.random.default_rng(4).integers(0, 37, 500)
    ends = np.arange(501)
    for symbol in (0, 5, 36):
        assert WaveletTree(values).count(np.full(501, symbol), ends).tolist() == [int((values[:e] == symbol).sum()) for e in ends]


def test_shards_of_one_bucket_are_merged():
    text = np.frombuffer(b"abcdefghij" + b"xbcdefghiz" + b"abcdefghij", dtype=np.uint8)
    offsets, docs = np.array([0, 10, 20, 30]), np.array([5, 3, 9])
    whole, split = (earlier_windows(6, shard)(text, offsets, docs).tolist() for shard in (1 << 20, 10))
    assert whole == split
    assert [i for i, x in enumerate(whole) if x] == [1, 2, 3, 20, 21, 22, 23, 24]


def test_long_words_with_letters_exchanged_are_different(spark):
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    others = " ".join(f"w{i}" for i in range(49))
    rows = [(1, f"{word} {others}"), (2, f"{word.translate(str.maketrans('ab', 'ba'))} {others}"), (3, f"{word} {others}")]
    kept = {r["doc_id"]: bytes(r["kept"]).decode() for r in remove_repeated_word_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == dict(rows) | {3: ""}


def test_runs_of_many_documents_travel_in_few_rows(spark, monkeypatch):
    """Not a row for each document of each bucket, which would grow with the square of the corpus."""
    made, keep = [], passages.cut_lineage
    monkeypatch.setattr(passages, "cut_lineage", lambda df: made.append(keep(df)) or made[-1])
    monkeypatch.setattr(passages, "RUNS_PER_BUCKET", 2000)
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdefghij ", k=300)) for _ in range(150)]
    rows = [(i, texts[i % 150]) for i in range(300)]
    kept = {r["doc_id"]: bytes(r["kept"]).decode() for r in remove_repeated_byte_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {i: t if i < 150 else "" for i, t in rows}
    assert 1 < made[0].count() < 150
