"""Document statistics against plain Python, and the trees against held-out rows and their constraints."""

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fleetscope.llm.boosted_trees import fit_boosted_trees
from fleetscope.llm.quality_rules import COUNTS, document_statistics, fit_quality_model, judge_documents, keep_good_documents
from fleetscope.sources.tables import read_table

ODD = [
    None, "", " ", "\n\n", "one", "a b c a b c a b c", "x\ny\nx\n\ny \ny", "né à\tñ #1 $5|6", "<b>" * 40, "w " * 70,
    "a b\na b\na b", "word", "日本 語　x", "a\x00b a\x00b", " ".join(f"w{i % 40}" for i in range(200)), "\n".join(["same line here"] * 30), "x" * 5000,
]


def by_hand(text):
    text = text or ""
    word = re.compile(r"[^\x20\x09-\x0D]+")
    words = word.findall(text)
    lines = [x for x in text.split("\n") if word.search(x)]
    grams = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + j for i in range(len(words) - 2) if grams[tuple(words[i : i + 3])] > 1 for j in range(3)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]


def test_counts_match_plain_python():
    assert document_statistics(pa.array(ODD, pa.string()))[0].tolist() == [by_hand(t) for t in ODD]


def test_long_lines_with_letters_exchanged_are_different():
    line = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    text = "\n".join([line, line.translate(str.maketrans("ab", "ba")), line])
    assert document_statistics(pa.array([text]))[0].tolist() == [by_hand(text)]


def test_whole_table_and_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = fit_quality_model(docs, labels.where("doc_id % 2 = 0"))
    judged = {r["doc_id"]: r for r in judge_documents(docs, model).collect()}
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert {i: [r[c] for c in COUNTS] for i, r in judged.items()} == {i: by_hand(t) for i, t in texts.items()}
    held_out = [r for r in labels.where("doc_id % 2 = 1").collect() if not judged[r["doc_id"]]["base_failed"]]
    assert np.mean([judged[r["doc_id"]]["kept"] == bool(r["quality"]) for r in held_out]) > 0.95


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, None), (None, 0)]])
def test_without_two_classes_the_fixed_rules_decide(spark, labels):
    good = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, good, 5), (1, good, 5), (2, None, 5), (3, "short", 5)], "doc_id long, text string, n_words int")
    kept = keep_good_documents(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    assert [tuple(r) for r in kept.collect()] == [(1, good, 5), (1, good, 5)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert judge_documents(docs, fit_quality_model(docs, spark.createDataFrame([], "doc_id long, quality int"))).count() == 0


def test_trees_obey_their_directions():
    rng = np.random.default_rng(5)
    rows = rng.random((3000, 3))
    positive = (rows[:, 0] + np.sin(9 * rows[:, 1]) + rng.normal(0, 0.4, 3000) < 0.7).astype(float)
    model = fit_boosted_trees(rows[:2000], positive[:2000], np.array([-1, 0, 1]))
    assert ((model.probability(rows[2000:]) > 0.5) == positive[2000:]).mean() > 0.8
    line = np.full((200, 3), 0.4)
    line[:, 0] = np.linspace(0, 1, 200)
    assert (np.diff(model.probability(line)) <= 1e-12).all()
    line[:, 0], line[:, 2] = 0.4, np.linspace(0, 1, 200)
    assert (np.diff(model.probability(line)) >= -1e-12).all()
