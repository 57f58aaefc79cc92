"""Secret spans against a plain search, and the ledger across runs. All credentials here are made up for the test."""

import hashlib
import re

from fleetscope.llm.secret_scan import RULES, scan_history

TEXTS = [
    None, "", "nothing here", "é password = hunter22", 'API_KEY: "abc.def/12" token=x', "secret=token=abcdef", "SECRET= short ſecret=abcdefgh",
    "AKIA" + "A1" * 8, "xAKIA" + "B" * 15, "0" * 23 + " " + "ab12" * 6 + "g" + "f" * 30, "apikey='" + "q" * 40 + "' passwd:   123456\ntoken:\nabcdefg",
]


def by_hand(text):
    text, spans = text or "", []
    kinds = [("assign", RULES["base-1"][0].pattern.pattern, re.A | re.I, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 0, 20), ("hex", "[0-9a-f]+", 0, 0, 24)]
    for rank, (kind, pattern, flags, group, least) in enumerate(kinds):
        spans += [(m.start(), rank, kind, m.end()) for m in re.finditer(pattern, text, flags) if len(m[group]) >= least]
    return [(a, kind, b) for a, _, kind, b in sorted(spans)]


def test_spans_and_ledger(spark, tmp_path):
    rows = [(i, t, 0) for i, t in enumerate(TEXTS * 2)] + [(3, TEXTS[3], 0), (3, "token = 12345678", 1), (None, TEXTS[4], 1)]
    versions = spark.createDataFrame(rows, "path long, text string, findings int")
    ledger = str(tmp_path / "ledger")
    base = {"base-1": RULES["base-1"]}
    for rules, per_blob in ((base, 1), (base, 1), (RULES, 2)):
        found = scan_history(versions, ledger, rules).collect()
        blobs = {r["path"]: None for r in found}
        assert len(found) == len(rows) and blobs.keys() == {r[0] for r in rows}
        texts = {hashlib.sha256((t or "").encode()).hexdigest(): t for _, t, _ in rows}
        assert all([(f["start"], f["kind"], f["end"]) for f in r["findings"]] == by_hand(texts[r["blob"]]) for r in found)
        assert spark.read.parquet(ledger).count() == per_blob * len({t or "" for _, t, _ in rows})


def test_a_blob_entered_twice_is_reported_once(spark, tmp_path):
    versions, ledger = spark.createDataFrame([(1, "token = made-up-1")], "path long, text string"), str(tmp_path / "ledger")
    once = scan_history(versions, ledger).collect()
    spark.read.parquet(ledger).write.parquet(str(tmp_path / "copy"))
    spark.read.parquet(str(tmp_path / "copy")).write.mode("append").parquet(ledger)
    assert once[0]["findings"] and scan_history(versions, ledger).collect() == once


def test_empty_history(spark, tmp_path):
    assert scan_history(spark.createDataFrame([], "path long, text string"), str(tmp_path / "ledger")).count() == 0
