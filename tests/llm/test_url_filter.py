"""URL parts and rules against plain Python, and the classifier on held-out URLs."""

import re

import pytest

from fleetscope.llm.url_filter import RULES, fit_url_classifier, judge_urls

URLS = [
    None, "", "no scheme", "https://Example.ORG/es/1", "http://a.example.org/en/17?x", "http://example.org/en/2#a/b", "http://org", "http://org/", "http://forg/x",
    "https://WWW.Shop.com/de/1?u=http://b.org/", "x://com/fr/", "http://com/FR/", "ftp://ü.ÄB.com/fr/é", "http://a.com?x/de/", "a://b.net/\n/c", "://x.org/y", "http://" + "a" * 3000 + ".net/" + "b" * 3000,
]


def by_hand(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in RULES if ("." + host).endswith("." + r.split("/")[0]) and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, max(fits, key=len, default=None)


@pytest.fixture(scope="module")
def model(spark):
    # Labels made up for the test: shops are blocked, schools are allowed.
    words = ["red", "blue", "north", "lake", "hill", "stone"]
    rows = [(f"https://{a}-{b}.{kind}.net/{a}", verdict) for a in words for b in words for kind, verdict in (("shop", "block"), ("school", "allow"))]
    return fit_url_classifier(spark.createDataFrame([*rows, rows[0], (None, None), ("x", "maybe")], "url string, verdict string"))


def test_parts_rules_and_verdicts(spark, model):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(URLS * 2)], "page_id long, url string, host string, rule string")
    found = judge_urls(pages, model).collect()
    assert len(found) == 2 * len(URLS)
    for r in found:
        host, path, rule = by_hand(URLS[r["page_id"] % len(URLS)])
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == RULES[rule] if rule else r["verdict"] in ("allow", "block")


def test_held_out_urls(spark, model):
    pages = spark.createDataFrame([(1, "http://green.shop.net/x"), (2, "http://green.school.net/x")], "page_id long, url string")
    assert {r["page_id"]: r["verdict"] for r in judge_urls(pages, model).collect()} == {1: "block", 2: "allow"}


def test_no_labels_and_no_pages(spark):
    model = fit_url_classifier(spark.createDataFrame([], "url string, verdict string"))
    assert judge_urls(spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string"), model).first()["verdict"] == "allow"
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), model).count() == 0
