"""URL parts, given rules and mined rules. All addresses are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from textgraph.llm import url_rules

PAGES = "page_id long, url string, verdict string"
CASES = [
    ("https://WWW.Example.com/en/1?x=/a#b", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    ("http://a.example.com/en/", "a.example.com", "/en/", "example.com/en/", "block"),
    ("http://example.com/de/", "example.com", "/de/", "com/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("x://b.net/fr/1", "b.net", "/fr/1", "net/fr/", "block"),
    ("http://b.com", "b.com", "", None, None),
    ("http://b.com?x=://c.net/es/", "b.com", "", None, None),
    ("://net/es/", "net", "/es/", "net/es/", "block"),
    ("b.net/es/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def test_parts_and_given_rules(spark):
    pages = spark.createDataFrame([(i, c[0], "own") for i, c in enumerate(CASES)], PAGES)
    rows = {r.page_id: r for r in url_rules.judge_urls(pages).collect()}
    assert len(rows) == len(CASES)
    for i, (_, host, path, rule, verdict) in enumerate(CASES):
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule)
        assert rows[i].verdict == verdict if verdict else rows[i].verdict in ("allow", "block")


def test_mined_rules_carry_over_to_open_hosts(spark):
    urls = [f"http://{h}.com/{p}/{i}" for i in range(40) for h, p in (("good", "news"), ("bad", "casino"))]
    given = (url_rules.HostRule("good.com", "/", "allow"), url_rules.HostRule("bad.com", "/", "block"))
    urls += ["http://other.org/news/1", "http://other.org/casino/2"]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], PAGES)
    rows = {r.page_id: r.verdict for r in url_rules.judge_urls(pages, given).collect()}
    assert (rows[80], rows[81]) == ("allow", "block")


@pytest.mark.parametrize("urls", [[], ["http://a.org/x"]])
def test_tables_without_labels_allow(spark, urls):
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], PAGES)
    rows = url_rules.judge_urls(pages).collect()
    assert [r.verdict for r in rows] == ["allow"] * len(urls)


def test_rules_match_as_subsets(spark):
    rules = [(["a"], "allow", 0.7, 0.5), (["a", "b"], "block", 0.9, 0.2), (["c"], "block", 0.8, 0.1)]
    frame = spark.createDataFrame(rules, "needs array<string>, verdict string, confidence double, support double")
    frame = frame.withColumn("rule_id", F.concat_ws(" ", "needs"))
    baskets = spark.createDataFrame([(["a"],), (["a", "b", "d"],), (["b"],), (["a", "c"],)], "tokens array<string>")
    got = {tuple(r.tokens): r.verdict for r in url_rules.match_rules(baskets, frame).collect()}
    assert got == {("a",): "allow", ("a", "b", "d"): "block", ("a", "c"): "block"}


def test_every_frequent_host_can_make_a_rule(spark):
    hosts = [(f"{kind}{i}", kind) for i in range(20) for kind in ("good", "bad")]
    given = tuple(url_rules.HostRule(f"{h}.com", "/", "allow" if k == "good" else "block") for h, k in hosts)
    urls = [f"http://{h}.com/{n}" for h, _ in hosts for n in range(5)] + [f"http://{h}.org/1" for h, _ in hosts]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], PAGES)
    rows = {r.page_id: r.verdict for r in url_rules.judge_urls(pages, given).collect()}
    assert [rows[200 + i] for i in range(40)] == ["allow" if k == "good" else "block" for _, k in hosts]


def test_a_repeated_url_of_very_many_segments_is_one_item(spark):
    long_path = "/".join(f"part{chr(97 + i % 26)}{'x' * (i // 26)}" for i in range(40))
    urls = [f"http://bad.com/{long_path}"] * 300 + [f"http://good.com/news/{i}" for i in range(300)]
    urls += ["http://other.org/parta/partc", "http://other.org/news/7"]
    given = (url_rules.HostRule("good.com", "/", "allow"), url_rules.HostRule("bad.com", "/", "block"))
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], PAGES)
    rows = {r.page_id: r.verdict for r in url_rules.judge_urls(pages, given).collect()}
    assert (rows[600], rows[601]) == ("block", "allow")
