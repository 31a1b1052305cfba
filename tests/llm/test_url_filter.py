"""URL rules against a brute-force version. Urls and rules are made up."""

from __future__ import annotations

import random
import string

from pyspark.sql import functions as F

from estatelens.llm import url_filter
from estatelens.llm.url_filter import RULE_SCHEMA, RULES, Cascade, filter_urls

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
ODD = [
    None, "", "no scheme", "http://", "://", "http://EXAMPLE.com", "http://example.com?x=/en/", "http://example.com/en", "http://example.com/en/#a",
    "https://www.Example.com/en/a?b#c", "http://a.www.example.com/en/", "http://notexample.com/en/", "http://com/", "http://x.net/es/1", "http://net/fr/",
    "http://x.net/EN/", "http://x.org/en/", "http://.com/", "http://com./", "http://a..com/x", "http://user@ÄB.com:80/é?q", "a://b://c.com/en/", "http://x.com/\n/en/",
    "http://" + "a." * 5000 + "com/" + "p/" * 5000, "http://example.com/en/" + "x" * 100_000,
]


def judge(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host, path = rest[:cut].translate(LOWER), rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[2:] if fits else (None, "allow"))


def check(spark, urls, rules, given=None):
    rows = [(i, u, "clash", "clash") for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows + rows[:3], "page_id long, url string, host string, verdict string")
    got = filter_urls(pages, given).collect()
    assert len(got) == len(rows) + 3
    assert {r.page_id: tuple(r)[1:] for r in got} == {i: judge(u, rules) for i, u in enumerate(urls)}


def test_longest_rule_wins(spark):
    check(spark, ODD, RULES)


def test_many_rules_and_urls(spark):
    choose = random.Random(4)
    label = lambda: choose.choice("abcdefgh")
    host = lambda n: ".".join(label() for _ in range(n))
    rules = {(host(choose.randint(1, 3)), choose.choice(["", "/", f"/{label()}", f"/{label()}/{label()}"])): choose.choice(["allow", "block"]) for _ in range(250)}
    rules = [(h, p, v) for (h, p), v in rules.items()]
    urls = [f"http://{host(choose.randint(1, 5))}/{label()}/{label()}{label()}" for _ in range(3000)]
    check(spark, urls + ODD, rules, spark.createDataFrame(rules + [(None, "/", "block"), ("a", None, "block"), ("a.b", "a/", "block")], RULE_SCHEMA))


def test_cascade_is_exact_though_its_filters_are_not(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "PASSING", 1 / 2)
    universe = spark.range(4000).select(F.col("id").cast("string").alias("key"))
    listed = universe.where("cast(key as long) % 3 = 0")
    cascade = Cascade(listed, universe.unionByName(universe), 4)
    assert len(cascade.levels) > 3
    wrong = universe.where(cascade.holds(F.col("key")) != (F.col("key").cast("long") % 3 == 0))
    assert wrong.count() == 0


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert filter_urls(pages.limit(0)).count() == 0
    assert [tuple(r) for r in filter_urls(pages, spark.createDataFrame([], RULE_SCHEMA)).collect()] == [(1, "a.com", "/", None, "allow")]


def test_no_python_and_no_join_where_urls_are_judged(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    plan = filter_urls(pages)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Python" not in plan and "Arrow" not in plan
