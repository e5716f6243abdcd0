"""Verdicts on addresses equal trying every rule in turn, and the filter passes few addresses without need."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from skyframe.llm.url_filter import WEB_RULES, bloom_filter, judge_urls, might_contain, rule_table


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def brute_force(url: str | None, rules: list[tuple]) -> tuple:
    host, path = "", ""
    if url and "://" in url:
        rest = re.split("[?#]", url.split("://", 1)[1])[0]
        host, path = lower(rest.split("/", 1)[0]), "/" + rest.split("/", 1)[1] if "/" in rest else ""
    best = None
    for rule, verdict in rules:
        if rule and verdict and (domain := lower(rule.split("/", 1)[0])):
            start = "/" + rule.split("/", 1)[1] if "/" in rule else ""
            if (host == domain or host.endswith("." + domain)) and path.startswith(start):
                best = max(best or (0,), (len(domain + start), len(domain), domain + start, verdict))
    return (host, path, *(best[2:] if best else (None, "allow")))


URLS = [
    None, "", "no scheme", "://", "http://", "http://com/", "http://com", "HTTP://Example.COM/en/a?b=/c#d", "http://www.example.com/en/",
    "http://a.www.example.com/en/x", "http://example.com/e", "http://example.com?x=/en/", "http://myexample.com/en/", "http://x.net/fr/1#/es/",
    "http://x.net/es", "x://y://z.net/es/", "http://.com/", "http://example.com./en/", "http://a..net/es/1", "http://ÄB.com/ü\n/é", "http://u:p@x.com:80/",
    "http://" + "a." * 20_000 + "com/en", "http://x.com/" + "en/" * 20_000,
]


def compare(spark, urls: list, rules: list) -> None:
    rows = [(i % 7 or None, url, "kept") for i, url in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, extra string").withColumn("rule", F.lit(1)).withColumn("host", F.lit(2)).repartition(3)
    listed = spark.createDataFrame(rules, "rule string, verdict string").withColumn("url", F.lit("x"))
    found = judge_urls(pages, listed).select("page_id", "url", "extra", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, found), key=repr) == sorted(((*row, *brute_force(row[1], rules)) for row in rows), key=repr)


def test_web_rules(spark):
    compare(spark, URLS + URLS[:9], WEB_RULES)


def test_many_rules_and_odd_ones(spark):
    rng = random.Random(1)
    label = lambda: rng.choice(["a", "b", "cc", "example", "www", "Net"])
    host = lambda: ".".join(label() for _ in range(rng.randrange(1, 5)))
    path = lambda: "".join(rng.choice(["/", "a", "bb", "/en/", "E"]) for _ in range(rng.randrange(0, 5)))
    rules = [(host() + (p and "/" + p), rng.choice(["allow", "block"])) for _ in range(400) for p in [path()]]
    rules += [(None, "block"), ("a.b", None), ("", "block"), ("/en/", "block"), rules[0], rules[1]]
    compare(spark, URLS + [f"http://{host()}/{path()}{rng.choice(['', '?q', '#f'])}" for _ in range(600)], rules)


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    rules = rule_table(spark, WEB_RULES)
    assert judge_urls(pages.where(F.lit(False)), rules).count() == 0
    assert judge_urls(pages, rules.where(F.lit(False))).first()["verdict"] == "allow"


def test_filter_has_no_misses_and_few_false_hits(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"))
    bloom = bloom_filter(keys, 1250).scalar()
    hits = spark.range(40_000).where(might_contain(bloom, F.concat(F.lit("k"), "id"), 1250))
    assert hits.where("id < 20000").count() == 20_000
    assert hits.where("id >= 20000").count() < 0.03 * 20_000


def test_runs_without_python(spark):
    pages = spark.range(9).select(F.col("id").alias("page_id"), F.format_string("http://a.com/%d", "id").alias("url"))
    plan = judge_urls(pages, rule_table(spark, WEB_RULES))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Cartesian" not in plan and "NestedLoop" not in plan
