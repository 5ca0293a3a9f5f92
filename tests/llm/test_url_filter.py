"""Verdicts against a plain search through the rules; cascades against sets."""

from __future__ import annotations

import re

from roadlens.llm import url_filter

URLS = [
    None, "", "no scheme", "http://", "http://net", "http://net/", "https://A.Example.NET/en/1?x#y", "http://example.net/EN/", "x://ex.org/fr/a",
    "http://badnet/", "http://example.com/de", "http://example.com/de/#/en/", "http://a.b.example.com/de/x", "http://É.net/", "a://b.net?c://d/",
    "http://example.com/de/" + "x" * 5000, "http://x.net/\nline",
]


def plain(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for rule in url_filter.PRODUCTION_RULES:
        name, start = rule.split("/", 1)
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fits.append(rule)
    rule = max(fits, key=len, default=None)
    return host, path, rule, url_filter.PRODUCTION_RULES.get(rule, "allow")


def test_verdicts(spark):
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(URLS + URLS)], "page_id long, url string, key string")
    rules = spark.createDataFrame([*url_filter.PRODUCTION_RULES.items()], "rule string, verdict string")
    rows = url_filter.judge(pages, rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [plain(u) for u in URLS + URLS]
    assert {r.verdict for r in url_filter.judge(pages, rules.limit(0)).collect()} == {"allow"}
    assert url_filter.judge(pages.limit(0), rules).collect() == []


def test_cascade_is_exact_over_its_universe(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "BITS_PER_KEY", 3)
    universe = spark.range(3000).selectExpr("cast(id as string) as key")
    cascade = url_filter.Cascade.build(universe.where("key % 7 = 0"), universe)
    assert len(cascade.filters) > 2
    found = universe.where(cascade.contains(universe["key"])).collect()
    assert {int(r.key) for r in found} == set(range(0, 3000, 7))


def test_large_levels_are_split(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "MAX_FILTER_BYTES", 256)
    universe = spark.range(3000).selectExpr("cast(id as string) as key")
    cascade = url_filter.Cascade.build(universe.where("key % 7 = 0"), universe)
    assert len(cascade.filters[0].parts) == 3
    found = universe.where(cascade.contains(universe["key"])).collect()
    assert {int(r.key) for r in found} == set(range(0, 3000, 7))
