"""Url rules against a plain loop over all rules, on small rows made up for the tests."""

import re

from churnscope.llm import queries, url_rules
from tests.conftest import data

PAGES = "page_id long, url string, host string, rule string, token string"
URLS = [
    "https://www.Example.COM/en/1?x=/fr/", "http://a.www.example.com/en/", "http://m.example.com/en/2#top", "http://example.com/en", "http://example.com/EN/3",
    "http://xexample.com/en/4", "http://b.net/es/5", "http://b.net/est/5", "http://net/fr/", "http://b.net?/fr/", "http://b.org/wiki/login.php", "http://com", "http://com/",
    "http://b.org/files/report.pdf", "http://b.org/files/report.pdf?download=1", "http://b.org/report.pdf.html", "mailto:a@b.com", "a://b://c.com/en/", "://example.com/en/6",
    "http://example.com:80/en/7", "http://user@example.com/en/8", "http://exa\nmple.com/en/\n", "http://ex+ample.com/(a)/en", "", None, "http://b.net/es/5", "http://é.com/en/",
]
RULES = {**queries.SITE_RULES, **dict.fromkeys(url_rules.PAGES_WITHOUT_PROSE, "block"), "ex+ample.com/(a": "block", "*": "allow", "b.net/e": "allow"}


def judged(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest).group()
        path = re.match(r"[^?#]*", rest[len(host) :]).group()
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fitting = []
    for rule, verdict in rules.items():
        body = "".join(".*" if c == "*" else re.escape(c) for c in rule.removesuffix("$"))
        if re.match(r"(?s)([^/]*\.)?" + body + (r"\Z" if rule.endswith("$") else ""), host + path):
            fitting.append((not re.search(r"[*$]", rule), len(rule), rule, verdict))
    best = max(fitting, default=(None, None, None, "allow"))
    return host, path, best[2], best[3]


def test_rules_match_a_loop_over_all(spark):
    rows = [(i % 25, u, "h", "r", "t") for i, u in enumerate(URLS)] + [(0, URLS[0], "h", "r", "t"), (None, "http://b.net/es/", "h", "r", "t")]
    pages, rules = spark.createDataFrame(rows, PAGES), spark.createDataFrame(list(RULES.items()), url_rules.RULES)
    found = url_rules.judge_urls(pages, rules)
    assert found.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(((r[0], *judged(r[1], RULES)) for r in rows), key=str)
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_a_rule_stands_under_its_rarest_token(spark):
    pages = spark.createDataFrame([(i, f"http://shop{i}.example.com/en/{i}", "", "", "") for i in range(9)] + [(9, "http://example.com/de/", "", "", "")], PAGES)
    rules = spark.createDataFrame([("example.com/de/", "block"), ("example.com/d", "block"), ("*shop*", "block"), (None, None)], url_rules.RULES)
    sites = pages.selectExpr("regexp_extract_all(url, '[0-9A-Za-z]+', 0) AS tokens")
    assert {r.rule: r.token for r in url_rules.rule_index(sites, rules).collect()} == {"example.com/de/": "de", "example.com/d": "com", "*shop*": ""}


def test_judged_pages(spark):
    for folder in ("sf0.001", "odd"):
        pages = spark.read.parquet(f"{data(folder)}/pages.parquet").select("page_id", "url").collect()
        found = [tuple(r)[:5] for r in queries.judged_urls(spark, data(folder)).collect()]
        assert sorted(found, key=str) == sorted(((r.page_id, *judged(r.url, queries.SITE_RULES)) for r in pages), key=str)
