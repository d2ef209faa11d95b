"""Url rules against a plain search of all rules, templates on hosts made up for the test."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from txnrisk.llm.url_filter import PAGE_RULES, judge_urls, page_verdicts

PARTS = re.compile(r"(?s).*?://([^/?#]*)([^?#]*)")


def by_rule(url):
    host, path = m.groups() if (m := PARTS.match(url or "")) else ("", "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), h + p, v) for v, h, p in PAGE_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_rules_and_odd_urls(spark):
    urls = [None, "", "no scheme/en/", "://", "http://", "http://COM", "http://Com/", "https://www.example.com/en/1?x=://net/es/", "http://a.www.example.com/en/",
            "http://EXAMPLE.com/en/#top", "http://example.com/en", "http://notexample.com/en/2", "http://xnet/es/1", "http://É.NET/fr/\n1", "http://net?/es/",
            "x://y.net/es/" + "a/" * 20_000, "http://b.org//en//3//"] * 2
    rows = spark.createDataFrame([(k, u, "kept", "kept") for k, u in enumerate(urls)], "page_id long, url string, bad string, host string")
    got = {r["page_id"]: r for r in judge_urls(rows, PAGE_RULES).collect()}
    assert len(got) == len(urls)
    for k, url in enumerate(urls):
        host, path, rule, verdict = by_rule(url)
        assert (got[k]["host"], got[k]["path"], got[k]["rule"], got[k]["bad"]) == (host, path, rule, "kept")
        assert got[k]["verdict"] == (verdict or "allow")
    assert judge_urls(rows.limit(0), PAGE_RULES).count() == 0


def test_pages(spark, small_dir):
    pages = {r["page_id"]: r["url"] for r in spark.read.parquet(os.path.join(small_dir, "pages.parquet")).collect()}
    got = {r["page_id"]: r for r in page_verdicts(spark, small_dir).collect()}
    assert got.keys() == pages.keys()
    for k, url in pages.items():
        host, path, rule, verdict = by_rule(url)
        assert (got[k]["host"], got[k]["path"], got[k]["rule"]) == (host, path, rule)
        assert got[k]["verdict"] == verdict or (rule is None and got[k]["verdict"] in ("allow", "block"))


@pytest.fixture(scope="module")
def forum(spark):
    """Spam lies below ``/go``, now and then a good page too; ``/news`` and ``/blog`` are good. Half the urls have no label."""
    random.seed(3)
    rows = []
    for k in range(3000):
        place = random.choice(["go", "news", "blog"])
        spam = place == "go" and random.random() < 0.95
        rows.append((k, f"https://forum.org/{place}/{random.randrange(10**9)}/{random.choice(['a', 'b'])}", spam if random.random() < 0.5 else None))
    rows += [(3000 + k, f"https://quiet.org/go/{k}", None) for k in range(50)]
    table = spark.createDataFrame(rows, "page_id long, url string, spam boolean")
    return {r["page_id"]: (r["url"], r["template"], r["verdict"]) for r in judge_urls(table, [], F.col("spam")).collect()}


def test_templates_learn_from_labelled_urls_of_their_host(forum):
    for url, template, verdict in forum.values():
        assert verdict == ("block" if url.startswith("https://forum.org/go/") else "allow")


def test_variable_segments_become_wildcards_and_like_branches_merge(forum):
    assert {t for url, t, _ in forum.values() if "forum" in url} == {"/go/*/a|b", "/blog|news/*/a|b"}
    assert {t for url, t, _ in forum.values() if "quiet" in url} == {"/go/*"}
