"""URL verdicts on made-up addresses, against a plain loop over rules and list."""

from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from strata.llm import url_filter
from strata.llm.url_filter import UrlRule, judge_urls

RULES = (UrlRule("allow", "org"), UrlRule("block", "shop.org", "/es/"), UrlRule("block", "shop.org", "/en/1"),
         UrlRule("allow", "com", "/fr/"), UrlRule("block", "com", "/de/"))
LISTED = ["http://www.spam.net/a/?utm_source=x&b=2&a=1", "spam.net/plain", "HTTPS://Spam.NET:443/Case", "evil.org/x", None, ""]
URLS = [
    "https://spam.net/a?a=1&b=2#top", "http://spam.net/a", "http://spam.net/plain/", "http://spam.net/case", "http://SPAM.net/Case",
    "http://evil.org/x", "http://shop.org/es/1", "http://m.shop.org/en/12", "http://notshop.org/es/", "http://a.com/de/?q", "http://a.com",
    "http://org", "ftp://x.com/fr/a://b", "no address", None, "", "http://spam.net/plain?x=" + "y" * 50_000, "http://spam.net/plain",
]


@pytest.fixture(scope="module")
def tables(spark):
    # Extra columns share names with those that the operator makes.
    pages = spark.createDataFrame([(i, u, "x", 7) for i, u in enumerate(URLS * 2)], "page_id long, url string, verdict string, w0 int")
    return pages, spark.createDataFrame([(u, 1) for u in LISTED * 2], "url string, page_id int")


def brute_verdict(url, listed):
    host = urlsplit(url).netloc.lower() if url and "://" in url else ""
    path = urlsplit(url).path if host else ""
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    if fits:
        rule = max(fits, key=lambda r: len(r.name))
        return host, path, rule.name, rule.verdict
    return host, path, None, "block" if listed else "allow"


@pytest.mark.parametrize("most_blocks", [url_filter.MAX_BLOCKS, 1])
def test_verdicts_equal_a_loop_over_rules_and_list(tables, monkeypatch, most_blocks):
    monkeypatch.setattr(url_filter, "MAX_BLOCKS", most_blocks)
    on_list = {0, 2, 4, 17}
    found = {r.page_id: r for r in judge_urls(*tables, RULES).collect()}
    assert len(found) == 2 * len(URLS)
    for i, r in found.items():
        want = brute_verdict(URLS[i % len(URLS)], i % len(URLS) in on_list)
        assert (r.host, r.path, r.rule, r.verdict) == want, URLS[i % len(URLS)]


def test_the_bloom_filter_loses_nothing_and_lets_few_through(spark):
    urls = spark.range(40_000).select(F.concat(F.lit("site.net/"), "id").alias("canonical"), "id")
    blocks = 20_000 // url_filter.URLS_PER_BLOCK
    filled = url_filter.bloom_filter(urls.where("id < 20000"), blocks)
    tested = urls.join(filled, url_filter._block("canonical", blocks) == F.col("block"))
    for word, bits in zip(url_filter.WORDS, url_filter._bits("canonical")):
        tested = tested.where(F.col(word).bitwiseAND(bits) == bits)
    assert tested.where("id < 20000").count() == 20_000
    assert tested.where("id >= 20000").count() < 400


def test_empty_tables(tables):
    pages, listed = tables
    assert judge_urls(pages.limit(0), listed, RULES).count() == 0
    assert judge_urls(pages, listed.limit(0)).where("verdict = 'allow'").count() == pages.count()
