"""URL filtering: a few host-and-path rules, and a list of blocked URLs of any length.

URLs are compared in canonical form, so that a listed page is also found under another scheme, with
a tracking parameter or a trailing slash.  A Bloom filter of the list goes to every task first.  It
is blocked: all bits of a URL lie in one 256-bit block, so a test looks up one row.  Only URLs that
pass it meet the list itself, in a join that removes the false positives.

The filter has :data:`MAX_BLOCKS` blocks at most (about 50 MB).  A list too long for it lets more
URLs through to the join; the verdicts stay the same.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import Stage

URLS_PER_BLOCK = 16
MAX_BLOCKS = 1 << 20
WORDS = ("w0", "w1", "w2", "w3")
#: Over how many tasks the pages of one listed URL are dealt.
SALTS = 16

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TRACKING = r"^(utm_[^=]*|gclid|fbclid|msclkid|ref)(=|$)"


@dataclass(frozen=True)
class UrlRule:
    """Holds for ``host``, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://``, in lower case; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host without ``www.`` and default port, path without trailing slashes, and the parameters
    in order without those that only track visitors.  Empty for what is no URL."""
    host = F.regexp_replace(F.regexp_replace(url_host(url), r"^www\.", ""), r":(80|443)$", "")
    path = F.regexp_replace(url_path(url), r"/+\z", "")
    query = F.split(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), "&")
    query = F.array_join(F.array_sort(F.filter(query, lambda p: (p != "") & ~p.rlike(_TRACKING))), "&")
    return F.coalesce(F.when(host != "", F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query))
                                                  .otherwise(""))), F.lit(""))


def _longest_rule(rules: Sequence[UrlRule]) -> Column:
    fits = F.lit(None).cast("struct<name: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), len(r.host))):
        on_host = (F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host))
        fits = F.when(on_host & F.startswith("path", F.lit(rule.path)), F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(fits)
    return fits


def _bits(url: str) -> list[Column]:
    """The bits of a URL in its block: two in each of the four words."""
    drawn = F.xxhash64(F.lit("bits"), url)
    at = lambda i: F.shiftrightunsigned(drawn, 6 * i).bitwiseAND(63).cast("int")
    one = lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), at(i))
    return [one(2 * w).bitwiseOR(one(2 * w + 1)) for w in range(len(WORDS))]


def _block(url: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks))


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """The blocks that hold a bit of any ``canonical`` URL: ``block, w0, w1, w2, w3``."""
    words = (F.bit_or(bits).alias(word) for word, bits in zip(WORDS, _bits("canonical")))
    return listed.groupBy(_block("canonical", blocks).alias("block")).agg(*words)


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[UrlRule] = ()) -> DataFrame:
    """One row per row of ``pages`` (``page_id``, ``url``): ``page_id, host, path, rule, verdict, listed``.

    The longest rule that fits decides (``allow`` or ``block``); without one, a URL of the table
    ``listed`` (column ``url``, with or without scheme) is blocked and any other allowed.  ``listed``
    is true for pages that the list blocked.  NULL and malformed URLs have an empty host and path and
    are allowed; repeated rows stay; other columns of both tables are ignored; either may be empty.
    """
    stage = Stage(pages.sparkSession, "url-filter")
    entry = F.when(F.contains("url", F.lit("://")), F.col("url")).otherwise(F.concat(F.lit("http://"), "url"))
    blocked = stage.write(listed.select(canonical_url(entry).alias("canonical")).where("canonical != ''").distinct(),
                          "listed")
    blocks = min(MAX_BLOCKS, blocked.count() // URLS_PER_BLOCK + 1)

    url = F.col("url")
    seen = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"),
                        canonical_url(url).alias("canonical")).withColumn("fit", _longest_rule(rules))
    tests = seen.withColumn("block", F.when(F.col("fit").isNull(), _block("canonical", blocks)))
    tests = tests.join(F.broadcast(bloom_filter(blocked, blocks)), "block", "left")
    passes = F.lit(True)
    for word, bits in zip(WORDS, _bits("canonical")):
        passes = passes & (F.col(word).bitwiseAND(bits) == bits)
    tests = stage.write(tests.select("page_id", "host", "path", "fit", F.when(passes, F.col("canonical")).alias("hit")),
                        "tests")

    # A URL that many pages share is one row here, and its pages are dealt over several tasks below.
    hits = tests.where("hit IS NOT NULL")
    confirmed = hits.select("hit").distinct().join(blocked, F.col("hit") == F.col("canonical"), "left_semi")
    confirmed = confirmed.select("hit", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"),
                                 F.lit(True).alias("listed"))
    salt = F.pmod(F.xxhash64("page_id", "host", "path"), F.lit(SALTS)).cast("int")
    hits = hits.withColumn("salt", salt).join(confirmed, ["hit", "salt"], "left").drop("salt")
    judged = hits.unionByName(tests.where("hit IS NULL").withColumn("listed", F.lit(False)))
    is_listed = F.coalesce("listed", F.lit(False))
    return judged.select(
        "page_id", "host", "path", F.col("fit.name").alias("rule"),
        F.coalesce("fit.verdict", F.when(is_listed, "block").otherwise("allow")).alias("verdict"),
        is_listed.alias("listed"))
