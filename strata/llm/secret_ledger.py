"""Secret scanning with an incremental ledger of file contents.

Every version of every file is a content (blob) named by its SHA-256.  The ledger records which
blob was scanned with which version of which rule, and what was found.  A scan reads only the
blob-and-rule pairs that the ledger lacks, adds them to it, and joins the findings back to all files
that have ever held the blob.  A new rule version scans every blob again, but for that rule only.

Everything is built from DataFrame functions.  Spark gives matches without their positions, so a
text is also split by the rule: the lengths of the pieces and matches before a match add up to its
start.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import Stage, read_input, whole_text
from strata.sources.storage import Workspace


@dataclass(frozen=True)
class Rule:
    """A pattern; matches whose ``group`` is shorter than ``least`` characters are dropped."""

    name: str
    version: int
    pattern: str
    group: int = 0
    least: int = 0

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"


RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=6),
    Rule("access", 1, r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
)
BASE_RULES = ("assign", "access", "hex")

_LEDGER = "blob string, scanned array<string>, found array<struct<start: bigint, stop: bigint, rule: string>>"


def _pieces(rule: Rule) -> Column:
    """For each match, the characters since the match before it and the match itself."""
    gaps = F.transform(F.split("text", rule.pattern, -1), F.char_length)
    return F.when(F.array_contains("todo", rule.key) & F.col("text").rlike(rule.pattern), F.struct(
        F.lit(rule.key).alias("rule"), gaps.alias("gaps"),
        F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)).alias("matches")))


def scan_new(files: DataFrame, ledger: Workspace, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger has not seen, append it there, and return the whole ledger."""
    spark, stage = files.sparkSession, Stage(files.sparkSession, "secret-scan")
    text = files.select(F.sha2(whole_text(), 256).alias("blob"), whole_text().alias("text"))
    wanted = F.array(*(F.lit(r.key) for r in rules))
    blobs = text.dropDuplicates(["blob"])
    if ledger.exists("ledger"):
        seen = spark.read.schema(_LEDGER).parquet(ledger.path("ledger")).groupBy("blob").agg(
            F.array_distinct(F.flatten(F.collect_list("scanned"))).alias("scanned"))
        blobs = blobs.join(seen, "blob", "left").withColumn(
            "todo", F.array_except(wanted, F.coalesce("scanned", F.array().cast("array<string>"))))
    else:
        blobs = blobs.withColumn("todo", wanted)
    hits = F.filter(F.array(*map(_pieces, rules)), lambda h: h.isNotNull())
    scanned = stage.write(blobs.where(F.size("todo") > 0).select("blob", "todo", hits.alias("hits")), "hits")

    found = scanned.where(F.size("hits") > 0).select("blob", F.explode("hits").alias("hit"))
    found = found.select("blob", "hit.rule", F.posexplode(F.arrays_zip("hit.gaps", "hit.matches")).alias("i", "piece"))
    length = F.coalesce(F.char_length("piece.matches"), F.lit(0))
    end = F.sum(F.col("piece.gaps") + length).over(Window.partitionBy("blob", "rule").orderBy("i"))
    found = found.select("blob", "rule", F.col("piece.matches").alias("match"), (end - length).alias("start"),
                         end.alias("stop")).where("match IS NOT NULL")
    valid = F.lit(False)
    for rule in rules:
        long_enough = F.char_length(F.regexp_extract("match", rule.pattern, rule.group)) >= rule.least
        valid = valid | ((F.col("rule") == rule.key) & long_enough)
    found = found.where(valid).groupBy("blob").agg(F.collect_list(F.struct("start", "stop", "rule")).alias("found"))
    entries = scanned.select("blob", F.col("todo").alias("scanned")).join(found, "blob", "left")
    entries.write.mode("append").parquet(ledger.path("ledger"))
    return spark.read.schema(_LEDGER).parquet(ledger.path("ledger"))


def find_secrets(files: DataFrame, ledger: Workspace, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per row of ``files`` (``doc_id``, ``text``): ``doc_id, blob, found``.

    ``found`` holds the spans (code points, end exclusive) by start and is NULL where there is none.
    NULL text counts as empty; repeated texts are scanned once and reported for every row; a NULL or
    repeated ``doc_id`` is passed through.
    """
    keys = F.array(*(F.lit(r.key) for r in rules))
    spans = scan_new(files, ledger, rules).where("found IS NOT NULL").groupBy("blob").agg(
        F.flatten(F.collect_list("found")).alias("found"))
    # Spans in reading order; those of rules or versions no longer asked for are left out.
    spans = spans.withColumn("found", F.array_sort(F.array_distinct(F.transform(F.filter(
        "found", lambda s: F.array_contains(keys, s["rule"])), lambda s: F.struct(
            s["start"].alias("start"), F.array_position(keys, s["rule"]).alias("kind"),
            F.substring_index(s["rule"], "@", 1).alias("name"), s["stop"].alias("stop")))))).where(F.size("found") > 0)
    return files.select("doc_id", F.sha2(whole_text(), 256).alias("blob")).join(spans, "blob", "left").select(
        "doc_id", "blob", "found")


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document: counts per kind, all spans, and a digest of the basic kinds."""
    stage = Stage(spark, "secret-ledger")
    found = find_secrets(read_input(spark, base, "documents"), Workspace(spark, stage.root))
    spans = F.coalesce("found", F.array().cast(found.schema["found"].dataType))
    listed = lambda items: F.array_join(F.transform(items, lambda s: F.concat_ws(":", s["name"], s["start"], s["stop"])), ",")
    basic = F.filter(spans, lambda s: s["name"].isin(*BASE_RULES))
    count = lambda name: F.size(F.filter(spans, lambda s: s["name"] == name)).cast("long")
    return found.select("doc_id", *(count(n).alias(f"n_{n}") for n in BASE_RULES),
                        F.sha2(listed(basic), 256).alias("base_sha256"), listed(spans).alias("spans"))
