"""What re-sent files change, how sites' exports develop, and a table that counts each test once."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.calendar import utc_date
from strata.functions.text import is_sentinel
from strata.operators.cleaning import drop_duplicates, sum_columns
from strata.operators.merge import anti_join_null_safe
from strata.plans import incremental
from strata.plans.deliveries import DELIVERY, RESUBMISSION_SECONDS
from strata.plans.incremental import CORRECTION_UPSERT_SQL, correction_upsert
from strata.plans.screening import clean_rows, clean_sql
from strata.sources.storage import Workspace
from strata.sources.tables import DELIVERY_COLUMNS, ITEM_COLUMNS, SCREENING_ANSWER_COLUMNS, InputTables

log = logging.getLogger(__name__)

COMPARED_COLUMNS = ["taken_at", *SCREENING_ANSWER_COLUMNS]


def _utc_text(c: str) -> Column:
    """A timestamp as UTC text, whatever the session's time zone."""
    return F.expr(f"CAST(TIMESTAMP_NTZ '1970-01-01 00:00:00' + "
                  f"make_dt_interval(0, 0, 0, CAST(unix_micros({c}) / 1000000BD AS DECIMAL(18, 6))) AS STRING)")


def resent_file_changes(spark: SparkSession, base: str) -> DataFrame:
    """Per re-sent file, the lines and columns that differ from the delivery before.

    A line that only one of the two deliveries has gives one row, ``added`` or ``removed``.
    """
    delivered = InputTables(spark, base).screenings
    landed = Window.partitionBy("source_file").orderBy("received_at")
    steps = (delivered.select(*DELIVERY).distinct()
             .withColumn("previous_received_at", F.lag("received_at").over(landed))
             .where(F.col("previous_received_at").isNotNull()))
    # Two columns tell which files came again; only their rows are compared.  The list is stored, so that Spark
    # knows how short it is and need not shuffle all rows to join it.
    steps = Workspace.fresh(spark, "resent").write(steps, "steps")
    rows = drop_duplicates(delivered.join(steps, "source_file", "left_semi"), keys=DELIVERY_COLUMNS)
    values = F.struct(*[(_utc_text(c) if c == "taken_at" else F.col(c).cast("string")).alias(c)
                        for c in COMPARED_COLUMNS])
    lines = rows.select(*DELIVERY, "line_no", values.alias("v"))
    new = lines.join(steps, DELIVERY).withColumnRenamed("v", "new")
    old = (lines.withColumnRenamed("received_at", "previous_received_at")
           .join(steps, ["source_file", "previous_received_at"]).withColumnRenamed("v", "old"))
    both = new.join(old, [*DELIVERY, "previous_received_at", "line_no"], "full")

    def change(kind: str, column: Column, before: Column, after: Column) -> Column:
        return F.struct(F.lit(kind).alias("change"), column.alias("column_name"),
                        before.alias("old_value"), after.alias("new_value"))

    none = F.lit(None).cast("string")
    differing = F.filter(
        F.array(*[change("changed", F.lit(c), F.col(f"old.{c}"), F.col(f"new.{c}")) for c in COMPARED_COLUMNS]),
        lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    changes = (F.when(F.col("old").isNull(), F.array(change("added", none, none, none)))
               .when(F.col("new").isNull(), F.array(change("removed", none, none, none)))
               .otherwise(differing))
    return (both.select("source_file", "previous_received_at", "received_at", "line_no", F.explode(changes).alias("c"))
            .select("source_file", "previous_received_at", "received_at", "line_no", "c.*"))


def site_quality_trend(spark: SparkSession, base: str) -> DataFrame:
    """Per sending site and week of landing, the share of missing answers and of rows whose score
    disagrees with the item sum, and how both moved since the site's week before."""
    t = InputTables(spark, base)
    missing = sum((F.when(F.col(c).isNull() if c in ITEM_COLUMNS or c == "result" else
                          F.col(c).isNull() | is_sentinel(c), 1).otherwise(0)
                   for c in SCREENING_ANSWER_COLUMNS), F.lit(0))
    per_delivery = (drop_duplicates(t.screenings, keys=DELIVERY_COLUMNS).groupBy(*DELIVERY)
                    .agg(F.count(F.lit(1)).alias("n"), F.sum(missing).alias("missing"),
                         F.count_if(sum_columns(ITEM_COLUMNS) != F.col("result")).alias("mismatches")))
    weekly = (per_delivery.join(t.upload_files.select("site_code", *DELIVERY).distinct(), DELIVERY, "left")
              .groupBy("site_code", F.trunc(utc_date("received_at"), "week").alias("week"))
              .agg(F.sum("n").alias("rows"),
                   (F.sum("missing") * 100.0 / (F.sum("n") * len(SCREENING_ANSWER_COLUMNS))).alias("missing_pct"),
                   (F.sum("mismatches") * 100.0 / F.sum("n")).alias("mismatch_pct")))
    by_week = Window.partitionBy("site_code").orderBy("week")
    return weekly.select("*", *[(F.col(f"{c}_pct") - F.lag(f"{c}_pct").over(by_week)).alias(f"{c}_change")
                                for c in ("missing", "mismatch")])


def with_repeats(lines: DataFrame, *within: str) -> DataFrame:
    """Add ``repeats``: whether a line repeats the answers of an earlier line of its file taken within two minutes.
    Lines are compared within equal values of ``within``."""
    span = RESUBMISSION_SECONDS * 1_000_000
    # NULL is a value like any other, so answers go by one short key.
    answers = F.unhex(F.md5(F.to_json(F.struct(*SCREENING_ANSWER_COLUMNS), {"ignoreNullFields": "false"})))
    near = Window.partitionBy(*within, "source_file", "_answers").orderBy("_at").rangeBetween(-span, span)
    keyed = lines.withColumns({"_answers": answers, "_at": F.unix_micros("taken_at")})
    repeats = F.col("_at").isNotNull() & (F.min("line_no").over(near) < F.col("line_no"))
    return keyed.withColumn("repeats", repeats).drop("_answers", "_at")


def double_submissions(lines: DataFrame) -> DataFrame:
    """``source_file, line_no`` of lines that repeat the answers of an earlier line taken within two minutes."""
    return with_repeats(lines.where(F.col("taken_at").isNotNull())).where("repeats").select("source_file", "line_no")


def tests_counted_once(spark: SparkSession, base: str, ws: Workspace | None = None) -> DataFrame:
    """Write a clean table with one row per test: the newest version of each file line, without
    lines that repeat the answers of an earlier line taken within two minutes.

    Lines are compared where the merge has them together, so they need not be moved again.  Only files so large
    that the merge splits them are compared afterwards.
    """
    ws = ws or Workspace.fresh(spark, "counted-once")
    latest = correction_upsert(spark, base, ws, lambda lines: with_repeats(lines, "state_bucket"), ["repeats"])
    # One row for each of a few files, stored so that Spark knows how short the list is.
    large = ws.write(latest.where(F.col("line_no") >= incremental.LINES_TOGETHER).select("source_file").distinct(), "large_files")
    once = latest.where("NOT repeats").drop("repeats")
    if not large.isEmpty():
        split = latest.drop("repeats").join(large, "source_file", "left_semi")
        repeated = ws.write(double_submissions(split), "double_submissions")
        once = once.join(large, "source_file", "left_anti").unionByName(
            anti_join_null_safe(split, repeated, ["source_file", "line_no"]))
    stored = ws.write(clean_rows(once, keep=["source_file", "line_no"]), "tests")
    log.info("dropped %d double submissions", latest.count() - stored.count())
    return stored


# DuckDB statements for the same results.
_COMPARED_SQL = ", ".join(
    f"{{'column_name': '{c}', 'v': " + (
        "regexp_replace(regexp_replace(strftime(taken_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '0+$', ''), '[.]$', '')"
        if c == "taken_at" else f"CAST({c} AS VARCHAR)") + "}" for c in COMPARED_COLUMNS)
RESENT_FILE_CHANGES_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM screenings),
d AS (SELECT * FROM (SELECT source_file, received_at, lag(received_at) OVER (PARTITION BY source_file ORDER BY received_at) AS p
      FROM (SELECT DISTINCT source_file, received_at FROM r)) WHERE p IS NOT NULL),
v AS (SELECT source_file, received_at, line_no, unnest([{_COMPARED_SQL}]) AS c FROM r),
n AS (SELECT d.*, v.line_no, v.c.column_name AS k, v.c.v AS v FROM v JOIN d USING (source_file, received_at)),
o AS (SELECT d.*, v.line_no, v.c.column_name AS k, v.c.v AS v FROM v JOIN d ON v.source_file = d.source_file AND v.received_at = d.p)
SELECT DISTINCT source_file, p AS previous_received_at, received_at, line_no,
       CASE WHEN o.k IS NULL THEN 'added' WHEN n.k IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN o.k = n.k THEN k END AS column_name,
       CASE WHEN o.k = n.k THEN o.v END AS old_value, CASE WHEN o.k = n.k THEN n.v END AS new_value
FROM n FULL JOIN o USING (source_file, p, received_at, line_no, k)
WHERE o.k IS NULL OR n.k IS NULL OR o.v IS DISTINCT FROM n.v
"""

_MISSING_SQL = " + ".join(f"CAST({c} IS NULL OR trim(CAST({c} AS VARCHAR), ' ') = '?' AS INTEGER)"
                          for c in SCREENING_ANSWER_COLUMNS)
SITE_QUALITY_TREND_SQL = f"""
WITH w AS (
  SELECT site_code, CAST(date_trunc('week', received_at AT TIME ZONE 'UTC') AS DATE) AS week, count(*) AS rows,
         100.0::DOUBLE * sum({_MISSING_SQL}) / (21 * count(*)) AS missing_pct,
         100.0::DOUBLE * count(*) FILTER (WHERE {' + '.join(ITEM_COLUMNS)} <> result) / count(*) AS mismatch_pct
  FROM (SELECT DISTINCT * FROM screenings)
  LEFT JOIN (SELECT DISTINCT site_code, source_file, received_at FROM upload_files) USING (source_file, received_at)
  GROUP BY ALL)
SELECT *, missing_pct - lag(missing_pct) OVER s AS missing_change, mismatch_pct - lag(mismatch_pct) OVER s AS mismatch_change
FROM w WINDOW s AS (PARTITION BY site_code ORDER BY week)
"""

_SAME_ANSWERS = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in SCREENING_ANSWER_COLUMNS)
_ONCE_SQL = f"""(SELECT * FROM ({CORRECTION_UPSERT_SQL}) b WHERE NOT EXISTS (
  SELECT 1 FROM ({CORRECTION_UPSERT_SQL}) a WHERE a.source_file = b.source_file AND a.line_no < b.line_no
  AND {_SAME_ANSWERS} AND abs(epoch_us(a.taken_at) - epoch_us(b.taken_at)) <= 120000000))"""
TESTS_COUNTED_ONCE_SQL = clean_sql(_ONCE_SQL, keep=["source_file", "line_no"])
