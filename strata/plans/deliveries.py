"""Delivery reports: reconciling the manifest with landed rows, per-site volumes and
quality, repeated landings, late rows and rapid double submissions.

Row-level work is reduced to one row per delivery (source file and landing time)
before it meets the manifest, so the join is between two delivery-sized tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.calendar import days_between, utc_date
from strata.functions.numbers import pct_half_up
from strata.operators.cleaning import drop_duplicates, sum_columns, together
from strata.sources.tables import InputTables, ITEM_COLUMNS, SCREENING_ANSWER_COLUMNS

DELIVERY = ["source_file", "received_at"]
LATE_AFTER_DAYS = 7
RESUBMISSION_SECONDS = 120

_DAY_MICROS = 86400 * 1_000_000


def _micros(c: str) -> Column:
    return F.unix_micros(F.col(c))


def is_late(received: str = "received_at", taken: str = "taken_at", days: int = LATE_AFTER_DAYS) -> Column:
    """Landed more than ``days`` after the test was taken (NULL test time: not late)."""
    return F.coalesce(_micros(received) - _micros(taken) > F.lit(days * _DAY_MICROS), F.lit(False))


def _manifest_deliveries(manifest: DataFrame) -> DataFrame:
    return manifest.select("site_code", *DELIVERY).distinct()


def site_volume_report(spark: SparkSession, base: str) -> DataFrame:
    """Per sending site: deliveries, re-sent files, export rows and late rows."""
    t = InputTables(spark, base)
    manifest = t.upload_files
    first_seen = manifest.groupBy("source_file").agg(F.min("received_at").alias("_first"))
    listed = (manifest.join(first_seen, "source_file")
              .groupBy("site_code").agg(F.count(F.lit(1)).alias("deliveries"),
                                        F.count_if(F.col("received_at") > F.col("_first")).alias("resent")))
    per_delivery = t.screenings.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("_rows"),
                                                       F.count_if(is_late()).alias("_late"))
    landed = (_manifest_deliveries(manifest).join(per_delivery, DELIVERY)
              .groupBy("site_code").agg(F.sum("_rows").alias("export_rows"), F.sum("_late").alias("late_rows")))
    return (listed.join(landed, "site_code", "left")
            .select("site_code", "deliveries", "resent",
                    F.coalesce("export_rows", F.lit(0)).cast("long").alias("export_rows"),
                    F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows")))


def file_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Each listed delivery's declared row count against the data lines received for it."""
    t = InputTables(spark, base)
    exported = t.screenings.groupBy(*DELIVERY).agg(F.count_distinct("line_no").alias("_export_lines"))
    uploaded = (t.upload_lines.where(F.col("line_no") > 1).groupBy("source_file")
                .agg(F.count(F.lit(1)).alias("_upload_lines")))
    joined = (t.upload_files.join(exported, DELIVERY, "left").join(uploaded, "source_file", "left"))
    actual = (F.when(F.col("channel") == "export", F.coalesce("_export_lines", F.lit(0)))
              .when(F.col("channel") == "upload", F.coalesce("_upload_lines", F.lit(0)))
              .otherwise(F.lit(0)).cast("long"))
    status = (F.when(F.col("declared_rows").isNull(), "unknown")
              .when(F.col("actual_rows") == 0, "missing")
              .when(F.col("actual_rows") == F.col("declared_rows"), "match")
              .otherwise("mismatch"))
    return (joined.withColumn("actual_rows", actual)
            .select("file_id", "source_file", "channel", "declared_rows", "actual_rows", status.alias("status")))


def duplicate_delivery_report(spark: SparkSession, base: str) -> DataFrame:
    """Deliveries in which the landing repeated rows, with how many rows came twice."""
    rows = InputTables(spark, base).screenings
    copies = together(rows, rows.columns).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_delivery = copies.groupBy(*DELIVERY).agg(F.sum("_n").alias("rows"),
                                                 F.count(F.lit(1)).alias("distinct_rows"))
    return (per_delivery.withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))
            .where(F.col("repeated_rows") > 0)
            .select(*DELIVERY, F.col("rows").cast("long").alias("rows"), "distinct_rows",
                    F.col("repeated_rows").cast("long").alias("repeated_rows")))


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC landing day: distinct rows, late rows, rows dated after landing, rows without
    a test time, and the greatest landing lag in days."""
    rows = drop_duplicates(InputTables(spark, base).screenings)
    taken, received = F.col("taken_at"), F.col("received_at")
    lag = F.when(taken <= received, days_between("received_at", "taken_at"))
    return (rows.groupBy(utc_date("received_at").alias("received_date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(is_late()).alias("late_rows"),
                 F.count_if(taken > received).alias("future_rows"),
                 F.count_if(taken.isNull()).alias("no_time_rows"),
                 F.max(lag).alias("max_lag_days")))


def rapid_resubmissions(spark: SparkSession, base: str,
                        max_seconds: int = RESUBMISSION_SECONDS) -> DataFrame:
    """Pairs of lines in one delivery with identical answers taken at most ``max_seconds`` apart.

    Rows with equal answers are brought together once, in order of test time, and each looks only at
    those taken within the limit after it.  Landing repeats count once.
    """
    keys = [*DELIVERY, *SCREENING_ANSWER_COLUMNS]
    soon = Window.partitionBy(*keys).orderBy("_t").rangeBetween(0, max_seconds * 1_000_000)
    rows = (InputTables(spark, base).screenings.where(F.col("taken_at").isNotNull())
            .select(*keys, "line_no", F.unix_micros("taken_at").alias("_t")))
    # A set, so that lines landed twice are in it once.
    near = rows.select(*DELIVERY, "line_no", "_t", F.collect_set(F.struct("line_no", "_t")).over(soon).alias("_near"))
    later = F.filter("_near", lambda o: ((o["_t"] > F.col("_t")) & (o["line_no"] != F.col("line_no")))
                     | ((o["_t"] == F.col("_t")) & (o["line_no"] > F.col("line_no"))))
    pairs = near.where(F.size("_near") > 1).select(*DELIVERY, "line_no", "_t", F.explode(later).alias("_o"))
    return pairs.select(*DELIVERY, F.least("line_no", "_o.line_no").alias("first_line"),
                        F.greatest("line_no", "_o.line_no").alias("second_line"),
                        ((F.col("_o._t") - F.col("_t")) / F.lit(1_000_000.0)).alias("seconds_apart")).distinct()


def mismatch_rate_by_site(spark: SparkSession, base: str) -> DataFrame:
    """Per sending site, the share of distinct rows whose reported score disagrees with the item sum."""
    t = InputTables(spark, base)
    flagged = F.coalesce(sum_columns(ITEM_COLUMNS) != F.col("result"), F.lit(False))
    per_delivery = (drop_duplicates(t.screenings).groupBy(*DELIVERY)
                    .agg(F.count(F.lit(1)).alias("_rows"), F.count_if(flagged).alias("_flagged")))
    sites = _manifest_deliveries(t.upload_files)
    return (per_delivery.join(sites, DELIVERY, "left").groupBy("site_code")
            .agg(F.sum("_rows").cast("long").alias("rows"), F.sum("_flagged").cast("long").alias("flagged"))
            .withColumn("pct_flagged", pct_half_up(F.col("flagged"), F.col("rows"))))


# DuckDB statements for the checks of these queries.
_LATE = "coalesce(epoch_us(received_at) - epoch_us(taken_at) > 604800000000, false)"

SITE_VOLUME_REPORT_SQL = f"""
WITH f AS (SELECT *, min(received_at) OVER (PARTITION BY source_file) AS first_at FROM upload_files),
listed AS (SELECT site_code, count(*) AS deliveries, count(*) FILTER (WHERE received_at > first_at) AS resent
           FROM f GROUP BY site_code),
d AS (SELECT source_file, received_at, count(*) AS n, count(*) FILTER (WHERE {_LATE}) AS late
      FROM screenings GROUP BY ALL),
landed AS (SELECT m.site_code, sum(d.n) AS export_rows, sum(d.late) AS late_rows
           FROM (SELECT DISTINCT site_code, source_file, received_at FROM upload_files) m
           JOIN d USING (source_file, received_at) GROUP BY m.site_code)
SELECT l.site_code, l.deliveries, l.resent, coalesce(x.export_rows, 0)::BIGINT AS export_rows,
       coalesce(x.late_rows, 0)::BIGINT AS late_rows
FROM listed l LEFT JOIN landed x USING (site_code)
"""

FILE_RECONCILIATION_SQL = """
WITH e AS (SELECT source_file, received_at, count(DISTINCT line_no) AS n FROM screenings GROUP BY ALL),
u AS (SELECT source_file, count(*) AS n FROM upload_lines WHERE line_no > 1 GROUP BY ALL),
j AS (SELECT f.*, CAST(CASE WHEN f.channel = 'export' THEN coalesce(e.n, 0)
                            WHEN f.channel = 'upload' THEN coalesce(u.n, 0) ELSE 0 END AS BIGINT) AS actual_rows
      FROM upload_files f LEFT JOIN e USING (source_file, received_at) LEFT JOIN u USING (source_file))
SELECT file_id, source_file, channel, declared_rows, actual_rows,
       CASE WHEN declared_rows IS NULL THEN 'unknown' WHEN actual_rows = 0 THEN 'missing'
            WHEN actual_rows = declared_rows THEN 'match' ELSE 'mismatch' END AS status
FROM j
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT source_file, received_at, sum(n)::BIGINT AS rows, count(*) AS distinct_rows,
       (sum(n) - count(*))::BIGINT AS repeated_rows
FROM (SELECT *, count(*) AS n FROM screenings GROUP BY ALL)
GROUP BY source_file, received_at HAVING sum(n) > count(*)
"""

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS received_date, count(*) AS rows,
       count(*) FILTER (WHERE {_LATE}) AS late_rows,
       count(*) FILTER (WHERE taken_at > received_at) AS future_rows,
       count(*) FILTER (WHERE taken_at IS NULL) AS no_time_rows,
       max(CASE WHEN taken_at <= received_at
                THEN (epoch_us(received_at) - epoch_us(taken_at)) / 86400000000.0 END)::DOUBLE AS max_lag_days
FROM (SELECT DISTINCT * FROM screenings) GROUP BY ALL
"""

_ANSWERS_EQUAL = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in SCREENING_ANSWER_COLUMNS)
RAPID_RESUBMISSIONS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM screenings WHERE taken_at IS NOT NULL)
SELECT DISTINCT a.source_file, a.received_at, a.line_no AS first_line, b.line_no AS second_line,
       abs(epoch_us(a.taken_at) - epoch_us(b.taken_at)) / 1000000.0 AS seconds_apart
FROM r a JOIN r b ON a.source_file = b.source_file AND a.received_at = b.received_at
  AND a.line_no < b.line_no AND {_ANSWERS_EQUAL}
  AND abs(epoch_us(a.taken_at) - epoch_us(b.taken_at)) <= 120 * 1000000
"""

MISMATCH_RATE_BY_SITE_SQL = f"""
WITH d AS (SELECT source_file, received_at, count(*) AS n,
                  count(*) FILTER (WHERE coalesce(({' + '.join(ITEM_COLUMNS)}) <> result, false)) AS flagged
           FROM (SELECT DISTINCT * FROM screenings) GROUP BY ALL),
s AS (SELECT m.site_code, sum(d.n)::BIGINT AS rows, sum(d.flagged)::BIGINT AS flagged
      FROM d LEFT JOIN (SELECT DISTINCT site_code, source_file, received_at FROM upload_files) m
      USING (source_file, received_at) GROUP BY m.site_code)
SELECT site_code, rows, flagged,
       CASE WHEN rows > 0 THEN (2000 * flagged + rows) // (2 * rows) / 10.0 END AS pct_flagged FROM s
"""
