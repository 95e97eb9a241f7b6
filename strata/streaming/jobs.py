"""The streaming jobs: landing deduplication, continuous cleaning, running rates per
country, hourly counts by test time with late rows routed aside, and a daily quality
monitor."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.booleans import TRUTHY
from strata.functions.calendar import utc_date, utc_hour_start
from strata.functions.numbers import pct_half_up
from strata.operators.quality import missing_condition
from strata.plans.deliveries import is_late
from strata.plans.quality import invalid_row_rules
from strata.plans.screening import CLEAN_COLUMNS, clean_rows, with_clean_sql
from strata.sources.storage import Workspace
from strata.sources.tables import SCREENING_COLUMNS
from strata.streaming.common import (
    ResultTable,
    append_to_table,
    run_available,
    screening_stream,
    upsert_each_batch,
    use_disk_state,
)

DELIVERED_LINE = ["source_file", "line_no", "received_at"]
LATE_AFTER = dt.timedelta(days=7)


def dedup_landing(spark: SparkSession, base: str, ws: Workspace, table: str = "landed",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream screening rows into ``table``, keeping one copy of each delivered line.

    File, line and landing time identify a delivered line.  These three are the streaming state;
    every one is kept, so the result is exact whatever the arrival order.
    """
    use_disk_state(spark)
    stream = screening_stream(spark, base, max_files_per_trigger=max_files_per_trigger)
    return append_to_table(stream.dropDuplicates(DELIVERED_LINE), ws, table, f"{table}_checkpoint")


def stream_landing_dedup(spark: SparkSession, base: str, ws: Workspace | None = None) -> DataFrame:
    """Drop rows the at-least-once landing delivered more than once, as a stream."""
    ws = ws or Workspace.fresh(spark, "landing")
    return dedup_landing(spark, base, ws).select(SCREENING_COLUMNS)


def clean_stream(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Cleaned screening rows, deduplicated against everything emitted before (this or any
    earlier batch)."""
    use_disk_state(spark)
    stream = screening_stream(spark, base, max_files_per_trigger=max_files_per_trigger)
    return clean_rows(stream).dropDuplicates(CLEAN_COLUMNS)


def streaming_clean(spark: SparkSession, base: str, ws: Workspace | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean screening rows continuously, appending to the clean table without duplicates."""
    ws = ws or Workspace.fresh(spark, "stream-clean")
    stream = clean_stream(spark, base, max_files_per_trigger)
    return append_to_table(stream, ws, "clean", "clean_checkpoint").select(CLEAN_COLUMNS)


def _country_rates(batch: DataFrame) -> DataFrame:
    return batch.select("country", "total", "positives",
                        pct_half_up(F.col("positives"), F.col("total")).alias("pct_positive"))


def streaming_rate_by_country(spark: SparkSession, base: str, ws: Workspace | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """A running positive rate per country over the cleaned stream, updated every batch."""
    ws = ws or Workspace.fresh(spark, "stream-rates")
    counts = (clean_stream(spark, base, max_files_per_trigger).groupBy("country")
              .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("is_positive")).alias("positives")))
    result = ResultTable(ws, "country_rates")
    writer = counts.writeStream.outputMode("update").foreachBatch(
        upsert_each_batch(result, ["country"], _country_rates))
    run_available(writer, ws.path("country_rates_checkpoint"))
    return _current_or_empty(spark, result, "country string, total bigint, positives bigint, pct_positive double")


def _current_or_empty(spark: SparkSession, table: ResultTable, ddl: str) -> DataFrame:
    current = table.current()
    return current if current is not None else spark.createDataFrame([], ddl)


CLOSED_HOURS = "closed_hours"


def _hourly_table(ws: Workspace) -> ResultTable:
    return ResultTable(ws, "hourly_counts")


def hourly_counts(spark: SparkSession, ws: Workspace) -> DataFrame:
    """The stored counts per hour with ``is_final``: whether landing time has passed the hour's end by
    the lateness limit, so that no on-time row for it can still arrive."""
    counts = _current_or_empty(spark, _hourly_table(ws), "window_start timestamp, on_time bigint, late bigint, "
                                                         "positives_on_time bigint, last_landing timestamp")
    newest = counts.agg(F.max("last_landing").alias("newest"))
    closes = F.col("window_start") + F.lit(dt.timedelta(hours=1) + LATE_AFTER)
    # One row holds the newest landing time.
    return counts.join(F.broadcast(newest)).withColumn("is_final", F.col("newest") >= closes).drop("newest", "last_landing")


def emit_closed_hours(spark: SparkSession, ws: Workspace) -> None:
    """Append the on-time counts of hours that have become final since the last call to table ``closed_hours``."""
    final = hourly_counts(spark, ws).where("is_final").select("window_start", "on_time", "positives_on_time")
    if ws.exists(CLOSED_HOURS):
        final = final.join(ws.read(CLOSED_HOURS, final.schema).select("window_start"), "window_start", "left_anti")
    ws.write(final, CLOSED_HOURS, mode="append")


def streaming_hourly_screenings(spark: SparkSession, base: str, ws: Workspace | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Screenings per UTC hour of test time, on time and late (landed more than seven days
    after the test), from the deduplicated landing stream.

    The first stage deduplicates landed rows into a table; the second streams that table and keeps
    running counts per hour, which every batch merges into the result.  No row is dropped for being
    late, so the counts do not depend on how the rows were split into runs.  Once landing time has passed an
    hour by the lateness limit, its on-time counts go to table ``closed_hours``, each hour once.
    """
    ws = ws or Workspace.fresh(spark, "stream-hourly")
    landed = dedup_landing(spark, base, ws, max_files_per_trigger=max_files_per_trigger)
    late = is_late()
    positive = F.coalesce(F.lower(F.col("class_asd")).isin(*TRUTHY), F.lit(False))
    hourly = (spark.readStream.schema(landed.schema).parquet(ws.path("landed"))
              .where(F.col("taken_at").isNotNull())
              .groupBy(utc_hour_start("taken_at").alias("window_start"))
              .agg(F.count_if(~late).alias("on_time"), F.count_if(late).alias("late"),
                   F.count_if(~late & positive).alias("positives_on_time"), F.max("received_at").alias("last_landing")))
    merge = upsert_each_batch(_hourly_table(ws), ["window_start"], lambda batch: batch)

    def merge_and_close(batch: DataFrame, batch_id: int) -> None:
        merge(batch, batch_id)
        emit_closed_hours(spark, ws)

    writer = hourly.writeStream.outputMode("update").foreachBatch(merge_and_close)
    run_available(writer, ws.path("hourly_checkpoint"))
    return hourly_counts(spark, ws).drop("is_final")


_DAILY_COUNTS = ["rows", "missing_age", "missing_ethnicity", "missing_relation", "unread_outcome"]


def _daily_figures(batch: DataFrame) -> DataFrame:
    def pct(c: str):
        return F.lit(100.0) * F.col(c) / F.col("rows")

    return batch.select("received_date", "rows", pct("missing_age").alias("missing_age_pct"),
                        pct("missing_ethnicity").alias("missing_ethnicity_pct"),
                        pct("missing_relation").alias("missing_relation_pct"), "unread_outcome")


def daily_quality_monitor(spark: SparkSession, base: str, ws: Workspace | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Missing values and unreadable outcomes per UTC landing day, updated as batches land."""
    ws = ws or Workspace.fresh(spark, "stream-quality")
    use_disk_state(spark)
    stream = screening_stream(spark, base, max_files_per_trigger=max_files_per_trigger)
    markers = ("?",)
    counts = stream.groupBy(utc_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(missing_condition(stream, "age", markers)).alias("missing_age"),
        F.count_if(missing_condition(stream, "ethnicity", markers)).alias("missing_ethnicity"),
        F.count_if(missing_condition(stream, "relation", markers)).alias("missing_relation"),
        F.count_if(invalid_row_rules(stream)["outcome_unread"]).alias("unread_outcome"))
    result = ResultTable(ws, "daily_quality")
    writer = counts.writeStream.outputMode("update").foreachBatch(
        upsert_each_batch(result, ["received_date"], _daily_figures))
    run_available(writer, ws.path("daily_quality_checkpoint"))
    return _current_or_empty(spark, result, "received_date date, rows bigint, missing_age_pct double, "
                                            "missing_ethnicity_pct double, missing_relation_pct double, "
                                            "unread_outcome bigint")


# DuckDB statements for the checks of these jobs' final results.
STREAMING_CLEAN_SQL = with_clean_sql("SELECT * FROM clean")

STREAMING_RATE_BY_COUNTRY_SQL = with_clean_sql(
    "SELECT country, count(*) AS total, count(*) FILTER (WHERE is_positive) AS positives, "
    "CASE WHEN count(*) > 0 THEN (2000 * count(*) FILTER (WHERE is_positive) + count(*)) // (2 * count(*)) / 10.0 END "
    "AS pct_positive FROM clean GROUP BY country")

STREAM_LANDING_DEDUP_SQL = "SELECT DISTINCT * FROM screenings"

STREAMING_HOURLY_SCREENINGS_SQL = """
SELECT to_timestamp((epoch_us(taken_at) // 3600000000) * 3600) AS window_start,
       count(*) FILTER (WHERE NOT late) AS on_time, count(*) FILTER (WHERE late) AS late,
       count(*) FILTER (WHERE NOT late AND lower(class_asd) IN ('yes', 'y', '1')) AS positives_on_time
FROM (SELECT *, epoch_us(received_at) - epoch_us(taken_at) > 604800000000 AS late
      FROM (SELECT DISTINCT * FROM screenings) WHERE taken_at IS NOT NULL)
GROUP BY ALL
"""

_MISS = "count(*) FILTER (WHERE {c} IS NULL OR trim({c}, ' ') = '?')"
DAILY_QUALITY_MONITOR_SQL = f"""
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS received_date, count(*) AS rows,
       100.0::DOUBLE * {_MISS.format(c='age')} / count(*) AS missing_age_pct,
       100.0::DOUBLE * {_MISS.format(c='ethnicity')} / count(*) AS missing_ethnicity_pct,
       100.0::DOUBLE * {_MISS.format(c='relation')} / count(*) AS missing_relation_pct,
       count(*) FILTER (WHERE class_asd IS NOT NULL AND trim(class_asd, ' ') <> '?'
                          AND lower(class_asd) NOT IN ('yes', 'y', '1', 'no', 'n', '0')) AS unread_outcome
FROM screenings GROUP BY ALL
"""
