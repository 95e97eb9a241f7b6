"""Run stamps, row ids, whole reports, and reading back what was stored for later questions."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from strata.functions.text import decimal_text
from strata.plans import analysis, bronze, history, named, quality, release, reports, silver, steps
from strata.sources.storage import Workspace
from strata.sources.tables import SCREENING_COLUMNS
from strata.streaming import silence
from tests.helpers import assert_same_rows, data_dir, normalized


def same(one, other):
    return normalized(tuple(r) for r in one.collect()) == normalized(tuple(r) for r in other.collect())


def test_layers_carry_the_time_of_their_run(spark):
    base, before = data_dir("sf0.001"), dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    raw = bronze.bronze_ingest(spark, base)
    assert same(raw.select(SCREENING_COLUMNS), spark.read.parquet(f"{base}/screenings.parquet").select(SCREENING_COLUMNS))
    clean, _ = silver.write_clean(raw, Workspace.fresh(spark), bronze.run_start())
    for table, stamp in ((raw, "_ingested_at"), (clean, "_processed_at")):
        (row,) = table.select(F.unix_seconds(stamp).alias("at")).distinct().collect()
        assert before.timestamp() <= row.at <= dt.datetime.now(dt.timezone.utc).timestamp()


def test_row_ids_are_unique(spark):
    rows = steps.fact_row_id(spark, data_dir("sf0.001"))
    assert rows.select("screening_id").distinct().count() == rows.count() == silver.silver_clean(spark, data_dir("sf0.001")).count()


def test_a_decimal_needs_digits_on_both_sides_of_its_point(spark):
    texts = ["25", " 25.0 ", "-3", "+4.5", "25.", ".5", ".", "", "1e3", "1,5", "٣", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(decimal_text("t")).collect()
    assert [r[0] for r in found] == [25.0, 25.0, -3.0, 4.5] + [None] * 8


def test_question_report_agrees_with_the_single_questions(spark):
    base = data_dir("sf0.001")
    report = reports.screening_questions_report(spark, base)
    for name, job in (("rate_by_age_gender", analysis.rate_by_age_gender), ("top_countries", analysis.top_countries)):
        assert same(report.where(F.col("question") == name).select("total", "pct_positive"), job(spark, base).select("total", "pct_positive"))
    scored = report.where("question = 'rate_by_respondent'").select("total", "mean_score", "pct_positive")
    assert same(scored, analysis.rate_by_respondent(spark, base).drop("respondent"))


def test_quality_report_agrees_with_the_single_checks(spark):
    base = data_dir("sf0.001")
    report = reports.quality_report(spark, base).cache()
    figure = lambda layer, check: report.where((F.col("layer") == layer) & (F.col("check") == check)).select("subject", "value")
    assert same(figure("raw", "missing_pct"), quality.completeness_raw(spark, base))
    assert same(figure("clean", "missing_pct"), quality.completeness_clean(spark, base))
    assert figure("raw", "duplicate_groups").first().value == quality.duplicate_groups_raw(spark, base).count()
    assert figure("clean", "score_mismatch_rows").first().value == quality.score_mismatch_rows(spark, base).count()
    profile = quality.age_profile_raw(spark, base).first()
    assert [figure("raw", f"age_{s}").first().value for s in ("min", "max", "mean")] == list(profile)


def test_past_states_are_read_from_the_history(spark):
    base = data_dir("odd")
    stored = history.line_history_as_of(spark, base)
    rows = spark.read.parquet(f"{base}/screenings.parquet")
    for moment in (dt.datetime(2024, 1, 1), dt.datetime(2025, 9, 1), dt.datetime(2026, 6, 15, 12), dt.datetime(2030, 1, 1)):
        landed = rows.where(F.col("received_at") <= F.lit(moment).cast("timestamp"))
        values = F.struct(*history.COMPARED_COLUMNS)
        latest = landed.groupBy(*history.LINE).agg(F.max_by(values, "received_at").alias("v")).select(*history.LINE, "v.*")
        assert same(history.lines_as_of(stored, moment), latest)


def test_questions_are_asked_of_the_stored_star_alone(spark):
    base = data_dir("sf0.001")
    first = named.stored_star_rates(spark, base).collect()
    again = named.star_rates(spark)
    assert normalized(map(tuple, first)) == normalized(map(tuple, again.collect()))
    assert "screenings.parquet" not in again._jdf.queryExecution().executedPlan().toString()


def test_release_says_what_was_withheld(spark, tmp_path):
    ws = Workspace(spark, str(tmp_path))
    released = release.anonymous_release(spark, data_dir("odd"), ws)
    report, clean = ws.read("release_report").first(), ws.read("clean").count()
    assert released.count() + report.left_out == clean and report.left_out < release.LEAST_ROWS
    for column in release.PROFILE:
        assert report[f"{column}_withheld"] == released.where(F.col(column) == release.WITHHELD).count()
    assert released.groupBy(*release.PROFILE).count().where(F.col("count") < release.LEAST_ROWS).isEmpty()


def test_silence_alerts_do_not_depend_on_batches_and_restarts(spark, tmp_path):
    # Made-up deliveries: site a pauses 1, 1, 5 and 2 days, site b once for 3, site c sends once.
    days = {"a": [1, 2, 3, 8, 10], "b": [1, 4], "c": [5], "d": [20]}
    table = sorted((day, site) for site, found in days.items() for day in found)
    folder = tmp_path / "upload_files.parquet"
    folder.mkdir()
    template = pq.read_schema(os.path.join(data_dir("sf0.001"), "upload_files.parquet"))
    ws, alerts = Workspace(spark, str(tmp_path / "work")), []
    for n, part in enumerate((table[:4], table[4:7], table[7:])):
        rows = [{"file_id": i, "source_file": f"{s}{d}", "site_code": s, "received_at": dt.datetime(2026, 1, d, tzinfo=dt.timezone.utc)}
                for i, (d, s) in enumerate(part)]
        columns = {name: [r.get(name) for r in rows] for name in template.names}
        pq.write_table(pa.table(columns, schema=template), folder / f"{n}.parquet")
        found = silence.silent_sites(spark, str(tmp_path), ws)
        alerts.append({(r.site_code, r.last_arrival.day, r.silent_from.day, r.resumed_at and r.resumed_at.day) for r in found.collect()})
    assert alerts == [set(), {("a", 3, 4, 8), ("b", 4, 7, None)}, {("a", 3, 4, 8), ("b", 4, 7, None), ("a", 10, 15, None)}]
    view = silence.SILENT_SITES_SQL.replace("FROM upload_files", f"FROM read_parquet('{folder}/*.parquet')")
    assert_same_rows(found, view, str(tmp_path / "none"))
