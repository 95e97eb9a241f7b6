"""Resuming after a stop: the ledgered ingest, the correction merge and the streaming jobs."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from strata.plans import corrections, incremental
from strata.plans.common import clean
from strata.plans.screening import CLEAN_COLUMNS
from strata.sources.storage import Workspace
from strata.sources.tables import SCREENING_COLUMNS, InputTables
from strata.streaming import jobs
from tests.helpers import assert_same_rows, data_dir


class Stop(Exception):
    pass


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ingest_resumes_after_a_stop_without_double_loading(spark):
    base = data_dir("sf0.001")
    ws = Workspace.fresh(spark, "test-ingest")
    calls = []

    def stop_on_second(batch_id):
        calls.append(batch_id)
        if len(calls) == 2:
            raise Stop()

    with pytest.raises(Stop):
        incremental.ingest_new_deliveries(spark, base, ws, deliveries_per_batch=3, on_batch_written=stop_on_second)
    incremental.ingest_new_deliveries(spark, base, ws, deliveries_per_batch=3)
    assert incremental.ingest_new_deliveries(spark, base, ws, deliveries_per_batch=3) == 0
    table = incremental.LedgeredTable(ws, "raw", incremental.RAW_SCHEMA).committed().select(SCREENING_COLUMNS)
    assert_same_rows(table, incremental.INCREMENTAL_INGEST_SQL, base)
    ledger = incremental.LedgeredTable(ws, "raw", incremental.RAW_SCHEMA).ledger()
    assert ledger.count() == ledger.select("source_file", "received_at").distinct().count()


def test_corrections_merge_in_any_order(spark):
    base = data_dir("sf0.001")
    rows = InputTables(spark, base).screenings
    late = rows.where("received_at >= '2025-07-01'")
    early = rows.where("received_at < '2025-07-01'")
    results = []
    for order in ((early, late), (late, early), (early, late, late)):
        state = incremental.BucketedState(Workspace.fresh(spark, "test-merge"), "lines", least_buckets=4)
        for part in order:
            out = incremental.merge_corrections(state, part)
        results.append(_multiset(out.select(*SCREENING_COLUMNS)))
    assert results[0] == results[1] == results[2]


def test_merge_buckets_grow_with_the_state_and_split_large_files(spark, monkeypatch):
    monkeypatch.setattr(incremental, "LINES_TOGETHER", 50)
    rows = InputTables(spark, data_dir("sf0.001")).screenings.dropDuplicates(["source_file", "line_no"]).cache()
    state = incremental.BucketedState(Workspace.fresh(spark, "test-growth"), "lines", rows_per_bucket=200, least_buckets=2)
    buckets, seen = [], None
    for limit in (100, 300, 1000, 5000):
        part = rows.where(F.col("line_no") <= limit)
        out = incremental.merge_corrections(state, part)
        seen = part.count()
        assert _multiset(out.select(*SCREENING_COLUMNS)) == _multiset(part.select(*SCREENING_COLUMNS))
        latest = state._latest()
        assert sum(r["rows"] for r in latest) == seen
        buckets.append(latest[0]["buckets"])
    assert buckets == sorted(buckets) and buckets[-1] >= seen / 400
    assert max(r["rows"] for r in latest) < 5 * seen / len(latest)


def test_merge_moves_only_files_that_came(spark):
    rows = InputTables(spark, data_dir("sf0.001")).screenings.dropDuplicates(["source_file", "line_no"]).cache()
    first, second = [r[0] for r in rows.select("source_file").distinct().orderBy("source_file").take(2)]
    ws = Workspace.fresh(spark, "test-moved")
    state = incremental.BucketedState(ws, "lines", rows_per_bucket=10**6)
    incremental.merge_corrections(state, rows.where(F.col("source_file") != second))
    again = rows.where(F.col("source_file").isin(first, second))
    out = incremental.merge_corrections(state, again)
    assert _multiset(out.select(*SCREENING_COLUMNS)) == _multiset(rows.select(*SCREENING_COLUMNS))
    newest = max(f for r in state._latest() for f in r["folders"])
    assert ws.read(f"lines/{newest}").count() == again.count()


def test_tests_count_once_in_files_that_the_merge_splits(spark, monkeypatch):
    monkeypatch.setattr(incremental, "LINES_TOGETHER", 5)
    base = data_dir("sf0.001")
    assert_same_rows(corrections.tests_counted_once(spark, base), corrections.TESTS_COUNTED_ONCE_SQL, base)


def _landing(base, parts=3):
    """A landing folder holding the screenings split by landing time into several files."""
    table = pq.read_table(os.path.join(base, "screenings.parquet"))
    table = table.sort_by([("received_at", "ascending")])
    folder = tempfile.mkdtemp(prefix="strata-landing-")
    target = os.path.join(folder, "screenings.parquet")
    os.makedirs(target)
    step = (table.num_rows + parts - 1) // parts
    files = []
    for i in range(parts):
        path = os.path.join(target, f"part-{i:03d}.parquet")
        files.append((path, table.slice(i * step, step)))
    return folder, files


def test_streaming_clean_resumes_across_runs(spark):
    base = data_dir("sf0.001")
    folder, files = _landing(base)
    ws = Workspace.fresh(spark, "test-stream-clean")
    for path, part in files[:2]:
        pq.write_table(part, path)
    jobs.streaming_clean(spark, folder, ws, max_files_per_trigger=1)
    pq.write_table(files[2][1], files[2][0])
    out = jobs.streaming_clean(spark, folder, ws, max_files_per_trigger=1)
    again = jobs.streaming_clean(spark, folder, ws, max_files_per_trigger=1)
    expected = clean(spark, base)
    assert _multiset(out) == _multiset(expected.select(CLEAN_COLUMNS))
    assert again.count() == out.count()


def test_streaming_aggregates_match_batch_over_several_batches(spark):
    base = data_dir("sf0.001")
    folder, files = _landing(base, parts=4)
    for path, part in files:
        pq.write_table(part, path)
    rates = jobs.streaming_rate_by_country(spark, folder, max_files_per_trigger=1)
    assert_same_rows(rates, jobs.STREAMING_RATE_BY_COUNTRY_SQL, base)
    hourly = jobs.streaming_hourly_screenings(spark, folder, max_files_per_trigger=1)
    assert_same_rows(hourly, jobs.STREAMING_HOURLY_SCREENINGS_SQL, base)
    daily = jobs.daily_quality_monitor(spark, folder, max_files_per_trigger=1)
    assert_same_rows(daily, jobs.DAILY_QUALITY_MONITOR_SQL, base)
    landed = jobs.stream_landing_dedup(spark, folder)
    assert_same_rows(landed, jobs.STREAM_LANDING_DEDUP_SQL, base)


def test_landing_dedup_keeps_every_line_when_older_files_land_last(spark):
    base = data_dir("sf0.001")
    folder, files = _landing(base, parts=2)
    ws = Workspace.fresh(spark, "test-late-landing")
    for (path, _), (_, part) in zip(files, reversed(files)):
        pq.write_table(part, path)
        jobs.dedup_landing(spark, folder, ws)
    assert_same_rows(ws.read("landed"), jobs.STREAM_LANDING_DEDUP_SQL, base)


def test_hourly_counts_do_not_depend_on_runs_that_split_a_delivery(spark):
    base = data_dir("sf0.001")
    folder, files = _landing(base, parts=2)
    ws = Workspace.fresh(spark, "test-hourly")
    for path, part in files:
        pq.write_table(part, path)
        hourly = jobs.streaming_hourly_screenings(spark, folder, ws)
    assert_same_rows(hourly, jobs.STREAMING_HOURLY_SCREENINGS_SQL, base)
    kinds = {r.is_final for r in jobs.hourly_counts(spark, ws).select("is_final").distinct().collect()}
    assert kinds == {True, False}


def test_loads_survive_an_empty_first_batch(spark):
    # Made-up manifest: the first listed file never arrived.
    folder = tempfile.mkdtemp(prefix="strata-empty-")
    rows = pq.read_table(os.path.join(data_dir("sf0.001"), "screenings.parquet"))
    files = pq.read_table(os.path.join(data_dir("sf0.001"), "upload_files.parquet")).to_pylist()
    first = max((f for f in files if f["channel"] == "export"), key=lambda f: f["received_at"])
    missing = {**first, "file_id": -1, "source_file": "never-arrived.csv",
               "received_at": first["received_at"] - dt.timedelta(days=1)}
    schema = pq.read_schema(os.path.join(data_dir("sf0.001"), "upload_files.parquet"))
    late = pc.greater_equal(rows["received_at"], pa.scalar(incremental.SECOND_LOAD_FROM, rows["received_at"].type))
    pq.write_table(rows.filter(late), os.path.join(folder, "screenings.parquet"))
    pq.write_table(pa.Table.from_pylist([missing, first], schema), os.path.join(folder, "upload_files.parquet"))
    loaded = incremental.incremental_ingest(spark, folder, deliveries_per_batch=1)
    assert {(r.source_file, r.received_at.timestamp()) for r in loaded.select("source_file", "received_at").collect()} == {
        (first["source_file"], first["received_at"].timestamp())}
    assert_same_rows(incremental.correction_upsert(spark, folder), incremental.CORRECTION_UPSERT_SQL, folder)


def test_each_hour_is_closed_once_with_its_final_counts(spark):
    base = data_dir("sf0.001")
    folder, files = _landing(base)
    ws, closed = Workspace.fresh(spark, "test-closed-hours"), []
    for path, part in files:
        pq.write_table(part, path)
        out = jobs.streaming_hourly_screenings(spark, folder, ws)
        closed.append({tuple(r) for r in ws.read("closed_hours").collect()})
    assert closed[0] < closed[1] < closed[2]
    final = {(r.window_start, r.on_time, r.positives_on_time) for r in out.collect()}
    assert closed[2] < final and len({c[0] for c in closed[2]}) == len(closed[2]) == ws.read("closed_hours").count()
