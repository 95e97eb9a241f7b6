"""Plan shape: work stays in the JVM, lookups are hash joins, filters and pruning reach the scan."""

from pyspark.sql import functions as F

from strata.plans import analysis, corrections, deliveries, pipeline, quality
from strata.plans.common import clean
from strata.sources.tables import InputTables
from tests.helpers import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rates_run_without_python(spark):
    plan = _plan(analysis.rate_by_age_gender(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "HashAggregate" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(quality.completeness_by_delivery(spark, data_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    schema = scan.split("ReadSchema: ")[1]
    assert schema.startswith("struct<source_file:string,received_at:timestamp,age:string,ethnicity:string,"
                             "relation:string>"), schema


def test_mismatch_filter_reaches_the_scan(spark):
    df = clean(spark, data_dir("sf0.001")).where(F.col("score") > 5)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(result), GreaterThan(result,5)]" in plan


def test_pairs_join_is_an_equi_join(spark):
    plan = _plan(deliveries.rapid_resubmissions(spark, data_dir("sf0.001")))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_box_plot_uses_no_join(spark):
    plan = _plan(quality.age_boxplot_stats(spark, data_dir("sf0.001")))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_fact_lookups_are_broadcast_hash_joins(spark):
    from strata.plans import gold
    from strata.plans.bronze import run_start
    from strata.plans.silver import write_clean
    from strata.sources.storage import Workspace
    from strata.sources.tables import InputTables

    tables = InputTables(spark, data_dir("sf0.001"))
    ws = Workspace.fresh(spark, "test-plan-fact")
    stored, _ = write_clean(tables.screenings, ws, run_start())
    dims = {spec.name: ws.write(gold.dimension(stored, spec, tables.age_bands), spec.name) for spec in gold.DIMENSIONS}
    plan = _plan(gold.assemble_fact(stored, dims))
    assert plan.count("BroadcastHashJoin") == 4
    assert "SortMergeJoin" not in plan and "NestedLoopJoin" not in plan
    assert "Exchange hashpartitioning" not in plan
    # Nothing forces the broadcast: a dimension over Spark's byte limit is joined by shuffle.
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in _plan(gold.assemble_fact(stored, dims))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_dense_keys_avoid_a_single_partition_window(spark):
    from strata.operators.keys import assign_dense_keys

    df = spark.range(1000).selectExpr("id % 97 AS x").distinct()
    plan = _plan(assign_dense_keys(df, ["x"], "id"))
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]


def _grouped_while_scanning(df) -> bool:
    """Whether a task that reads screenings groups them before they are dealt over tasks."""
    lines = _plan(df).splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan parquet" in line and "a1_score" in line)
    dealt = max(i for i in range(scan) if "Exchange" in lines[i])
    return any("Aggregate" in line for line in lines[dealt:scan])


def test_clean_rows_are_not_held_by_scan_tasks(spark):
    assert not _grouped_while_scanning(clean(spark, data_dir("sf0.001")))


def test_late_rows_are_not_held_by_scan_tasks(spark):
    assert not _grouped_while_scanning(deliveries.late_arrival_report(spark, data_dir("sf0.001")))


def test_site_mismatches_are_not_held_by_scan_tasks(spark):
    assert not _grouped_while_scanning(deliveries.mismatch_rate_by_site(spark, data_dir("sf0.001")))


def test_duplicate_groups_are_not_held_by_scan_tasks(spark):
    assert not _grouped_while_scanning(quality.duplicate_groups_raw(spark, data_dir("sf0.001")))


def test_audited_raw_rows_are_not_held_by_scan_tasks(spark):
    raw = InputTables(spark, data_dir("sf0.001")).screenings
    assert not _grouped_while_scanning(pipeline.raw_counts(raw))


def test_resent_files_are_found_without_shuffling_all_rows(spark):
    plan = _plan(corrections.resent_file_changes(spark, data_dir("sf0.001")))
    scan = plan[:plan.index("FileScan parquet")]
    assert "BroadcastHashJoin" in scan[scan.rindex("Exchange hashpartitioning"):]


def test_double_submissions_are_found_by_short_keys(spark):
    plan = _plan(corrections.double_submissions(InputTables(spark, data_dir("sf0.001")).screenings))
    assert "a1_score" not in plan[plan.index("Window"):plan.index("Exchange")]


def test_double_submissions_are_marked_where_lines_lie_together(spark):
    bucket = F.pmod(F.xxhash64("source_file"), F.lit(4)).cast("int")
    lines = InputTables(spark, data_dir("sf0.001")).screenings.withColumn("state_bucket", bucket).repartitionById(4, "state_bucket")
    assert _plan(corrections.with_repeats(lines, "state_bucket")).count("Exchange") == 1
