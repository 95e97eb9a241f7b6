"""Questions asked of stored tables by name, and the star schema with a time dimension."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.calendar import utc_date
from strata.functions.numbers import mean_half_up, pct_half_up
from strata.operators.keys import add_row_id
from strata.operators.star import build_dimension, lookup_key
from strata.plans.bronze import RAW_TABLE, run_start
from strata.plans.factors import association
from strata.plans.gold import DIMENSIONS, FACT_COLUMNS, FACT_TABLE, dimension
from strata.plans.pipeline import gold_star_build, run_refresh
from strata.plans.screening import AGE_BAND_SQL, with_clean_sql
from strata.plans.silver import CLEAN_TABLE, write_clean
from strata.sources.storage import Workspace, name_table
from strata.sources.tables import InputTables

#: One catalog schema per layer.
RAW_SCHEMA, CLEAN_SCHEMA, STAR_SCHEMA = "screening_raw", "screening_clean", "screening_star"
STAR_TABLES = [*(d.name for d in DIMENSIONS), FACT_TABLE]
FACTORS = {"age_band": "age_band", "gender": "gender", "jaundice": "jaundice", "family_history": "family_history",
           "ethnicity": "ethnicity", "country": "country", "respondent": "respondent", "used_app_before": "used_app_before"}

#: The star with test dates has a schema of its own, so that it can lie beside the plain one.
TIME_TABLE, TIME_STAR_SCHEMA = "dim_time", "screening_star_time"
#: The segment questions: grouping columns, and whether the mean score is asked.
SEGMENTS = {
    "age_gender": (["age_band", "gender"], False),
    "family_history": (["family_history"], False),
    "jaundice": (["jaundice"], False),
    "respondent": (["respondent"], True),
    "country": (["country"], False),
    "prior_app_use": (["used_app_before"], True),
    "age_band": (["age_band"], False),
}


def star_associations(spark: SparkSession, schema: str = STAR_SCHEMA) -> DataFrame:
    """How strongly each respondent factor goes with a positive screening, from the star stored
    under ``schema``; no raw row is read or cleaned again."""
    wide = spark.table(f"{schema}.{FACT_TABLE}").select("is_positive", *(d.id_col for d in DIMENSIONS))
    for spec in DIMENSIONS:
        wide = wide.join(spark.table(f"{schema}.{spec.name}"), spec.id_col)
    return association(wide, FACTORS)


def association_report(spark: SparkSession, base: str, ws: Workspace | None = None) -> DataFrame:
    """Store the star schema under names, then rate every respondent factor from it."""
    ws = ws or Workspace.fresh(spark, "association")
    gold_star_build(spark, base, ws)
    for table in STAR_TABLES:
        name_table(ws, table, STAR_SCHEMA)
    return star_associations(spark)


def describe_columns(table: DataFrame, name: str, without_range: tuple[str, ...] = ()) -> DataFrame:
    """One row per column: type, rows, NULLs, distinct values and the range of whole numbers.

    Columns whose names start with ``_`` hold run stamps and are left out.  Values are counted per
    column before they are compared, so common ones travel once a task.
    """
    columns = [f for f in table.schema.fields if not f.name.startswith("_")]
    whole = [f.name for f in columns if f.dataType.simpleString() in ("int", "bigint") and f.name not in without_range]
    cells = F.array(*[F.struct(
        F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
        F.col(f.name).cast("string").alias("text"),
        (F.col(f.name) if f.name in whole else F.lit(None)).cast("long").alias("number")) for f in columns])
    values = table.select(F.inline(cells)).groupBy("column_name", "data_type", "text", "number").agg(
        F.count(F.lit(1)).alias("n"))
    found = values.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("text").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("text").alias("distinct_values"), F.min("number").alias("min_value"), F.max("number").alias("max_value"))
    # Columns of an empty table are described as well.
    listed = table.sparkSession.createDataFrame(
        [(name, f.name, f.dataType.simpleString()) for f in columns], "table_name string, column_name string, data_type string")
    zero = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "nulls", "distinct_values")]
    return listed.join(found, "column_name", "left").select(
        "table_name", "column_name", "data_type", *zero, "min_value", "max_value")


def data_catalog(spark: SparkSession, base: str, ws: Workspace | None = None) -> DataFrame:
    """Store the raw, clean and star tables under names, one schema per layer, and describe every
    column of the named tables."""
    ws = ws or Workspace.fresh(spark, "catalog")
    run_refresh(spark, base, ws)
    placed = {RAW_TABLE: RAW_SCHEMA, CLEAN_TABLE: CLEAN_SCHEMA, **dict.fromkeys(STAR_TABLES, STAR_SCHEMA)}
    return reduce(DataFrame.unionByName, [
        describe_columns(name_table(ws, table, schema), table, without_range=("screening_id",))
        for table, schema in placed.items()])


def star_time_dimension(spark: SparkSession, base: str, ws: Workspace | None = None) -> DataFrame:
    """Write the star schema with a dimension of test dates; returns that dimension with the number
    of stored facts per date.  Screenings without a test time belong to a member of their own."""
    ws = ws or Workspace.fresh(spark, "star-time")
    tables = InputTables(spark, base)
    clean = write_clean(tables.screenings, ws, run_start())[0].withColumn("test_date", utc_date("taken_at"))
    date = F.col("test_date")
    time = ws.write(build_dimension(clean, ["test_date"], "time_id", ["test_date"], {
        "year": lambda d: F.year(date), "quarter": lambda d: F.quarter(date), "month": lambda d: F.month(date),
        "weekday": lambda d: F.weekday(date) + 1}), TIME_TABLE)
    fact = lookup_key(clean, time, ["test_date"], "time_id")
    for spec in DIMENSIONS:
        stored = ws.write(dimension(clean, spec, tables.age_bands), spec.name)
        fact = lookup_key(fact, stored, list(spec.keys), spec.id_col)
    fact = ws.write(add_row_id(fact, "screening_id").select(*FACT_COLUMNS, "time_id"), FACT_TABLE)
    counts = fact.groupBy("time_id").agg(F.count(F.lit(1)).alias("screenings"))
    return time.join(counts, "time_id").select(
        "time_id", "test_date", "year", "quarter", "month", "weekday", "screenings")


def star_rates(spark: SparkSession, schema: str = TIME_STAR_SCHEMA) -> DataFrame:
    """Every segment question by quarter of the test date, from the star stored under ``schema``.

    Facts are first counted per combination of dimension members, so that the seven questions are
    asked of those counts and no raw or clean row is read again.
    """
    time = spark.table(f"{schema}.{TIME_TABLE}").select("time_id", F.trunc("test_date", "quarter").alias("quarter_start"))
    ids = [d.id_col for d in DIMENSIONS]
    counts = spark.table(f"{schema}.{FACT_TABLE}").join(time, "time_id").groupBy("quarter_start", *ids).agg(
        F.count(F.lit(1)).alias("total"), F.count_if("is_positive").alias("positives"),
        F.sum(F.col("score").cast("long")).alias("score_sum"), F.count("score").alias("scores"))
    for spec in DIMENSIONS:
        counts = counts.join(spark.table(f"{schema}.{spec.name}"), spec.id_col)
    text = lambda columns, i: (F.col(columns[i]).cast("string") if i < len(columns) else F.lit(None).cast("string"))
    segments = F.array(*[F.struct(F.lit(question).alias("question"), text(columns, 0).alias("group_1"),
                                  text(columns, 1).alias("group_2"), F.lit(scored).alias("scored"))
                         for question, (columns, scored) in SEGMENTS.items()])
    measures = ["total", "positives", "score_sum", "scores"]
    found = counts.select("quarter_start", *measures, F.inline(segments)).groupBy(
        "question", "quarter_start", "group_1", "group_2", "scored").agg(*[F.sum(m).alias(m) for m in measures])
    mean = F.when(F.col("scored"), mean_half_up(F.col("score_sum"), F.col("scores")))
    return found.select("question", "quarter_start", "group_1", "group_2", "total", "positives", mean.alias("mean_score"),
                        pct_half_up(F.col("positives"), F.col("total")).alias("pct_positive"))


def stored_star_rates(spark: SparkSession, base: str, ws: Workspace | None = None) -> DataFrame:
    """Store the star schema with test dates under names, then answer all segment questions from it."""
    ws = ws or Workspace.fresh(spark, "star-rates")
    star_time_dimension(spark, base, ws)
    for table in [*STAR_TABLES, TIME_TABLE]:
        name_table(ws, table, TIME_STAR_SCHEMA)
    return star_rates(spark)


# DuckDB statements for the same results.
STAR_TIME_DIMENSION_SQL = with_clean_sql("""
SELECT row_number() OVER (ORDER BY d NULLS FIRST) AS time_id, d AS test_date, year(d) AS year, quarter(d) AS quarter,
       month(d) AS month, isodow(d) AS weekday, n AS screenings
FROM (SELECT CAST(taken_at AT TIME ZONE 'UTC' AS DATE) AS d, count(*) AS n FROM clean GROUP BY 1)
""")


def _segment_sql(question: str, columns: list[str], scored: bool) -> str:
    first, second = (f"CAST({c} AS VARCHAR)" for c in [*columns, "NULL"][:2])
    mean = "floor(avg(CAST(score AS DECIMAL(18, 6))) * 100 + 0.5) / 100" if scored else "CAST(NULL AS DOUBLE)"
    return f"""SELECT '{question}' AS question, CAST(date_trunc('quarter', taken_at AT TIME ZONE 'UTC') AS DATE) AS quarter_start,
       {first} AS group_1, {second} AS group_2, count(*) AS total, count(*) FILTER (WHERE is_positive) AS positives,
       {mean} AS mean_score, (2000 * count(*) FILTER (WHERE is_positive) + count(*)) // (2 * count(*)) / 10 AS pct_positive
FROM banded GROUP BY ALL"""


STORED_STAR_RATES_SQL = with_clean_sql(f""", banded AS (SELECT *, {AGE_BAND_SQL} AS age_band FROM clean)
""" + "\nUNION ALL\n".join(_segment_sql(question, *segment) for question, segment in SEGMENTS.items()))
