"""The layered job end to end, and the star-schema checks built on it."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.cleaning import together
from strata.plans.bronze import RAW_TABLE, land_raw, run_start
from strata.plans.gold import DIMENSIONS, FACT_TABLE, Star, denormalize, write_star
from strata.plans.silver import CLEAN_TABLE, CleanReport, write_clean
from strata.plans.screening import AGE_BAND_SQL, with_clean_sql
from strata.sources.storage import Workspace
from strata.sources.tables import InputTables, SCREENING_COLUMNS

log = logging.getLogger(__name__)

TABLE_ORDER = [RAW_TABLE, CLEAN_TABLE] + [d.name for d in DIMENSIONS] + [FACT_TABLE]


@dataclass
class Refresh:
    raw: DataFrame
    clean: DataFrame
    star: Star
    clean_report: CleanReport

    def tables(self) -> dict[str, DataFrame]:
        return {RAW_TABLE: self.raw, CLEAN_TABLE: self.clean, **self.star.dims, FACT_TABLE: self.star.fact}


def run_refresh(spark: SparkSession, base: str, ws: Workspace) -> Refresh:
    """Raw, then clean from the stored raw table, then the star from the stored clean table.

    Each layer reads its input back from storage, so a failure part way leaves the
    earlier layers whole and the lineage of each write starts at a table.
    """
    tables = InputTables(spark, base)
    started = run_start()
    raw, _ = land_raw(tables.screenings, ws, started)
    clean, report = write_clean(raw.select(SCREENING_COLUMNS), ws, started)
    star = write_star(clean, ws, tables.age_bands)
    return Refresh(raw, clean, star, report)


def _counts(spark: SparkSession, named: list[tuple[str, int]]) -> DataFrame:
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(named, schema)


def full_refresh(spark: SparkSession, base: str, ws: Workspace | None = None) -> DataFrame:
    """Rebuild raw, clean and star tables from all delivered rows; one row per written
    table with its row count as read back from storage."""
    ws = ws or Workspace.fresh(spark, "refresh")
    run = run_refresh(spark, base, ws)
    stored = run.tables()
    return _counts(spark, [(name, ws.read(name).count()) for name in TABLE_ORDER if name in stored])


def gold_star_build(spark: SparkSession, base: str, ws: Workspace | None = None) -> DataFrame:
    """Clean the delivered rows, then write the four dimensions and the fact; returns the
    fact as read back from storage."""
    ws = ws or Workspace.fresh(spark, "star")
    tables = InputTables(spark, base)
    clean, _ = write_clean(tables.screenings, ws, run_start())
    return write_star(clean, ws, tables.age_bands).fact


def star_denormalize(spark: SparkSession, base: str, ws: Workspace | None = None) -> DataFrame:
    """Build the star, then join the fact to its dimensions: one wide row per screening."""
    ws = ws or Workspace.fresh(spark, "star")
    tables = InputTables(spark, base)
    clean, _ = write_clean(tables.screenings, ws, run_start())
    return denormalize(write_star(clean, ws, tables.age_bands))


def integrity_checks(clean: DataFrame, star: Star) -> DataFrame:
    """Violations per check of a written star (0 everywhere for a correct build).

    One lazy plan: a union of one-row aggregates, with row counts shared through scalar
    subqueries, so the checks run as a single job and nothing passes through the driver.
    """
    fact = star.fact
    ids = [d.id_col for d in DIMENSIONS]

    def check(name: str, df: DataFrame, value) -> DataFrame:
        return df.select(F.lit(name).alias("check"), value.cast("long").alias("violations"))

    fact_rows = fact.agg(F.count(F.lit(1)).alias("n"))
    clean_rows = clean.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    parts = [
        check("fact_vs_clean_rows", fact_rows, F.abs(F.col("n") - clean_rows)),
        check("null_foreign_keys", fact.agg(F.count_if(_any([F.col(c).isNull() for c in ids])).alias("n")),
              F.col("n")),
    ]
    dangling = fact
    flags = []
    for spec in DIMENSIONS:
        present = star.dims[spec.name].select(F.col(spec.id_col).alias(f"_seen_{spec.id_col}")).distinct()
        dangling = dangling.join(present, dangling[spec.id_col] == present[f"_seen_{spec.id_col}"], "left")
        flags.append(F.col(spec.id_col).isNotNull() & F.col(f"_seen_{spec.id_col}").isNull())
    parts.append(check("dangling_foreign_keys", dangling.agg(F.count_if(_any(flags)).alias("n")), F.col("n")))

    member_dups, gaps = [], []
    for spec in DIMENSIONS:
        dim = star.dims[spec.name]
        n = dim.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
        stats = dim.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*[F.col(k) for k in spec.keys])).alias("members"),
            F.count_distinct(F.when(F.col(spec.id_col).between(F.lit(1), n), F.col(spec.id_col))).alias("in_range"),
        )
        member_dups.append(stats.select((F.col("rows") - F.col("members")).alias("v")))
        gaps.append(stats.select((F.col("rows") - F.col("in_range")).alias("v")))
    for name, frames in (("duplicate_members", member_dups), ("id_gaps", gaps)):
        total = reduce(DataFrame.unionByName, frames).agg(F.coalesce(F.sum("v"), F.lit(0)).alias("n"))
        parts.append(check(name, total, F.col("n")))
    parts.append(check("duplicate_fact_ids",
                       fact.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("screening_id").alias("ids")),
                       F.col("rows") - F.col("ids")))
    return reduce(DataFrame.unionByName, parts)


def _any(flags):
    out = F.lit(False)
    for f in flags:
        out = out | f
    return out


def star_integrity_check(spark: SparkSession, base: str, ws: Workspace | None = None) -> DataFrame:
    """Build the star, then check it: fact completeness, foreign keys, unique members, gap-free ids."""
    ws = ws or Workspace.fresh(spark, "star")
    tables = InputTables(spark, base)
    clean, _ = write_clean(tables.screenings, ws, run_start())
    return integrity_checks(clean, write_star(clean, ws, tables.age_bands))


def raw_counts(raw: DataFrame) -> DataFrame:
    """One row: the number of raw rows, and of different ones."""
    return (together(raw, raw.columns).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
            .agg(F.sum("n").alias("raw"), F.count(F.lit(1)).alias("raw_distinct")))


def row_count_audit(spark: SparkSession, base: str, ws: Workspace | None = None) -> DataFrame:
    """Rows at each layer of one full load and the rows deduplication removed."""
    ws = ws or Workspace.fresh(spark, "audit")
    run = run_refresh(spark, base, ws)
    raw_stats = raw_counts(run.raw.select(SCREENING_COLUMNS)).first()
    raw = raw_stats["raw"] or 0
    clean = run.clean.count()
    fact = run.star.fact.count()
    schema = T.StructType([T.StructField("stage", T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame(
        [("raw", raw), ("raw_distinct", raw_stats["raw_distinct"]), ("clean", clean),
         ("removed_as_duplicates", raw - clean), ("fact", fact)], schema)


# DuckDB statements for the checks of these jobs.
SILVER_CLEAN_SQL = with_clean_sql("SELECT * FROM clean")

STAR_DENORMALIZE_SQL = with_clean_sql(
    f"SELECT age, gender, {AGE_BAND_SQL} AS age_band, jaundice, family_history, ethnicity, country, "
    "respondent, used_app_before, age_desc, a1, a2, a3, a4, a5, a6, a7, a8, a9, a10, score, is_positive FROM clean")

STAR_INTEGRITY_CHECK_SQL = (
    "SELECT * FROM (VALUES ('fact_vs_clean_rows', 0::BIGINT), ('null_foreign_keys', 0::BIGINT), "
    "('dangling_foreign_keys', 0::BIGINT), ('duplicate_members', 0::BIGINT), ('id_gaps', 0::BIGINT), "
    "('duplicate_fact_ids', 0::BIGINT)) AS t(\"check\", violations)")

FULL_REFRESH_SQL = with_clean_sql("""
SELECT * FROM (
  SELECT 'raw' AS table_name, (SELECT count(*) FROM screenings) AS row_count
  UNION ALL SELECT 'clean', count(*) FROM clean
  UNION ALL SELECT 'dim_demographics', count(*) FROM (SELECT DISTINCT age, gender FROM clean)
  UNION ALL SELECT 'dim_health', count(*) FROM (SELECT DISTINCT jaundice, family_history FROM clean)
  UNION ALL SELECT 'dim_location', count(*) FROM (SELECT DISTINCT ethnicity, country FROM clean)
  UNION ALL SELECT 'dim_context', count(*) FROM (SELECT DISTINCT respondent, used_app_before, age_desc FROM clean)
  UNION ALL SELECT 'fact', count(*) FROM clean)
""")

ROW_COUNT_AUDIT_SQL = with_clean_sql("""
SELECT * FROM (
  SELECT 'raw' AS stage, (SELECT count(*) FROM screenings) AS rows
  UNION ALL SELECT 'raw_distinct', (SELECT count(*) FROM (SELECT DISTINCT * FROM screenings))
  UNION ALL SELECT 'clean', count(*) FROM clean
  UNION ALL SELECT 'removed_as_duplicates', (SELECT count(*) FROM screenings) - count(*) FROM clean
  UNION ALL SELECT 'fact', count(*) FROM clean)
""")
