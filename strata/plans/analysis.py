"""The analysis questions: positive screening rates by segment over the clean rows.

Every rate counts a NULL outcome in the denominator only and rounds half up from
the exact fraction (see :func:`strata.operators.rates.rate_by`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.calendar import utc_date, utc_month_start
from strata.operators.rates import finish_rates, rate_aggregates, rate_by, roll_up
from strata.plans.common import clean, inputs, with_age_band
from strata.plans.screening import AGE_BAND_SQL, with_clean_sql


def _clean_banded(spark: SparkSession, base: str) -> DataFrame:
    return with_age_band(clean(spark, base), inputs(spark, base).age_bands)


def rate_by_family_history(spark: SparkSession, base: str) -> DataFrame:
    """Positive rate by whether a family member has the condition."""
    return rate_by(clean(spark, base), ["family_history"], columns=["total", "pct_positive"])


def rate_by_jaundice(spark: SparkSession, base: str) -> DataFrame:
    """Positive rate by jaundice at birth."""
    return rate_by(clean(spark, base), ["jaundice"], columns=["total", "pct_positive"])


def rate_by_age_gender(spark: SparkSession, base: str) -> DataFrame:
    """Positive rate by age band and gender, ordered by both."""
    return rate_by(_clean_banded(spark, base), ["age_band", "gender"],
                   order_by=[F.asc_nulls_first("age_band"), F.asc_nulls_first("gender")])


def rate_by_respondent(spark: SparkSession, base: str) -> DataFrame:
    """Mean score and positive rate by who answered, largest group first."""
    return rate_by(clean(spark, base), ["respondent"], mean_of="score",
                   columns=["total", "mean_score", "pct_positive"],
                   order_by=[F.desc("total"), F.asc_nulls_first("respondent")])


def top_countries(spark: SparkSession, base: str, k: int = 15) -> DataFrame:
    """The ``k`` countries with most screenings and their rates; ties by country name."""
    return rate_by(clean(spark, base), ["country"], columns=["total", "pct_positive"],
                   order_by=[F.desc("total"), F.asc_nulls_first("country")], top=k)


def rate_by_prior_app_use(spark: SparkSession, base: str) -> DataFrame:
    """Mean score and positive rate by earlier use of a screening app."""
    return rate_by(clean(spark, base), ["used_app_before"], mean_of="score",
                   columns=["total", "mean_score", "pct_positive"])


def rate_by_age_band(spark: SparkSession, base: str) -> DataFrame:
    """Positive rate by age band alone: the series behind the age chart."""
    return rate_by(_clean_banded(spark, base), ["age_band"], columns=["pct_positive"],
                   order_by=[F.asc_nulls_first("age_band")])


def overall_rate(spark: SparkSession, base: str) -> DataFrame:
    """The overall positive rate over all clean rows (one row, also for an empty table)."""
    return rate_by(clean(spark, base), [])


def rate_by_country_ethnicity(spark: SparkSession, base: str) -> DataFrame:
    """Positive rate per (country, ethnicity) pair, the location dimension's grain."""
    return rate_by(clean(spark, base), ["country", "ethnicity"])


# DuckDB statements over the input views giving the same answers, used as checks.
# Rates round half up in integers: (2000 * p + n) // (2 * n) / 10.
_POS = "count(*) FILTER (WHERE is_positive)"
_PCT = f"CASE WHEN count(*) > 0 THEN (2000 * {_POS} + count(*)) // (2 * count(*)) / 10.0 END"
_MEAN = ("CASE WHEN count(score) > 0 THEN sign(sum(score)) * ((200 * abs(sum(score)) + count(score))"
         " // (2 * count(score))) / 100.0 END")

RATE_BY_FAMILY_HISTORY_SQL = with_clean_sql(
    f"SELECT family_history, count(*) AS total, {_PCT} AS pct_positive FROM clean GROUP BY family_history")

RATE_BY_JAUNDICE_SQL = with_clean_sql(
    f"SELECT jaundice, count(*) AS total, {_PCT} AS pct_positive FROM clean GROUP BY jaundice")

RATE_BY_AGE_GENDER_SQL = with_clean_sql(
    f"SELECT age_band, gender, count(*) AS total, {_POS} AS positives, {_PCT} AS pct_positive "
    f"FROM (SELECT *, {AGE_BAND_SQL} AS age_band FROM clean) GROUP BY age_band, gender")

RATE_BY_RESPONDENT_SQL = with_clean_sql(
    f"SELECT respondent, count(*) AS total, {_MEAN} AS mean_score, {_PCT} AS pct_positive "
    f"FROM clean GROUP BY respondent")

TOP_COUNTRIES_SQL = with_clean_sql(
    f"SELECT country, count(*) AS total, {_PCT} AS pct_positive FROM clean GROUP BY country "
    f"ORDER BY total DESC, country ASC NULLS FIRST LIMIT 15")

RATE_BY_PRIOR_APP_USE_SQL = with_clean_sql(
    f"SELECT used_app_before, count(*) AS total, {_MEAN} AS mean_score, {_PCT} AS pct_positive "
    f"FROM clean GROUP BY used_app_before")

RATE_BY_AGE_BAND_SQL = with_clean_sql(
    f"SELECT age_band, {_PCT} AS pct_positive "
    f"FROM (SELECT *, {AGE_BAND_SQL} AS age_band FROM clean) GROUP BY age_band")

OVERALL_RATE_SQL = with_clean_sql(
    f"SELECT count(*) AS total, {_POS} AS positives, {_PCT} AS pct_positive FROM clean")

RATE_BY_COUNTRY_ETHNICITY_SQL = with_clean_sql(
    f"SELECT country, ethnicity, count(*) AS total, {_POS} AS positives, {_PCT} AS pct_positive "
    f"FROM clean GROUP BY country, ethnicity")


def rate_cube(spark: SparkSession, base: str) -> DataFrame:
    """Positive rates for every combination of age band, gender, family history and jaundice,
    with all subtotals and the grand total.  ``grouping_id`` sets 8, 4, 2, 1 for a rolled-up
    age band, gender, family history and jaundice, telling a rolled-up NULL from a NULL group."""
    dims = ["age_band", "gender", "family_history", "jaundice"]
    counts = _clean_banded(spark, base).groupBy(*dims).agg(*rate_aggregates("is_positive"))
    cubed = roll_up(counts, lambda c: c.cube(*dims), F.grouping_id(*dims).cast("int").alias("grouping_id"))
    return finish_rates(cubed, ["grouping_id", *dims], None, ["total", "positives", "pct_positive"])


def top_countries_per_age_band(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The ``k`` countries with most screenings within each age band (ties by country name)."""
    counts = _clean_banded(spark, base).groupBy("age_band", "country").agg(F.count(F.lit(1)).alias("total"))
    ranked = counts.withColumn("rank", F.row_number().over(
        Window.partitionBy("age_band").orderBy(F.desc("total"), F.asc_nulls_first("country"))))
    return ranked.where(F.col("rank") <= k).select("age_band", "rank", "country", "total")


def _timed_clean(spark: SparkSession, base: str) -> DataFrame:
    return clean(spark, base).where(F.col("taken_at").isNotNull())


def monthly_rate_trend(spark: SparkSession, base: str) -> DataFrame:
    """Screenings and positive rate by family history per UTC month the test was taken."""
    monthly = _timed_clean(spark, base).withColumn("month", utc_month_start("taken_at"))
    return rate_by(monthly, ["month", "family_history"], columns=["total", "pct_positive"],
                   order_by=[F.asc("month"), F.asc_nulls_first("family_history")])


def daily_screening_counts(spark: SparkSession, base: str) -> DataFrame:
    """Screenings and positives per UTC day the test was taken."""
    daily = _timed_clean(spark, base).withColumn("day", utc_date("taken_at"))
    return rate_by(daily, ["day"], order_by=[F.asc("day")])


def score_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Rows per (score, outcome) and each pair's share of its outcome's rows."""
    counts = clean(spark, base).groupBy("score", "is_positive").agg(F.count(F.lit(1)).alias("rows"))
    # The window runs over the aggregated pairs (scores x outcomes), not over rows.
    per_outcome = F.sum("rows").over(Window.partitionBy("is_positive"))
    return counts.select("score", "is_positive", "rows",
                         (F.lit(100.0) * F.col("rows") / per_outcome).alias("share_of_outcome"))


RATE_CUBE_SQL = with_clean_sql(
    f"SELECT CAST(GROUPING(age_band, gender, family_history, jaundice) AS INTEGER) AS grouping_id, "
    f"age_band, gender, family_history, jaundice, count(*) AS total, {_POS} AS positives, {_PCT} AS pct_positive "
    f"FROM (SELECT *, {AGE_BAND_SQL} AS age_band FROM clean) "
    f"GROUP BY CUBE (age_band, gender, family_history, jaundice)")

TOP_COUNTRIES_PER_AGE_BAND_SQL = with_clean_sql(f"""
SELECT age_band, CAST(rank AS INTEGER) AS rank, country, total FROM (
  SELECT age_band, country, total,
         row_number() OVER (PARTITION BY age_band ORDER BY total DESC, country ASC NULLS FIRST) AS rank
  FROM (SELECT {AGE_BAND_SQL} AS age_band, country, count(*) AS total FROM clean GROUP BY ALL))
WHERE rank <= 3""")

MONTHLY_RATE_TREND_SQL = with_clean_sql(
    f"SELECT CAST(date_trunc('month', taken_at AT TIME ZONE 'UTC') AS DATE) AS month, family_history, "
    f"count(*) AS total, {_PCT} AS pct_positive FROM clean WHERE taken_at IS NOT NULL GROUP BY ALL")

DAILY_SCREENING_COUNTS_SQL = with_clean_sql(
    f"SELECT CAST(taken_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS total, {_POS} AS positives, "
    f"{_PCT} AS pct_positive FROM clean WHERE taken_at IS NOT NULL GROUP BY ALL")

SCORE_HISTOGRAM_SQL = with_clean_sql(
    "SELECT score, is_positive, rows, 100.0::DOUBLE * rows / sum(rows) OVER (PARTITION BY is_positive) "
    "AS share_of_outcome FROM (SELECT score, is_positive, count(*) AS rows FROM clean GROUP BY ALL)")
