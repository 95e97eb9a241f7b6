"""Quality checks on the raw and clean layers: completeness, consistency, uniqueness,
range and cross-field checks, plus the rule-based quarantine of raw rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.booleans import FALSY, TRUTHY, parse_yes_no
from strata.functions.text import MISSING_MARKERS, collapse_for_match, decimal_text, is_sentinel, space_trim
from strata.operators import quality as Q
from strata.operators.cleaning import sum_columns
from strata.plans.common import clean, inputs
from strata.plans.screening import ITEMS, MARKED_COLUMNS, with_clean_sql
from strata.sources.storage import Workspace
from strata.sources.tables import DELIVERY_COLUMNS, ITEM_COLUMNS, SCREENING_COLUMNS

# Raw columns profiled for completeness: all but where and when a row landed.
RAW_PROFILED = [c for c in SCREENING_COLUMNS if c not in DELIVERY_COLUMNS]
RAW_CATEGORIES = ["gender", "ethnicity", "jundice", "austim", "contry_of_res", "used_app_before",
                  "age_desc", "relation", "class_asd"]
CLEAN_CATEGORIES = ["gender", "ethnicity", "country", "age_desc", "respondent"]
YES_NO_COLUMNS = ["jundice", "austim", "used_app_before", "class_asd"]
AGE_LIMITS = (15, 100)

_INTEGER = r"^[+-]?[0-9]+\z"


def _screenings(spark: SparkSession, base: str) -> DataFrame:
    return inputs(spark, base).screenings


def completeness_raw(spark: SparkSession, base: str) -> DataFrame:
    """Percent missing per raw column; NULL and the '?' marker (padded or not) count."""
    return Q.completeness(_screenings(spark, base), RAW_PROFILED, MISSING_MARKERS)


def completeness_clean(spark: SparkSession, base: str) -> DataFrame:
    """Percent NULL in the clean columns that carried missing markers in the raw data."""
    return Q.completeness(clean(spark, base), MARKED_COLUMNS)


def category_values_raw(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct raw value of each categorical column with its row count."""
    return Q.value_counts(_screenings(spark, base), RAW_CATEGORIES)


def category_values_clean(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct clean value of each categorical column with its row count."""
    return Q.value_counts(clean(spark, base), CLEAN_CATEGORIES)


def duplicate_groups_raw(spark: SparkSession, base: str) -> DataFrame:
    """Groups of raw rows identical in content, ignoring where and when they landed."""
    return Q.duplicate_groups(_screenings(spark, base), ignore=DELIVERY_COLUMNS, count_col="copies")


def age_profile_raw(spark: SparkSession, base: str) -> DataFrame:
    """Min, max and mean of the raw age text read leniently as decimal numbers."""
    return Q.numeric_profile(_screenings(spark, base), decimal_text("age"), "age")


def age_profile_clean(spark: SparkSession, base: str) -> DataFrame:
    """Min, max and mean of the clean age."""
    return Q.numeric_profile(clean(spark, base), F.col("age"), "age")


def score_mismatch_rows(spark: SparkSession, base: str) -> DataFrame:
    """Clean rows whose recomputed item sum differs from the reported score."""
    return Q.violations(clean(spark, base), "score_mismatch", [*ITEMS, "item_sum", "score"])


def age_boxplot_stats(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot figures of clean age: quartiles, whiskers and outlying rows."""
    stats = Q.box_stats(clean(spark, base), "age")
    return stats.select("q1", "median", "q3", F.col("lower_whisker").cast("int").alias("lower_whisker"),
                        F.col("upper_whisker").cast("int").alias("upper_whisker"), "outlier_rows")


def age_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Clean ages outside the box-plot fences, with how many rows hold each; never removed."""
    return Q.outlier_values(clean(spark, base), "age").select(
        F.col("value").cast("int").alias("age"), F.col("rows"))


def boolean_token_profile(spark: SparkSession, base: str) -> DataFrame:
    """How each raw yes/no token is read, and how often, for the four yes/no columns."""
    counts = Q.value_counts(_screenings(spark, base), YES_NO_COLUMNS).withColumnRenamed("value", "token")
    tok = F.col("token")
    parsed = F.when(tok.isNotNull() & ~is_sentinel(tok), parse_yes_no(tok))
    return counts.select("column_name", "token", parsed.alias("parsed"), "rows")


def invalid_row_rules(df: DataFrame) -> dict[str, Column]:
    """Validation rules on raw rows; a rule fails where its condition is true."""
    age = F.col("age")
    age_given = age.isNotNull() & ~is_sentinel(age)
    age_is_int = space_trim(age).rlike(_INTEGER)
    age_value = space_trim(age).try_cast("double")
    items_bad = F.lit(False)
    for c in ITEM_COLUMNS:
        items_bad = items_bad | (F.col(c).isNotNull() & ~F.col(c).isin(0, 1))
    outcome = F.col("class_asd")
    item_sum = sum_columns(ITEM_COLUMNS)
    return {
        "age_not_integer": age_given & ~age_is_int,
        "age_out_of_range": age_given & age_is_int & ((age_value < AGE_LIMITS[0]) | (age_value > AGE_LIMITS[1])),
        "item_out_of_domain": items_bad,
        "outcome_unread": outcome.isNotNull() & ~is_sentinel(outcome)
                          & ~F.lower(outcome).isin(*TRUTHY, *FALSY),
        "score_mismatch": F.coalesce(item_sum != F.col("result"), F.lit(False)),
    }


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """One row per (delivered line, failed rule); landing repeats collapse."""
    failures = Q.rule_failures(raw, DELIVERY_COLUMNS, invalid_row_rules(raw))
    return failures.distinct()


def quarantine_invalid_rows(spark: SparkSession, base: str, ws: Workspace | None = None) -> DataFrame:
    """Write raw rows failing validation to the quarantine table, one row per failed rule."""
    ws = ws or Workspace.fresh(spark, "quarantine")
    return ws.write(quarantine_rows(_screenings(spark, base)), "quarantine")


def completeness_by_delivery(spark: SparkSession, base: str) -> DataFrame:
    """Missing-value percentages per delivered file (source file and landing time)."""
    df = _screenings(spark, base)
    rows = F.count(F.lit(1))

    def pct(c: str) -> Column:
        return F.lit(100.0) * F.count_if(Q.missing_condition(df, c, MISSING_MARKERS)) / rows

    return df.groupBy("source_file", "received_at").agg(
        rows.alias("rows"), pct("age").alias("missing_age_pct"),
        pct("ethnicity").alias("missing_ethnicity_pct"), pct("relation").alias("missing_relation_pct"))


def country_spelling_variants(spark: SparkSession, base: str) -> DataFrame:
    """Raw country values that differ only by quotes, spaces, case, apostrophe style or
    accent encoding, grouped under one matching key.

    Rows are first counted per distinct raw value, so the key (whose Unicode
    normalization runs in Python) is computed once per spelling, not once per row.
    """
    spellings = (_screenings(spark, base).where(F.col("contry_of_res").isNotNull())
                 .groupBy("contry_of_res").agg(F.count(F.lit(1)).alias("n")))
    keyed = spellings.withColumn("country_key", collapse_for_match("contry_of_res"))
    grouped = keyed.groupBy("country_key").agg(
        F.sort_array(F.collect_list("contry_of_res")).alias("spellings"),
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("_variants"))
    return grouped.where(F.col("_variants") >= 2).select("country_key", "spellings", "rows")


# DuckDB statements for the checks of these queries.
_RAW_MISSING = {c: (f"{c} IS NULL OR trim({c}, ' ') = '?'" if c not in ITEM_COLUMNS + ["result", "taken_at"]
                    else f"{c} IS NULL") for c in RAW_PROFILED}

COMPLETENESS_RAW_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE {cond}) "
    f"/ count(*) END AS missing_pct FROM screenings" for c, cond in _RAW_MISSING.items())

COMPLETENESS_CLEAN_SQL = with_clean_sql(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE {c} IS NULL) "
    f"/ count(*) END AS missing_pct FROM clean" for c in MARKED_COLUMNS))

CATEGORY_VALUES_RAW_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows FROM screenings GROUP BY {c}"
    for c in RAW_CATEGORIES)

CATEGORY_VALUES_CLEAN_SQL = with_clean_sql(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows FROM clean GROUP BY {c}"
    for c in CLEAN_CATEGORIES))

_CONTENT = [c for c in SCREENING_COLUMNS if c not in DELIVERY_COLUMNS]
DUPLICATE_GROUPS_RAW_SQL = (
    f"SELECT {', '.join(_CONTENT)}, count(*) AS copies FROM screenings GROUP BY ALL HAVING count(*) > 1")

AGE_PROFILE_RAW_SQL = """
SELECT min(v) AS min_age, max(v) AS max_age, avg(v) AS mean_age FROM (
  SELECT CASE WHEN regexp_full_match(trim(age, ' '), '[+-]?[0-9]+(\\.[0-9]+)?')
              THEN CAST(trim(age, ' ') AS DOUBLE) END AS v FROM screenings)
"""

AGE_PROFILE_CLEAN_SQL = with_clean_sql(
    "SELECT min(age) AS min_age, max(age) AS max_age, avg(age)::DOUBLE AS mean_age FROM clean")

SCORE_MISMATCH_ROWS_SQL = with_clean_sql(
    "SELECT a1, a2, a3, a4, a5, a6, a7, a8, a9, a10, item_sum, score FROM clean WHERE score_mismatch")

_FENCES = """
ages AS (SELECT age FROM clean WHERE age IS NOT NULL),
q AS (SELECT quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median,
             quantile_cont(age, 0.75) AS q3 FROM ages),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
"""

AGE_BOXPLOT_STATS_SQL = with_clean_sql(f""", {_FENCES}
SELECT f.q1, f.median, f.q3,
       CAST(min(age) FILTER (WHERE age >= f.lo AND age <= f.hi) AS INTEGER) AS lower_whisker,
       CAST(max(age) FILTER (WHERE age >= f.lo AND age <= f.hi) AS INTEGER) AS upper_whisker,
       count(age) FILTER (WHERE age < f.lo OR age > f.hi) AS outlier_rows
FROM f LEFT JOIN ages ON true GROUP BY f.q1, f.median, f.q3
""")

AGE_OUTLIERS_SQL = with_clean_sql(f""", {_FENCES}
SELECT age, count(*) AS rows FROM ages, f WHERE age < f.lo OR age > f.hi GROUP BY age
""")

BOOLEAN_TOKEN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS token, "
    f"CASE WHEN {c} IS NULL OR trim({c}, ' ') = '?' THEN NULL WHEN lower({c}) IN ('yes', 'y', '1') THEN true "
    f"WHEN lower({c}) IN ('no', 'n', '0') THEN false END AS parsed, count(*) AS rows "
    f"FROM screenings GROUP BY {c}" for c in YES_NO_COLUMNS)

_ITEM_SUM = " + ".join(ITEM_COLUMNS)
_ITEM_BAD = " OR ".join(f"({c} IS NOT NULL AND {c} NOT IN (0, 1))" for c in ITEM_COLUMNS)
QUARANTINE_INVALID_ROWS_SQL = f"""
WITH r AS (
  SELECT source_file, line_no, received_at,
    age IS NOT NULL AND trim(age, ' ') <> '?' AS age_given,
    regexp_full_match(trim(age, ' '), '[+-]?[0-9]+') AS age_int,
    TRY_CAST(trim(age, ' ') AS DOUBLE) AS age_v,
    ({_ITEM_BAD}) AS item_bad,
    class_asd IS NOT NULL AND trim(class_asd, ' ') <> '?'
      AND lower(class_asd) NOT IN ('yes', 'y', '1', 'no', 'n', '0') AS outcome_bad,
    coalesce(({_ITEM_SUM}) <> result, false) AS mismatch
  FROM screenings)
SELECT DISTINCT * FROM (
  SELECT source_file, line_no, received_at, 'age_not_integer' AS reason FROM r WHERE age_given AND NOT age_int
  UNION ALL SELECT source_file, line_no, received_at, 'age_out_of_range' FROM r
    WHERE age_given AND age_int AND (age_v < 15 OR age_v > 100)
  UNION ALL SELECT source_file, line_no, received_at, 'item_out_of_domain' FROM r WHERE item_bad
  UNION ALL SELECT source_file, line_no, received_at, 'outcome_unread' FROM r WHERE outcome_bad
  UNION ALL SELECT source_file, line_no, received_at, 'score_mismatch' FROM r WHERE mismatch)
"""

_MISS = "count(*) FILTER (WHERE {c} IS NULL OR trim({c}, ' ') = '?')"
COMPLETENESS_BY_DELIVERY_SQL = (
    "SELECT source_file, received_at, count(*) AS rows, "
    + ", ".join(f"100.0::DOUBLE * {_MISS.format(c=c)} / count(*) AS missing_{n}_pct"
                for c, n in (("age", "age"), ("ethnicity", "ethnicity"), ("relation", "relation")))
    + " FROM screenings GROUP BY source_file, received_at")

COUNTRY_SPELLING_VARIANTS_SQL = """
WITH v AS (
  SELECT contry_of_res AS raw, count(*) AS n,
         lower(nfc_normalize(replace(trim(regexp_replace(contry_of_res, '^''|''$', '', 'g'), ' '),
                                     chr(8217), ''''))) AS country_key
  FROM screenings WHERE contry_of_res IS NOT NULL GROUP BY contry_of_res)
SELECT country_key, list_sort(list(raw)) AS spellings, sum(n)::BIGINT AS rows
FROM v GROUP BY country_key HAVING count(*) >= 2
"""
