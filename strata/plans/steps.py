"""Single cleaning and modelling steps applied to the whole delivered table, to inspect what
each step does on its own (the layer jobs chain them).  Each returns the rows after the
step, in the order the clean layer applies them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import cleaning as C
from strata.operators.banding import band
from strata.operators.keys import add_row_id, assign_dense_keys
from strata.operators.star import lookup_key, members
from strata.plans.common import clean
from strata.plans.gold import LOCATION, dimension
from strata.plans.screening import (
    AGE_BAND_SQL,
    BOOLEAN_COLUMNS,
    ETHNICITY_LABELS,
    QUOTED_COLUMNS,
    with_clean_sql,
)
from strata.sources.tables import InputTables, SCREENING_ANSWER_COLUMNS

_TEXT = [c for c in SCREENING_ANSWER_COLUMNS if c not in [f"a{i}_score" for i in range(1, 11)] + ["result"]]


def _answers(spark: SparkSession, base: str) -> DataFrame:
    return InputTables(spark, base).screenings.select(*SCREENING_ANSWER_COLUMNS)


def sentinel_to_null(spark: SparkSession, base: str) -> DataFrame:
    """Answers with every text value whose space-trimmed text is '?' made NULL."""
    return C.null_sentinels(_answers(spark, base), cols=_TEXT)


def strip_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Then one leading and one trailing single quote removed and spaces trimmed on the
    quoted columns."""
    return C.strip_quotes(sentinel_to_null(spark, base), QUOTED_COLUMNS)


def canonicalize_category(spark: SparkSession, base: str) -> DataFrame:
    """Then 'others' in any case written 'Others' in ethnicity."""
    return C.canonicalize(strip_quotes(spark, base), "ethnicity", ETHNICITY_LABELS)


def parse_boolean(spark: SparkSession, base: str) -> DataFrame:
    """Then the yes/no columns read as booleans (case-blind, untrimmed)."""
    return C.parse_booleans(C.fold_case(canonicalize_category(spark, base), ["gender"]), BOOLEAN_COLUMNS)


def band_numeric(spark: SparkSession, base: str) -> DataFrame:
    """Clean rows with the age band of each age ('Unknown' for NULL)."""
    return band(clean(spark, base), "age", InputTables(spark, base).age_bands, "age_band")


def surrogate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Distinct clean countries numbered 1..N by code point, NULL first."""
    return assign_dense_keys(members(clean(spark, base), ["country"]), ["country"], "country_id")


def null_safe_key_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Clean rows with their location member id, NULL attributes matching NULL members."""
    rows = clean(spark, base)
    return lookup_key(rows, dimension(rows, LOCATION), list(LOCATION.keys), LOCATION.id_col)


def fact_row_id(spark: SparkSession, base: str) -> DataFrame:
    """Clean rows with a unique 64-bit row id."""
    return add_row_id(clean(spark, base), "screening_id")


_STEP1 = ", ".join(
    [f"a{i}_score" for i in range(1, 11)] + ["result"]
    + [f"CASE WHEN trim({c}, ' ') = '?' THEN NULL ELSE {c} END AS {c}" for c in _TEXT])

SENTINEL_TO_NULL_SQL = (
    f"SELECT {', '.join(SCREENING_ANSWER_COLUMNS)} FROM (SELECT {_STEP1} FROM screenings)")

STRIP_QUOTES_SQL = (
    f"SELECT {', '.join(SCREENING_ANSWER_COLUMNS)} FROM (SELECT * REPLACE ("
    + ", ".join(f"trim(regexp_replace({c}, '^''|''$', '', 'g'), ' ') AS {c}" for c in QUOTED_COLUMNS)
    + f") FROM (SELECT {_STEP1} FROM screenings))")

CANONICALIZE_CATEGORY_SQL = (
    "SELECT * REPLACE (CASE WHEN lower(ethnicity) = 'others' THEN 'Others' ELSE ethnicity END AS ethnicity) "
    f"FROM ({STRIP_QUOTES_SQL})")

PARSE_BOOLEAN_SQL = ("SELECT * REPLACE (lower(gender) AS gender, " + ", ".join(
    f"CASE WHEN lower({c}) IN ('yes', 'y', '1') THEN true WHEN lower({c}) IN ('no', 'n', '0') THEN false END AS {c}"
    for c in BOOLEAN_COLUMNS) + f") FROM ({CANONICALIZE_CATEGORY_SQL})")

BAND_NUMERIC_SQL = with_clean_sql(f"SELECT *, {AGE_BAND_SQL} AS age_band FROM clean")

SURROGATE_KEYS_SQL = with_clean_sql(
    "SELECT CAST(row_number() OVER (ORDER BY country NULLS FIRST) AS BIGINT) AS country_id, country "
    "FROM (SELECT DISTINCT country FROM clean)")

NULL_SAFE_KEY_LOOKUP_SQL = with_clean_sql("""
, d AS (SELECT CAST(row_number() OVER (ORDER BY country NULLS FIRST, ethnicity NULLS FIRST) AS BIGINT)
               AS location_id, ethnicity, country FROM (SELECT DISTINCT ethnicity, country FROM clean))
SELECT c.*, d.location_id FROM clean c JOIN d
  ON c.ethnicity IS NOT DISTINCT FROM d.ethnicity AND c.country IS NOT DISTINCT FROM d.country
""")
