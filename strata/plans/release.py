"""Handing results on: the referral list, and clean answers prepared for publication."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.keys import assign_dense_keys
from strata.operators.star import null_safe_match
from strata.plans.common import with_age_band
from strata.plans.corrections import TESTS_COUNTED_ONCE_SQL, tests_counted_once
from strata.plans.bronze import run_start
from strata.plans.screening import AGE_BAND_SQL, ITEMS, with_clean_sql
from strata.plans.silver import write_clean
from strata.sources.storage import Workspace
from strata.sources.tables import InputTables

log = logging.getLogger(__name__)

#: Published profiles have at least this many rows.
LEAST_ROWS = 10
#: What could single out a respondent, in the order in which it is withheld.
PROFILE = ["country", "ethnicity", "gender", "age_band"]
WITHHELD = "Withheld"
RELEASED = ["age_band", "gender", "ethnicity", "country", "jaundice", "family_history", "used_app_before", "respondent",
            *ITEMS, "score", "is_positive"]


def referral_list(spark: SparkSession, base: str, ws: Workspace | None = None) -> DataFrame:
    """Rank the positively screened for referral, and replace the stored list.

    Those whose family history and age band go with most positive screenings come first, then higher
    scores, then earlier tests.  Every test counts once.
    """
    ws = ws or Workspace.fresh(spark, "referrals")
    tests = with_age_band(tests_counted_once(spark, base, ws), InputTables(spark, base).age_bands)
    tests = tests.select("source_file", "line_no", "family_history", "age_band", "score", "taken_at", "is_positive")
    share = (F.lit(100.0) * F.count_if("is_positive") / F.count(F.lit(1))).alias("profile_pct")
    # One row for each of a few profiles.
    shares = tests.groupBy(F.col("family_history").alias("history"), F.col("age_band").alias("band")).agg(share)
    positive = tests.where("is_positive").join(
        shares, F.col("family_history").eqNullSafe(F.col("history")) & (F.col("age_band") == F.col("band")))
    ranked = assign_dense_keys(positive.drop("history", "band", "is_positive"), [
        F.desc("profile_pct"), F.desc_nulls_last("score"), F.asc_nulls_last("taken_at"), F.asc("source_file"),
        F.asc("line_no")], "priority")
    return ws.write(ranked.select("priority", "source_file", "line_no", "family_history", "age_band", "score", "taken_at",
                                  "profile_pct"), "referrals")


def withheld_profiles(profiles: DataFrame) -> DataFrame:
    """How each profile (:data:`PROFILE` and its ``rows``) may be published: ``shown``, and the rows it has then.

    Column by column, rare profiles lose what sets them apart, which merges them with others.
    """
    shown = profiles.withColumns({f"shown_{c}": F.col(c) for c in PROFILE})
    together = F.sum("rows").over(Window.partitionBy(*(f"shown_{c}" for c in PROFILE)))
    for column in PROFILE:
        shown = shown.withColumn("together", together).withColumn(
            f"shown_{column}", F.when(F.col("together") < LEAST_ROWS, WITHHELD).otherwise(F.col(f"shown_{column}")))
    return shown.withColumn("together", together)


def anonymous_release(spark: SparkSession, base: str, ws: Workspace | None = None) -> DataFrame:
    """Write the clean screenings for publication, so that nobody stands out by age, gender, ethnicity and country.

    Rare profiles are merged on counts per profile; rows only look up what they may show.  Beside the release, a
    table ``release_report`` says how many rows had each column withheld and how many were left out.
    """
    ws = ws or Workspace.fresh(spark, "release")
    tables = InputTables(spark, base)
    rows = with_age_band(write_clean(tables.screenings, ws, run_start())[0], tables.age_bands)
    profiles = ws.write(rows.groupBy(*PROFILE).agg(F.count(F.lit(1)).alias("rows")), "profiles")
    shown = ws.write(withheld_profiles(profiles), "shown_profiles")
    kept = F.col("together") >= LEAST_ROWS
    rows_where = lambda holds: F.coalesce(F.sum(F.when(holds, F.col("rows"))), F.lit(0))
    changed = [rows_where(kept & ~F.col(c).eqNullSafe(F.col(f"shown_{c}"))).alias(f"{c}_withheld") for c in PROFILE]
    report = ws.write(shown.agg(*changed, rows_where(~kept).alias("left_out")), "release_report")
    log.info("release: %s", report.first())
    lookup = shown.where(kept).select(*(F.col(c).alias(f"real_{c}") for c in PROFILE), *(f"shown_{c}" for c in PROFILE))
    released = rows.join(lookup, null_safe_match(rows, lookup, [(c, f"real_{c}") for c in PROFILE]))
    return ws.write(released.select(*(F.col(f"shown_{c}").alias(c) if c in PROFILE else F.col(c) for c in RELEASED)), "release")


# DuckDB statements for the same results.
REFERRAL_LIST_SQL = f"""
WITH t AS (SELECT *, {AGE_BAND_SQL} AS age_band FROM ({TESTS_COUNTED_ONCE_SQL})),
p AS (SELECT *, 100.0::DOUBLE * count(*) FILTER (WHERE is_positive) OVER g / count(*) OVER g AS profile_pct
      FROM t WINDOW g AS (PARTITION BY family_history, age_band))
SELECT row_number() OVER (ORDER BY profile_pct DESC, score DESC NULLS LAST, taken_at NULLS LAST, source_file, line_no) AS priority,
       source_file, line_no, family_history, age_band, score, taken_at, profile_pct
FROM p WHERE is_positive
"""


def _round_sql(k: int) -> str:
    column, source = PROFILE[k], f"r{k - 1}" if k else "banded"
    few = f"count(*) OVER (PARTITION BY {', '.join(PROFILE)}) < {LEAST_ROWS}"
    return f"r{k} AS (SELECT * REPLACE (CASE WHEN {few} THEN '{WITHHELD}' ELSE {column} END AS {column}) FROM {source})"


ANONYMOUS_RELEASE_SQL = with_clean_sql(f""", banded AS (SELECT *, {AGE_BAND_SQL} AS age_band FROM clean),
{', '.join(_round_sql(k) for k in range(len(PROFILE)))}
SELECT {', '.join(RELEASED)} FROM r3 QUALIFY count(*) OVER (PARTITION BY {', '.join(PROFILE)}) >= {LEAST_ROWS}
""")
