"""The two whole jobs as single reports: the analysis questions answered on the star
schema, and the quality checks on the raw and clean layers.  Both return one long table
(a row per figure) so they can be stored, diffed between runs and charted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import MISSING_MARKERS, decimal_text
from strata.operators import quality as Q
from strata.operators.rates import finish_rates, rate_aggregates, roll_up
from strata.plans.bronze import run_start
from strata.plans.gold import denormalize, write_star
from strata.plans.quality import CLEAN_CATEGORIES, RAW_CATEGORIES, RAW_PROFILED
from strata.plans.screening import CLEAN_COLUMNS, MARKED_COLUMNS
from strata.plans.silver import write_clean
from strata.sources.storage import Workspace
from strata.sources.tables import DELIVERY_COLUMNS, InputTables

# The analysis questions: name, segment columns, whether the mean score is asked, row limit.
QUESTIONS = [
    ("rate_by_age_gender", ["age_band", "gender"], False, None),
    ("rate_by_family_history", ["family_history"], False, None),
    ("rate_by_jaundice", ["jaundice"], False, None),
    ("rate_by_respondent", ["respondent"], True, None),
    ("top_countries", ["country"], False, 15),
    ("rate_by_prior_app_use", ["used_app_before"], True, None),
    ("rate_by_age_band", ["age_band"], False, None),
]


def _segment(keys: list[str]) -> Column:
    parts = [F.concat(F.lit(f"{k}="), F.coalesce(F.col(k).cast("string"), F.lit("NULL"))) for k in keys]
    return F.concat_ws(", ", *parts) if parts else F.lit("all")


def answer_questions(wide: DataFrame, ws: Workspace | None = None) -> DataFrame:
    """Every question over the denormalized star as rows of
    ``question, segment, total, positives, mean_score, pct_positive``.

    Rows are counted once by all segment columns, and one grouping-sets aggregate over those counts answers
    all questions.  The grouping id tells them apart, and the top-k runs on aggregated rows.
    """
    cols = list(dict.fromkeys(k for _, keys, _, _ in QUESTIONS for k in keys))
    sets = [keys for _, keys, _, _ in QUESTIONS]
    counts = wide.groupBy(*cols).agg(*rate_aggregates("is_positive", "score"))
    grouped = roll_up(counts, lambda c: c.groupingSets(sets, *cols), F.grouping_id(*cols).alias("_gid"))
    if ws is not None:
        # One row per segment: staged so the questions below read it instead of the star.
        grouped = ws.write(grouped, "question_segments")
    answers = []
    for name, keys, with_mean, top in QUESTIONS:
        gid = sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in keys)
        part = finish_rates(grouped.where(F.col("_gid") == gid), keys, "score",
                            ["total", "positives", "mean_score", "pct_positive"])
        if not with_mean:
            part = part.withColumn("mean_score", F.lit(None).cast("double"))
        if top:
            part = part.orderBy(F.desc("total"), *[F.asc_nulls_first(k) for k in keys]).limit(top)
        answers.append(part.select(F.lit(name).alias("question"), _segment(keys).alias("segment"),
                                   "total", "positives", "mean_score", "pct_positive"))
    return reduce(DataFrame.unionByName, answers)


def screening_questions_report(spark: SparkSession, base: str, ws: Workspace | None = None) -> DataFrame:
    """Build the star schema, answer the six segment questions and the age-band chart series
    on it, and store the answers as one report table."""
    ws = ws or Workspace.fresh(spark, "questions")
    t = InputTables(spark, base)
    clean, _ = write_clean(t.screenings, ws, run_start())
    star = write_star(clean, ws, t.age_bands)
    return ws.write(answer_questions(denormalize(star), ws), "screening_questions")


def _figures(df: DataFrame, layer: str, dimension: str, check: str, subject: Column, value: Column) -> DataFrame:
    return df.select(F.lit(layer).alias("layer"), F.lit(dimension).alias("dimension"), F.lit(check).alias("check"),
                     subject.cast("string").alias("subject"), value.cast("double").alias("value"))


def quality_figures(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Completeness, consistency, uniqueness, range and cross-field figures for both layers
    as rows of ``layer, dimension, check, subject, value``."""
    parts = [
        _figures(Q.completeness(raw, [c for c in RAW_PROFILED], MISSING_MARKERS), "raw", "completeness",
                 "missing_pct", F.col("column_name"), F.col("missing_pct")),
        _figures(Q.completeness(clean, MARKED_COLUMNS), "clean", "completeness", "missing_pct",
                 F.col("column_name"), F.col("missing_pct")),
        _figures(Q.value_counts(raw, RAW_CATEGORIES).groupBy("column_name").count(), "raw", "consistency",
                 "distinct_values", F.col("column_name"), F.col("count")),
        _figures(Q.value_counts(clean, CLEAN_CATEGORIES).groupBy("column_name").count(), "clean", "consistency",
                 "distinct_values", F.col("column_name"), F.col("count")),
    ]
    groups = Q.duplicate_groups(raw, ignore=DELIVERY_COLUMNS).agg(
        F.count(F.lit(1)).alias("groups"), F.coalesce(F.sum("copies"), F.lit(0)).alias("copies"))
    parts += [
        _figures(groups, "raw", "uniqueness", "duplicate_groups", F.lit(None), F.col("groups")),
        _figures(groups, "raw", "uniqueness", "surplus_rows", F.lit(None), F.col("copies") - F.col("groups")),
        _figures(raw.agg(F.count(F.lit(1)).alias("n")), "raw", "uniqueness", "rows", F.lit(None), F.col("n")),
        _figures(clean.agg(F.count(F.lit(1)).alias("n")), "clean", "uniqueness", "rows", F.lit(None), F.col("n")),
    ]
    for layer, frame, value in (("raw", raw, decimal_text("age")), ("clean", clean, F.col("age"))):
        prof = Q.numeric_profile(frame, value, "age")
        for stat in ("min", "max", "mean"):
            parts.append(_figures(prof, layer, "range", f"age_{stat}", F.lit("age"), F.col(f"{stat}_age")))
    box = Q.box_stats(clean, "age")
    for stat in ("q1", "median", "q3", "lower_whisker", "upper_whisker", "outlier_rows"):
        parts.append(_figures(box, "clean", "range", f"age_{stat}", F.lit("age"), F.col(stat)))
    parts.append(_figures(clean.agg(F.count_if(F.col("score_mismatch")).alias("n")), "clean", "cross_field",
                          "score_mismatch_rows", F.lit("score"), F.col("n")))
    return reduce(DataFrame.unionByName, parts)


def quality_report(spark: SparkSession, base: str, ws: Workspace | None = None) -> DataFrame:
    """Run every quality check on the raw rows and the clean rows and store one report table."""
    ws = ws or Workspace.fresh(spark, "quality")
    raw = InputTables(spark, base).screenings
    clean, _ = write_clean(raw, ws, run_start())
    return ws.write(quality_figures(raw, clean.select(CLEAN_COLUMNS)), "quality_report")
