"""Which respondent factors go with a positive screening, how well the questionnaire's items hang
together, and which answers are missing together."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.common import clean, inputs, with_age_band
from strata.plans.screening import AGE_BAND_SQL, CLEAN_COLUMNS, ITEMS, with_clean_sql

#: The clean columns that hold answers, in the order of the questionnaire.
ANSWERS = CLEAN_COLUMNS[:CLEAN_COLUMNS.index("item_sum")]
#: Standard errors on each side of a 95% interval.
INTERVAL = 1.96
#: A coefficient beyond this means that a factor separates the outcomes, so no finite maximum exists.
LARGEST_COEFFICIENT = 25.0


def missing_answer_patterns(spark: SparkSession, base: str) -> DataFrame:
    """Per set of answers missing together: its rows, mean score and positive rate."""
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), c) for c in ANSWERS]), lambda c: c.isNotNull())
    positive = F.count_if("is_positive") * 100.0 / F.count(F.lit(1))
    return clean(spark, base).groupBy(missing.alias("missing")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("score").alias("mean_score"),
        F.when(F.count("is_positive") > 0, positive).alias("pct_positive"))


def country_case_mix(spark: SparkSession, base: str) -> DataFrame:
    """Per country, the positive rate next to the one expected from who was screened there."""
    stratum = ["age_band", "gender", "family_history"]
    counts = (with_age_band(clean(spark, base), inputs(spark, base).age_bands).groupBy("country", *stratum)
              .agg(F.count(F.lit(1)).alias("n"), F.count_if("is_positive").alias("p")))
    rates = counts.groupBy(*stratum).agg((F.sum("p") / F.sum("n")).alias("rate"))
    same = [counts[c].eqNullSafe(rates[c]) for c in stratum]
    countries = counts.join(rates, same).groupBy("country").agg(
        F.sum("n").alias("total"), F.sum("p").alias("positives"), F.sum(F.col("n") * F.col("rate")).alias("expected"))
    overall = counts.agg((F.sum("p") / F.sum("n")).alias("overall")).scalar()
    return countries.select(
        "*", (F.col("positives") * 100.0 / F.col("total")).alias("pct_positive"),
        F.when(F.col("expected") > 0, F.col("positives") / F.col("expected") * overall * 100.0).alias("adjusted_pct"))


def item_analysis(spark: SparkSession, base: str) -> DataFrame:
    """Per questionnaire item: how often it is scored, its correlation with the other items, and
    Cronbach's alpha without it; the row ``all`` describes the ten together.

    Everything follows from exact sums that one pass gathers.
    """
    whole = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(18,0)")
    total = sum((F.col(c) for c in ITEMS[1:]), F.col(ITEMS[0]))
    rows = clean(spark, base).where(" AND ".join(f"{c} IN (0, 1)" for c in ITEMS)).withColumn("t", total)
    sums = rows.agg(F.count(F.lit(1)).alias("rows"), whole(F.count(F.lit(1))).alias("n"), whole(F.sum("t")).alias("t"),
                    whole(F.sum(F.col("t") * F.col("t"))).alias("tt"),
                    F.array(*[F.struct(F.lit(c).alias("item"), whole(F.sum(c)).alias("s"),
                                       whole(F.sum(F.col(c) * F.col("t"))).alias("st")) for c in ITEMS]).alias("items"))
    n, t, tt, s, st = (F.col(c) for c in ("n", "t", "tt", "s", "st"))
    # Variances and covariances, all times the squared number of rows.
    scaled = sums.withColumn("item_variances", F.aggregate(
        F.transform("items", lambda i: (n * i["s"] - i["s"] * i["s"]).cast("double")), F.lit(0.0), lambda a, b: a + b))
    rest_sum = t - s
    per_item = scaled.select("*", F.inline("items")).select(
        "item", "rows", (s * 100.0 / n).cast("double").alias("pct_scored"),
        (n * s - s * s).cast("double").alias("v"), (n * (tt - st - st + s) - rest_sum * rest_sum).cast("double").alias("rest"),
        (n * (st - s) - s * rest_sum).cast("double").alias("together"), "item_variances")
    items = per_item.select(
        "item", "rows", "pct_scored",
        F.when((F.col("v") > 0) & (F.col("rest") > 0), F.col("together") / F.sqrt("v") / F.sqrt("rest")).alias("rest_correlation"),
        F.when(F.col("rest") > 0, (1 - (F.col("item_variances") - F.col("v")) / F.col("rest")) * 9 / 8).alias("alpha"))
    spread = (n * tt - t * t).cast("double")
    return items.unionByName(scaled.select(
        F.lit("all").alias("item"), "rows", F.when(n > 0, t.cast("double") * 10 / n.cast("double")).alias("pct_scored"),
        F.lit(None).cast("double").alias("rest_correlation"),
        F.when(spread > 0, (1 - F.col("item_variances") / spread) * 10 / 9).alias("alpha")))


def fit_odds(x: np.ndarray, rows: np.ndarray, positives: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Maximum-likelihood coefficients of a logistic model and their standard errors, by Newton's
    method; None if there is no unique finite maximum."""
    beta = np.zeros(x.shape[1])
    if not len(x) or np.linalg.matrix_rank(x) < x.shape[1]:
        return None
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ beta))
        information = (x * (rows * p * (1 - p))[:, None]).T @ x
        try:
            step = np.linalg.solve(information, x.T @ (positives - rows * p))
        except np.linalg.LinAlgError:
            return None
        beta += step
        if not np.isfinite(beta).all() or np.abs(beta).max() > LARGEST_COEFFICIENT:
            return None
        if np.abs(step).max() < 1e-11:
            return beta, np.sqrt(np.diag(np.linalg.inv(information)))
    return None


def adjusted_factor_effects(spark: SparkSession, base: str) -> DataFrame:
    """How much each factor raises the odds of a positive screening with the others held equal.

    Spark counts outcomes per combination of factors: at most 86 ages times 16, whatever the
    number of rows.  The model is fitted to these counts.
    """
    flags = ["jaundice", "family_history", "used_app_before"]
    counts = (clean(spark, base).where(F.col("gender").isin("m", "f")).dropna(subset=["is_positive", "age", *flags])
              .groupBy("age", (F.col("gender") == "f").alias("female"), *flags)
              .agg(F.count(F.lit(1)).alias("n"), F.count_if("is_positive").alias("p")).orderBy("age", "female", *flags).collect())
    table = np.array([[1.0, r.age / 10, r.female, *(r[f] for f in flags), r.n, r.p] for r in counts], float).reshape(-1, 8)
    fitted = fit_odds(table[:, :6], table[:, 6], table[:, 7])
    found = []
    for i, name in enumerate(["age_decades", "female", *flags], 1):
        figures = [None] * 3
        if fitted:
            figures = [float(np.exp(fitted[0][i] + k * fitted[1][i])) for k in (0, -INTERVAL, INTERVAL)]
        found.append((name, int(table[:, 6].sum()), *figures))
    return spark.createDataFrame(found, "factor string, rows long, odds_ratio double, low double, high double")


def association(wide: DataFrame, factors: dict[str, str]) -> DataFrame:
    """Per factor (name -> column of ``wide``), how strongly its groups differ in outcome: Pearson's
    chi-square and the bias-corrected Cramér's V."""
    cells = wide.groupBy(*factors.values()).agg(F.count(F.lit(1)).alias("n"), F.count_if("is_positive").alias("p"))
    values = F.array(*[F.struct(F.lit(k).alias("factor"), F.col(c).cast("string").alias("value")) for k, c in factors.items()])
    groups = (cells.select("n", "p", F.inline(values)).groupBy("factor", "value")
              .agg(F.sum("n").alias("n"), F.sum("p").alias("p")))
    all_rows = Window.partitionBy("factor")
    share = F.sum("p").over(all_rows) / F.sum("n").over(all_rows)
    off = F.col("p") - F.col("n") * F.col("share")
    part = F.when((F.col("share") > 0) & (F.col("share") < 1), off * off / (F.col("n") * F.col("share") * (1 - F.col("share"))))
    tested = groups.withColumn("share", share).groupBy("factor").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("groups"), F.min("n").alias("smallest_group"),
        F.coalesce(F.sum(part), F.lit(0.0)).alias("chi"))
    k, n = F.col("groups"), F.col("rows")
    chi = F.when(k > 1, F.col("chi")).otherwise(0.0)
    bias = (k - 1) / (n - 1)
    strength = F.sqrt(F.greatest(F.lit(0.0), chi / n - bias) / F.least((k - 1) * (1 - bias), 1 - 1 / (n - 1)))
    return tested.select("factor", "rows", "groups", "smallest_group", chi.alias("chi_square"),
                         F.when((chi > 0) & (chi / n > bias), strength).otherwise(0.0).alias("strength"))


# DuckDB statements for the same results.
MISSING_ANSWER_PATTERNS_SQL = with_clean_sql(f"""
SELECT list_filter([{', '.join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in ANSWERS)}], lambda x : x IS NOT NULL) AS missing,
       count(*) AS rows, avg(score) AS mean_score,
       CASE WHEN count(is_positive) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE is_positive) / count(*) END AS pct_positive
FROM clean GROUP BY 1
""")

COUNTRY_CASE_MIX_SQL = with_clean_sql(f"""
, b AS (SELECT country, gender, family_history, coalesce(is_positive, false)::INT AS p, {AGE_BAND_SQL} AS age_band FROM clean),
e AS (SELECT country, p, avg(p) OVER (PARTITION BY age_band, gender, family_history) AS rate FROM b)
SELECT country, count(*) AS total, sum(p)::BIGINT AS positives, sum(rate) AS expected, 100.0::DOUBLE * sum(p) / count(*) AS pct_positive,
       CASE WHEN sum(rate) > 0 THEN 100 * sum(p) / sum(rate) * (SELECT avg(p) FROM b) END AS adjusted_pct
FROM e GROUP BY country
""")

_SUM = " + ".join(ITEMS)
_VARIANCES = " + ".join(f"var_pop({c})" for c in ITEMS)
ITEM_ANALYSIS_SQL = with_clean_sql(
    f", r AS (SELECT *, {_SUM} AS t FROM clean WHERE " + " AND ".join(f"{c} IN (0, 1)" for c in ITEMS) + ")\n"
    + "\nUNION ALL ".join(
        f"SELECT '{c}' AS item, count(*) AS rows, 100 * avg({c}) AS pct_scored, "
        f"CASE WHEN var_pop({c}) > 0 AND var_pop(t - {c}) > 0 THEN corr({c}, t - {c}) END AS rest_correlation, "
        f"CASE WHEN var_pop(t - {c}) > 0 THEN 9 / 8 * (1 - ({_VARIANCES} - var_pop({c})) / var_pop(t - {c})) END AS alpha FROM r"
        for c in ITEMS)
    + f"\nUNION ALL SELECT 'all', count(*), 10 * avg(t), NULL, CASE WHEN var_pop(t) > 0 THEN 10 / 9 * (1 - ({_VARIANCES}) / var_pop(t)) END FROM r")
