"""Data-quality operators: completeness, value inventories, duplicates, numeric profiles,
box-plot statistics and rule violations.

Each is a single grouped or global aggregate.  Spark pre-aggregates values and figures per
partition before shuffling, so a hot value never lands whole in one task; whole rows seldom
repeat and are dealt by their content first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.numbers import share_pct
from strata.functions.text import is_sentinel
from strata.operators.cleaning import together


def _is_string(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, T.StringType)


def missing_condition(df: DataFrame, col: str, sentinels: Sequence[str] = ()) -> Column:
    """NULL, or for text columns a value whose space-trimmed text is a sentinel."""
    cond = F.col(col).isNull()
    if sentinels and _is_string(df, col):
        cond = cond | is_sentinel(col, tuple(sentinels))
    return cond


def completeness(df: DataFrame, cols: Sequence[str], sentinels: Sequence[str] = ()) -> DataFrame:
    """Percent missing per column, one row per column: ``column_name, missing_pct``
    (unrounded; NULL for an empty table).  One pass computes every column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(missing_condition(df, c, sentinels)).alias(f"_m{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing"))
                      for i, c in enumerate(cols)])
    long = wide.select("_rows", F.inline(pairs))
    return long.select("column_name", share_pct(F.col("missing"), F.col("_rows")).alias("missing_pct"))


def stack_columns(df: DataFrame, cols: Sequence[str], name_col: str = "column_name",
                  value_col: str = "value") -> DataFrame:
    """One row per input row and column: (column name, value as text)."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name_col), F.col(c).cast("string").alias(value_col))
                      for c in cols])
    return df.select(F.inline(pairs))


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every distinct value of each column with its row count, NULL a value of its own:
    ``column_name, value, rows``.  One scan; the unpivoted pairs are counted map-side first."""
    return (stack_columns(df, cols).groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("rows")))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Sorted distinct values of one column, NULL included."""
    return df.select(col).distinct().orderBy(F.asc_nulls_first(col))


def duplicate_groups(df: DataFrame, ignore: Sequence[str] = (), count_col: str = "copies") -> DataFrame:
    """Groups of rows equal in every column but ``ignore`` (NULL equals NULL) with their size;
    groups of one are left out.  The row count is the number of duplicate groups."""
    keys = [c for c in df.columns if c not in set(ignore)]
    return (together(df, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))


def numeric_profile(df: DataFrame, value: Column, prefix: str = "") -> DataFrame:
    """Minimum, maximum and mean of the non-NULL values of ``value`` (one row; NULLs if none)."""
    return df.agg(F.min(value).alias(f"min_{prefix}"), F.max(value).alias(f"max_{prefix}"),
                  F.avg(value.cast("double")).alias(f"mean_{prefix}"))


def violations(df: DataFrame, flag: str, cols: Sequence[str]) -> DataFrame:
    """The rows whose flag is true (a NULL flag is not a violation), projected on ``cols``."""
    return df.where(F.col(flag)).select(*cols)


def histogram(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-NULL values of ``col`` with their row counts: ``value, rows``."""
    return (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value"))
            .agg(F.count(F.lit(1)).alias("rows")))


def box_stats(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Box-plot figures over the non-NULL values of ``col``.

    Quartiles are exact and linearly interpolated at position ``(n - 1) * p``; fences
    lie ``k`` inter-quartile ranges beyond them; whiskers are the furthest values
    within the fences; outliers lie strictly outside.  The data is read once, into a
    histogram of distinct values (a distributed aggregate) that is checkpointed; the
    quartiles come from the weighted histogram as one row, and the whiskers from a
    second pass over the histogram only.  The exact step holds each distinct value
    once - right for bounded domains such as age; use an approximate quantile for
    wide domains.

    Columns: ``q1, median, q3, lower_fence, upper_fence, lower_whisker, upper_whisker, outlier_rows``.
    """
    hist = _checkpointed_histogram(df, col)
    q1, median, q3, lo, hi = _fences(hist, k)
    inside = (F.col("value") >= F.lit(lo)) & (F.col("value") <= F.lit(hi))
    whiskers = hist.agg(
        F.min(F.when(inside, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("value"))).alias("upper_whisker"),
        F.coalesce(F.sum(F.when(~inside, F.col("rows"))), F.lit(0)).cast("long").alias("outlier_rows"),
    )
    figures = {"q1": q1, "median": median, "q3": q3, "lower_fence": lo, "upper_fence": hi}
    return whiskers.select(*[F.lit(v).cast("double").alias(name) for name, v in figures.items()],
                           "lower_whisker", "upper_whisker", "outlier_rows")


def _checkpointed_histogram(df: DataFrame, col: str) -> DataFrame:
    from strata.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    return histogram(df, col).checkpoint(eager=True)


def _fences(hist: DataFrame, k: float) -> tuple:
    """Quartiles and fences of a weighted histogram, as Python numbers (one aggregate row)."""
    row = hist.agg(F.percentile(F.col("value"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)),
                                F.col("rows")).alias("q")).first()
    if row is None or row["q"] is None:
        return None, None, None, None, None
    q1, median, q3 = row["q"]
    iqr = q3 - q1
    return q1, median, q3, q1 - k * iqr, q3 + k * iqr


def outlier_values(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Each distinct value strictly outside the box-plot fences with its row count: ``value, rows``."""
    hist = _checkpointed_histogram(df, col)
    _, _, _, lo, hi = _fences(hist, k)
    return hist.where((F.col("value") < F.lit(lo)) | (F.col("value") > F.lit(hi))).select("value", "rows")


def rule_failures(df: DataFrame, keys: Sequence[str], rules: Mapping[str, Column],
                  reason_col: str = "reason") -> DataFrame:
    """One row per (row, failed rule): ``keys`` plus the rule's name.  A rule fails where
    its condition is true; NULL counts as passing."""
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]))
    return df.select(*keys, F.explode(reasons).alias(reason_col))
