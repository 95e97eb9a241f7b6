"""Outcome rates by segment.

``rate_by`` is one grouped aggregate: Spark computes partial counts on the map
side, so even a segment holding a third of all rows is pre-aggregated before the
shuffle and no task sees more than one partial row per segment and partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from strata.functions.numbers import mean_half_up, pct_half_up


def rate_aggregates(outcome: str, mean_of: str | None = None) -> list[Column]:
    aggs = [F.count(F.lit(1)).alias("total"), F.count_if(F.col(outcome)).alias("positives")]
    if mean_of is not None:
        aggs += [F.sum(F.col(mean_of).cast("long")).alias("_mean_sum"),
                 F.count(F.col(mean_of)).alias("_mean_n")]
    return aggs


def roll_up(counts: DataFrame, grouped: Callable[[DataFrame], GroupedData], *more: Column) -> DataFrame:
    """Add up the :func:`rate_aggregates` of small groups to larger ones.

    Subtotals copy every row once per grouping, so rows should be counted by their finest groups first."""
    sums = [F.sum(c).alias(c) for c in ("total", "positives", "_mean_sum", "_mean_n") if c in counts.columns]
    return grouped(counts).agg(*more, *sums)


def finish_rates(df: DataFrame, keys: Sequence[str], mean_of: str | None,
                 columns: Sequence[str]) -> DataFrame:
    out = df.withColumn("pct_positive", pct_half_up(F.col("positives"), F.col("total")))
    if mean_of is not None:
        out = out.withColumn("mean_score", mean_half_up(F.col("_mean_sum"), F.col("_mean_n")))
    return out.select(*keys, *columns)


def rate_by(df: DataFrame, keys: Sequence[str], outcome: str = "is_positive",
            mean_of: str | None = None,
            columns: Sequence[str] = ("total", "positives", "pct_positive"),
            order_by: Sequence[Column] | None = None, top: int | None = None) -> DataFrame:
    """Rows, positives and the positive percentage per group of ``keys``.

    A NULL outcome counts in ``total`` but not in ``positives``.  ``pct_positive`` is
    ``100 * positives / total`` rounded half up to one decimal, computed exactly;
    ``mean_score`` (when ``mean_of`` is given) is the mean of non-NULL values rounded
    half up to two decimals.  With no keys the result is the overall rate.  ``top``
    keeps the first rows in ``order_by`` order - Spark plans that as a top-k.
    """
    grouped = df.groupBy(*keys).agg(*rate_aggregates(outcome, mean_of))
    out = finish_rates(grouped, keys, mean_of, columns)
    if order_by is not None:
        out = out.orderBy(*order_by)
    if top is not None:
        out = out.limit(top)
    return out
