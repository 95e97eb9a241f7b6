"""Bounded-memory approximate aggregates built on Spark's mergeable sketches.

Every sketch here is combined map-side and merged after the shuffle, so a group
holding a third of all rows costs one sketch per partition, not its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, probabilities: Sequence[float],
                     rank_error: float = 0.01) -> DataFrame:
    """Per group: exact row count and approximate quantiles of ``value`` (values present in
    the group, each within ``rank_error`` in rank).  ``percentile_approx`` keeps a
    quantile summary whose relative rank error is ``1 / accuracy``."""
    accuracy = max(int(round(10.0 / rank_error)), 100)
    q = F.percentile_approx(F.col(value), list(probabilities), accuracy)
    return (df.where(F.col(value).isNotNull()).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")))


def distinct_sketch(col: str | Column, lg_k: int = 14) -> Column:
    """An HLL sketch of the distinct non-NULL values of ``col`` (mergeable across groups)."""
    return F.hll_sketch_agg(col if isinstance(col, Column) else F.col(col), lg_k)


def merged_distinct_estimate(sketch: str) -> Column:
    """Merge HLL sketches of a group and estimate its distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(F.col(sketch), True))


def heavy_hitters(df: DataFrame, col: str, min_share: float, max_items: int = 4096) -> DataFrame:
    """Values of ``col`` whose estimated count reaches ``min_share`` of all rows (NULL included
    in the row count, never a value), with estimated counts: ``col, estimated_rows``.

    One pass computes the row count and a frequent-items sketch of ``max_items`` counters,
    whose count error is at most about ``3.5 / max_items`` of the rows (under 0.1% with
    4096); at most ``1 / min_share`` values can qualify, so that many are read out.
    """
    k = int(1.0 / min_share) + 1
    summary = df.agg(F.count(F.lit(1)).alias("_n"),
                     F.expr(f"approx_top_k({col}, {k}, {max_items})").alias("_top"))
    items = summary.select("_n", F.explode("_top").alias("_hit"))
    return (items.where(F.col("_hit.item").isNotNull() & (F.col("_hit.count") >= F.col("_n") * F.lit(min_share)))
            .select(F.col("_hit.item").alias(col), F.col("_hit.count").cast("long").alias("estimated_rows")))
