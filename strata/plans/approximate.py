"""Approximate reports: per-country age quartiles, distinct countries per site and
heavy-hitter countries, each in one bounded-memory pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import edge_quotes_stripped, null_if_sentinel
from strata.operators.sketches import approx_quantiles, distinct_sketch, heavy_hitters, merged_distinct_estimate
from strata.plans.common import clean
from strata.sources.tables import InputTables

DELIVERY = ["source_file", "received_at"]


def approx_age_quantiles_by_country(spark: SparkSession, base: str, rank_error: float = 0.01) -> DataFrame:
    """Approximate quartiles of clean age per country (NULL a country of its own)."""
    q = approx_quantiles(clean(spark, base), ["country"], "age", [0.25, 0.5, 0.75], rank_error)
    return q.select("country", "rows", *[F.col("_q")[i].cast("int").alias(n)
                                         for i, n in enumerate(("p25", "p50", "p75"))])


def approx_distinct_countries_by_site(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of distinct cleaned countries per sending site (within a few percent).

    Rows are first reduced to one HLL sketch per delivery, which meets the manifest and is
    merged per site: the only shuffle of row-level data is the map-side sketch combine.
    """
    t = InputTables(spark, base)
    country = edge_quotes_stripped(null_if_sentinel("contry_of_res"))
    per_delivery = t.screenings.groupBy(*DELIVERY).agg(distinct_sketch(country).alias("_sketch"))
    sites = t.upload_files.select("site_code", *DELIVERY).distinct()
    return (per_delivery.join(sites, DELIVERY, "left").groupBy("site_code")
            .agg(merged_distinct_estimate("_sketch").alias("countries")))


def approx_top_countries(spark: SparkSession, base: str, min_share: float = 0.015) -> DataFrame:
    """Heavy-hitter countries with approximate row counts, from one bounded-memory pass.

    Keeping estimates of at least 1.5% of the clean rows returns every country above 2%
    and none below 1%, since estimates are within 0.1% of the row count.
    """
    return heavy_hitters(clean(spark, base), "country", min_share)
