"""Shared inputs of the screening jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.banding import band_expression
from strata.plans.screening import clean_screenings
from strata.sources.tables import InputTables


def inputs(spark: SparkSession, base: str) -> InputTables:
    return InputTables(spark, base)


def clean(spark: SparkSession, base: str) -> DataFrame:
    """The clean rows of all delivered screenings (cleaned and deduplicated)."""
    return clean_screenings(inputs(spark, base).screenings)


def with_age_band(df: DataFrame, bands: DataFrame, age_col: str = "age", out: str = "age_band") -> DataFrame:
    """Add the age band label ('Unknown' for a NULL age)."""
    return df.withColumn(out, band_expression(bands, F.col(age_col)))
