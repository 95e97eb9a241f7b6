"""Label a numeric column by bands taken from a small band table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def band_expression(bands: DataFrame, value: Column, label_col: str = "band_label",
                    lo_col: str = "min_age", hi_col: str = "max_age_exclusive",
                    null_label: str | None = "Unknown") -> Column:
    """A CASE expression giving the label of the band holding ``value``.

    Bands are ``[lo, hi)``; a NULL ``lo`` is open below and a NULL ``hi`` open above.
    NULL values get ``null_label``; values in no band get NULL.  The band table is
    read once and inlined, so labelling is a projection inside
    code generation rather than a non-equi join.
    """
    rows = bands.select(label_col, lo_col, hi_col).collect()
    ordered = sorted(rows, key=lambda r: (r[1] is not None, r[1] if r[1] is not None else 0))
    expr = F.when(value.isNull(), F.lit(null_label))
    for label, lo, hi in ordered:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (value >= F.lit(lo))
        if hi is not None:
            cond = cond & (value < F.lit(hi))
        expr = expr.when(cond, F.lit(label))
    return expr


def band(df: DataFrame, col: str, bands: DataFrame, out: str, **kwargs) -> DataFrame:
    """Add ``out``, the label of the band holding ``col``."""
    return df.withColumn(out, band_expression(bands, F.col(col), **kwargs))
