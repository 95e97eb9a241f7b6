"""Merging new data into stored state: latest version per key, null-safe anti-joins,
and appending new dimension members after the existing ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.keys import assign_dense_keys
from strata.operators.star import members, null_safe_match


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``version_col`` (rows tied on it must be
    identical).  A hash aggregate with a map-side partial step, so the result does not depend
    on input order, and merging the same rows again changes nothing."""
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    latest = df.groupBy(*keys).agg(F.max_by(packed, F.col(version_col)).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in others]).select(*df.columns)


def anti_join_null_safe(df: DataFrame, existing: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows of ``df`` with no row in ``existing`` equal on ``cols`` (NULL equals NULL)."""
    renamed = existing.select(*[F.col(c).alias(f"_old_{c}") for c in cols])
    cond = null_safe_match(df, renamed, [(c, f"_old_{c}") for c in cols])
    return df.join(renamed, cond, "left_anti")


def append_members(existing: DataFrame, rows: DataFrame, keys: Sequence[str], id_col: str,
                   order_by: Sequence[str]) -> DataFrame:
    """New members of ``rows`` (not yet in ``existing``, NULL equal to NULL), numbered after
    the largest existing id in ``order_by`` order.  Existing ids are untouched; only the new
    members are returned."""
    new = anti_join_null_safe(members(rows, keys), existing, keys)
    numbered = assign_dense_keys(new, list(order_by), "_new_rank")
    top = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long").alias("_top")).scalar()
    return numbered.select((F.col("_new_rank") + top).alias(id_col), *keys)
