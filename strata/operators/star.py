"""Star-schema operators: dimensions, null-safe key lookup, fact assembly and star joins."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.keys import assign_dense_keys


def members(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``keys`` (NULL a value of its own)."""
    return df.select(*keys).distinct()


def build_dimension(df: DataFrame, keys: Sequence[str], id_col: str,
                    order_by: Sequence[str] | None = None,
                    derived: Mapping[str, Callable[[DataFrame], Column]] | None = None) -> DataFrame:
    """One row per distinct ``keys`` combination, numbered 1..N in ``order_by`` order.

    The remaining key columns are always appended to the sort, so the numbering is
    fully determined by the members.  ``derived`` adds columns computed from a member.
    """
    order = list(order_by or keys)
    order += [k for k in keys if k not in order]
    dim = assign_dense_keys(members(df, keys), order, id_col)
    for name, make in (derived or {}).items():
        dim = dim.withColumn(name, make(dim))
    return dim


def null_safe_match(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    return reduce(lambda a, b: a & b, [left[lc].eqNullSafe(right[rc]) for lc, rc in pairs])


def lookup_key(df: DataFrame, dim: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Add ``id_col`` from ``dim`` by a left join on ``keys`` where NULL matches NULL.

    Spark plans the null-safe equality as a hash join on (is-null, value) pairs, not a
    nested loop, and broadcasts the dimension only if its measured bytes allow.  Dimension members must be unique or rows would multiply.
    """
    renamed = dim.select(F.col(id_col), *[F.col(k).alias(f"_dim_{k}") for k in keys])
    cond = null_safe_match(df, renamed, [(k, f"_dim_{k}") for k in keys])
    return df.join(renamed, cond, "left").drop(*[f"_dim_{k}" for k in keys])


def star_join(fact: DataFrame, dim: DataFrame, id_col: str) -> DataFrame:
    """Inner equi-join of a fact to one dimension on its surrogate key."""
    return fact.join(dim, id_col, "inner")
