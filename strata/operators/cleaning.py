"""Cleaning operators: missing markers, quotes, spellings, types, ranges, booleans, cross-checks.

Each operator is a single projection built from Spark expressions, so a chain of
them collapses into one ``Project`` inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.booleans import FALSY, TRUTHY, parse_yes_no
from strata.functions.text import MISSING_MARKERS, edge_quotes_stripped, integer_text, null_if_sentinel


#: Rows that a task of a large table compares with each other; whole screenings take some 300 MB there.
ROWS_TOGETHER = 500_000
#: Dealt over more tasks than this (``spark.shuffle.sort.bypassMergeThreshold``), rows are held in memory by the tasks
#: that read them.
DIRECT_TASKS = 200
#: Rows that a task compares before there are more than :data:`DIRECT_TASKS`.
MOST_TOGETHER = 4_000_000


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def null_sentinels(df: DataFrame, sentinels: tuple[str, ...] = MISSING_MARKERS,
                   cols: Iterable[str] | None = None) -> DataFrame:
    """In every string column (or ``cols``), a value whose space-trimmed text is a sentinel
    becomes NULL.  Other values keep their padding."""
    targets = list(cols) if cols is not None else string_columns(df)
    return df.withColumns({c: null_if_sentinel(c, sentinels) for c in targets})


def strip_quotes(df: DataFrame, cols: Iterable[str], quote: str = "'") -> DataFrame:
    """Remove one leading and one trailing quote from each value, then trim spaces."""
    return df.withColumns({c: edge_quotes_stripped(c, quote) for c in cols})


def canonicalize(df: DataFrame, col: str, labels: Iterable[str]) -> DataFrame:
    """Map any casing of a known label to that label's spelling; other values pass through."""
    expr = F.col(col)
    for label in labels:
        expr = F.when(F.lower(F.col(col)) == F.lit(label.lower()), F.lit(label)).otherwise(expr)
    return df.withColumn(col, expr)


def fold_case(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Lower-case categories."""
    return df.withColumns({c: F.lower(F.col(c)) for c in cols})


def parse_integers(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Type text columns as int: an optionally signed integer after trimming spaces, else NULL."""
    return df.withColumns({c: integer_text(c) for c in cols})


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = True) -> DataFrame:
    """Cast columns; strict casts fail on bad text (ANSI), lenient ones give NULL."""
    return df.withColumns(
        {c: (F.col(c).cast(t) if strict else F.col(c).try_cast(t)) for c, t in types.items()}
    )


def null_outside(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """NULL values outside the inclusive range ``[lo, hi]``; the row is kept."""
    return df.withColumn(col, F.when(F.col(col).between(lo, hi), F.col(col)))


def parse_booleans(df: DataFrame, cols: Iterable[str], truthy: tuple[str, ...] = TRUTHY,
                   falsy: tuple[str, ...] = FALSY) -> DataFrame:
    """Case-blind, untrimmed yes/no tokens to booleans; anything else to NULL."""
    return df.withColumns({c: parse_yes_no(c, truthy, falsy) for c in cols})


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns."""
    return df.withColumnsRenamed(dict(mapping))


def sum_columns(cols: Iterable[str]) -> Column:
    """The sum of the columns; NULL if any is NULL."""
    return reduce(lambda a, b: a + b, [F.col(c) for c in cols])


def item_sum(df: DataFrame, items: Iterable[str], out: str) -> DataFrame:
    """Add the item columns per row into ``out``; NULL if any item is NULL."""
    return df.withColumn(out, sum_columns(items))


def flag_mismatch(df: DataFrame, computed: str, reported: str, out: str) -> DataFrame:
    """``out`` is true when the two differ, false when equal, NULL when either is NULL."""
    return df.withColumn(out, F.col(computed) != F.col(reported))


def together(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Deal rows over tasks by ``keys`` before they are grouped by them.

    For keys that seldom repeat, such as whole rows: grouping within each scan task first would
    merge next to nothing, and hold all rows of the task in memory.  Rows are counted first, and the number
    of tasks follows from that, whatever the session's shuffle partitions: neither the tasks that read rows
    nor those that compare them hold a share that grows with the table.
    """
    if df.isStreaming or (rows := df.count()) <= ROWS_TOGETHER:
        return df.repartition(*keys)
    tasks = max(-(-rows // ROWS_TOGETHER), df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(max(min(tasks, DIRECT_TASKS), -(-rows // MOST_TOGETHER)), *keys)


def drop_duplicates(df: DataFrame, ignore: Iterable[str] = (), keys: Iterable[str] | None = None) -> DataFrame:
    """Keep one of each set of rows equal in every column but ``ignore``, or in ``keys`` if given
    (NULL equals NULL).  Equal rows are brought together first (:func:`together`)."""
    skip = set(ignore)
    keys = list(keys) if keys is not None else [c for c in df.columns if c not in skip]
    return together(df, keys).dropDuplicates(keys)
