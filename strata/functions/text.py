"""Text rules for raw questionnaire values.

Spark's ``trim`` removes only the ASCII space, which is exactly the "space-trimmed"
rule: tabs, non-breaking spaces and other white space are kept as data.
"""

from __future__ import annotations

import unicodedata

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Missing-value marker written by the questionnaire exports.
MISSING_MARKERS = ("?",)

_MAX_LEN = 2**31 - 1
# An optionally signed run of digits, nothing else.
_INTEGER = r"^[+-]?[0-9]+\z"
# An optionally signed decimal number: digits, and a fraction with digits of its own if there is a point.
_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_trim(c: str | Column) -> Column:
    """Remove leading and trailing ASCII spaces only."""
    return F.trim(_col(c))


def is_sentinel(c: str | Column, markers: tuple[str, ...] = MISSING_MARKERS) -> Column:
    """True when the space-trimmed text is a missing-value marker (NULL stays NULL).

    A cheap substring test guards the trim, so values without a marker are not copied.
    """
    col = _col(c)
    tests = [col.contains(m) & (F.trim(col) == F.lit(m)) for m in markers]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def null_if_sentinel(c: str | Column, markers: tuple[str, ...] = MISSING_MARKERS) -> Column:
    """NULL when the space-trimmed text is a marker; otherwise the value, padding kept."""
    col = _col(c)
    return F.when(~is_sentinel(col, markers), col)


def edge_quotes_stripped(c: str | Column, quote: str = "'") -> Column:
    """Remove one leading and one trailing quote, then trim spaces.

    Each end is handled on its own, inner quotes stay, and a quote with a space
    outside it is not at the edge, so it stays too.
    """
    col = _col(c)
    head_off = F.when(col.startswith(quote), F.substring(col, len(quote) + 1, _MAX_LEN)).otherwise(col)
    tail_off = F.when(head_off.endswith(quote),
                      F.left(head_off, F.length(head_off) - F.lit(len(quote)))).otherwise(head_off)
    return F.trim(tail_off)


def integer_text(c: str | Column) -> Column:
    """The space-trimmed text as an int when it is an optionally signed integer, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_INTEGER), t.try_cast("int"))


def decimal_text(c: str | Column) -> Column:
    """The space-trimmed text as a double when it is a decimal number such as ``25.0``, else NULL.
    A point needs digits on both sides, so ``25.`` and ``.5`` are no numbers."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def collapse_for_match(c: str | Column) -> Column:
    """A matching key for spelling variants: edge quotes and spaces off, typographic
    apostrophe (U+2019) as ``'``, canonical composed Unicode form (NFC), lower case.

    Spark has no built-in Unicode normalization, so NFC runs in an Arrow-batched
    pandas UDF; callers should apply this to distinct values, not to every row.
    """
    stripped = edge_quotes_stripped(c)
    return F.lower(nfc(F.replace(stripped, F.lit("\u2019"), F.lit("'"))))


@F.pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode canonical composition (NFC) of each string; NULL stays NULL."""
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)
