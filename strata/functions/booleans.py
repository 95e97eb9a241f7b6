"""Yes/no answers to booleans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens read as true and as false, compared case-blind and untrimmed.
TRUTHY = ("yes", "y", "1")
FALSY = ("no", "n", "0")


def parse_yes_no(c: str | Column, truthy: tuple[str, ...] = TRUTHY, falsy: tuple[str, ...] = FALSY) -> Column:
    """True for a truthy token, false for a falsy one, NULL for anything else.

    The text is lower-cased but not trimmed, so a padded `` yes`` and ``true`` are NULL.
    """
    low = F.lower(F.col(c) if isinstance(c, str) else c)
    return F.when(low.isin(*truthy), F.lit(True)).when(low.isin(*falsy), F.lit(False))
