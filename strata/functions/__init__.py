"""Column expressions used by the operators.  All are built from Spark built-ins, so they
stay inside whole-stage code generation and never call back into Python."""

from strata.functions.text import (
    collapse_for_match,
    decimal_text,
    edge_quotes_stripped,
    integer_text,
    is_sentinel,
    null_if_sentinel,
    space_trim,
)
from strata.functions.booleans import parse_yes_no
from strata.functions.numbers import mean_half_up, pct_half_up, share_pct
from strata.functions.calendar import utc_date, utc_hour_start, utc_month_start, days_between

__all__ = [
    "collapse_for_match",
    "decimal_text",
    "edge_quotes_stripped",
    "integer_text",
    "is_sentinel",
    "null_if_sentinel",
    "space_trim",
    "parse_yes_no",
    "mean_half_up",
    "pct_half_up",
    "share_pct",
    "utc_date",
    "utc_hour_start",
    "utc_month_start",
    "days_between",
]
