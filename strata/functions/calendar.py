"""UTC calendar helpers that do not depend on the session time zone.

Timestamps are instants; these derive UTC dates, months and hours from epoch
seconds, so a session set to another zone gives the same answer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86400
_HOUR = 3600


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(c: str | Column) -> Column:
    """The UTC calendar date of an instant."""
    micros = F.unix_micros(_col(c))
    day = F.lit(_DAY * 1_000_000)
    return F.date_from_unix_date(((micros - F.pmod(micros, day)) / day).cast("int"))


def utc_month_start(c: str | Column) -> Column:
    """The first day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(c), "month")


def utc_hour_start(c: str | Column) -> Column:
    """The start of the UTC hour holding an instant."""
    micros = F.unix_micros(_col(c))
    hour = F.lit(_HOUR * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, hour))


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in days, as a fraction (microsecond precision)."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(_DAY * 1_000_000))
