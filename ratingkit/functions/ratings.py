"""Column expressions for rating validity, feedback kind and time buckets.

All are built-in Spark SQL expressions, so they stay inside whole-stage code
generation and can be pushed towards the scan by the optimizer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IMPLICIT = "implicit"
EXPLICIT = "explicit"
REASON_NULL = "rating_null"
REASON_RANGE = "rating_out_of_range"

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_rating(c: str | Column = "rating", low: int = 0, high: int = 10) -> Column:
    """True for a non-null whole-number rating within ``[low, high]``.

    Null, fractional (7.5), out-of-range (-1, 11, 99) and NaN ratings are not
    valid.  Null ratings give false, not null, so the expression can be used
    directly in ``where`` and ``count_if``.
    """
    r = _col(c)
    return F.coalesce(r.between(low, high) & (r == F.floor(r)), F.lit(False))


def is_explicit_rating(c: str | Column = "rating") -> Column:
    """A valid rating of 1 to 10; 0 is implicit feedback (no score given)."""
    return is_valid_rating(c, 1, 10)


def rating_kind(c: str | Column = "rating") -> Column:
    """'implicit' for 0, 'explicit' for 1..10, null for an invalid rating."""
    r = _col(c)
    return (
        F.when(is_valid_rating(r) & (r == 0), F.lit(IMPLICIT))
        .when(is_valid_rating(r), F.lit(EXPLICIT))
    )


def reject_reason(c: str | Column = "rating") -> Column:
    """Why a raw rating is rejected, or null when it is valid."""
    r = _col(c)
    return (
        F.when(r.isNull(), F.lit(REASON_NULL))
        .when(~is_valid_rating(r), F.lit(REASON_RANGE))
    )


def utc_day(ts: str | Column = "ts") -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_col(ts) / SECONDS_PER_DAY).cast("int"))


def utc_month(ts: str | Column = "ts") -> Column:
    """First day of the UTC calendar month of epoch seconds."""
    return F.trunc(utc_day(ts), "month")
