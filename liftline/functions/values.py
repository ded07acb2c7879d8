"""Scalar column expressions: predicates, arithmetic and conversions."""

from __future__ import annotations

import math
import operator
import string
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def to_column(value: Column | str | float) -> Column:
    """Convert a column name or numeric literal to a Column. Columns pass through."""
    return F.col(value) if isinstance(value, str) else F.lit(value)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def is_finite(*cols: Column | str) -> Column:
    """Return true if no value is null, NaN or infinite, else false or null (equivalent in filters and ``when``)."""
    return all_of(F.abs(col) < math.inf for col in cols)


def is_binary(*cols: Column | str) -> Column:
    """Return true if every value is 0 or 1, else false or null."""
    return all_of(to_column(col).isin(0, 1) for col in cols)


def finite_or_null(col: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(col), to_column(col))


def descending_sort_key(score: Column | str) -> Column:
    """Return a key that, sorted ascending, puts high scores first and ties null and NaN for last."""
    return F.coalesce(-to_column(score), F.lit(math.nan))


def floor_div(dividend: Column | str | int, divisor: Column | str | int) -> Column:
    """Return the exact quotient of two non-negative integers, rounded down, or null if the divisor is 0."""
    return F.call_function(
        "div", to_column(dividend), F.nullif(to_column(divisor), F.lit(0))
    )


def ceil_div(dividend: Column | str | int, divisor: Column | str | int) -> Column:
    """Return the exact quotient of two non-negative integers, rounded up, or null if the divisor is 0."""
    return floor_div(to_column(dividend) + to_column(divisor) - 1, divisor)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, regardless of locale."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
