"""Numeric formatting, rounding, safe division and parsing of numeric text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_fixed(c: Column | str, decimals: int = 2) -> Column:
    """Text with ``decimals`` places and comma thousands separators.

    Rounds half to even on the exact binary value (1234.125 -> '1,234.12',
    2.675 -> '2.67'); null stays null and NaN gives 'NaN'.
    """
    return F.format_number(as_col(c), decimals)


def round_half_even(c: Column | str, decimals: int) -> Column:
    """Round the exact binary value of a double half to even.

    ``bround`` rounds the shortest decimal text instead (1.015 -> 1.02), so the
    fixed-point text of ``format_number`` is parsed back.  NaN and infinities
    pass through unchanged.
    """
    x = as_col(c)
    text = F.regexp_replace(F.format_number(x, decimals), ",", "")
    return F.when(F.isnan(x) | (F.abs(x) == float("inf")), x).otherwise(text.try_cast("double"))


def present(c: Column | str) -> Column:
    """The value, or null when it is NaN: statistics skip both."""
    x = as_col(c)
    return F.when(~F.isnan(x), x)


def ratio(num: Column | str, den: Column | str) -> Column:
    """Division that gives null, not an error, for a zero or null divisor."""
    return F.try_divide(as_col(num), as_col(den))


def pearson(a: Column | str, b: Column | str) -> Column:
    """Pearson correlation over rows where both are present.

    Null with fewer than two such rows or when either side is constant
    (``corr`` raises on a constant column under ANSI mode).
    """
    x, y = as_col(a), as_col(b)
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    varied = (F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))  # rounding can leave a constant column a tiny deviation
    return F.when(varied, F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys)))


# Decimal numbers and the names of the special ones; a cast alone also takes suffixes (12d) and hexadecimal.
NUMBER_TEXT = r"(?i)^\s*(?:[+-]?(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|nan|[+-]?inf(?:inity)?)\s*$"


def text_to_double(c: Column | str) -> Column:
    """The number a text denotes ('12.7', '1.2E7', 'NaN'); null if it is not one."""
    return F.when(as_col(c).rlike(NUMBER_TEXT), as_col(c).try_cast("double"))


def text_to_long(c: Column | str) -> Column:
    """The number a text denotes, truncated toward zero; null for NaN or non-numbers."""
    d = text_to_double(c)
    return F.when(~F.isnan(d), d.try_cast("long"))
