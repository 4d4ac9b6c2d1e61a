"""Null-aware column expressions used across the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; every other value passes."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def is_true(c: Column) -> Column:
    """SQL truth of a predicate: unknown counts as not true."""
    return F.coalesce(c, F.lit(False))


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; 0 when the divisor is 0; null when an input is null."""
    num, den = col_of(num), col_of(den)
    return F.when(den == 0, F.lit(0.0)).otherwise(F.try_divide(num.cast("double"), den.cast("double")))


def empty_to_null(c: str | Column) -> Column:
    """Empty strings become null, like a falsy value in the feed manager."""
    c = col_of(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when two values differ, treating null as equal to null."""
    return ~a.eqNullSafe(b)
