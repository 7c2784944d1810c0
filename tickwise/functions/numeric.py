"""Numeric column helpers."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(c: Column) -> Column:
    """True when the double is neither null, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def all_finite(cols) -> Column:
    """True when every column is a finite number."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_finite(F.col(c) if isinstance(c, str) else c)
    return cond


def floor_fraction(n: Column, fraction: float) -> Column:
    """floor(n * fraction) in exact integer arithmetic (0.8 is taken as 4/5, not its binary double)."""
    q = Fraction(str(fraction)).limit_denominator(10**9)
    return F.floor((n.cast("long") * F.lit(q.numerator)) / F.lit(q.denominator)).cast("long")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null."""
    return F.try_divide(num, den)
