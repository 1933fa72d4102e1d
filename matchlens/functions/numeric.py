"""Rounding and division helpers with the exact semantics the reports need.

Spark's ``round(v, 2)`` rounds the decimal form of a double, which differs from
rounding ``v * 100`` in double arithmetic for values such as 1.005. The reports
round ``v * 100`` to an integer and divide again, half away from zero for the
SQL-style reports and half to even for the display figures of the camp report.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def r2(c: Column) -> Column:
    """Round half away from zero to 2 decimals, as ``round(v * 100) / 100`` in double."""
    return F.round(c * F.lit(100.0)) / F.lit(100.0)


def r4(c: Column) -> Column:
    """Round half away from zero to 4 decimals, as ``round(v * 10000) / 10000`` in double."""
    return F.round(c * F.lit(10000.0)) / F.lit(10000.0)


def h2(c: Column) -> Column:
    """Round half to even to 2 decimals, as ``rint(v * 100) / 100`` in double."""
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)


def safe_div(num: Column, den: Column) -> Column:
    """Division that gives null instead of failing when the divisor is zero."""
    return F.try_divide(num, den)


def non_negative(c: Column) -> Column:
    """The value when positive, else 0; a null counts as 0."""
    return F.greatest(c, F.lit(0))
