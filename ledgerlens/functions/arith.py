"""Null-safe arithmetic and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sdiv(num: Column, den: Column) -> Column:
    """Safe division: null when the denominator is zero or null.

    Negative denominators are allowed.
    """
    return F.try_divide(num, den)


def div_if_positive(num: Column, den: Column) -> Column:
    """``num / den`` only when ``den > 0``, else null."""
    return F.when(den > 0, F.try_divide(num, den))


def round_half_even(c: Column, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even on the scaled double.

    ``x * 10^d`` is rounded with ``rint`` and divided back; adding 0.0 turns a
    negative zero into zero.
    """
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def exact_sum(c: Column) -> Column:
    """Sum of doubles that does not depend on row order.

    Values are summed as decimals (10 places, as many as filings carry) and the total turned back into a
    double, so reruns and other engines see the same figure.
    """
    return F.sum(c.cast("decimal(38,10)")).cast("double")


def exact_mean(c: Column) -> Column:
    """Mean whose sum is taken exactly (see :func:`exact_sum`)."""
    return exact_sum(c) / F.count(c)
