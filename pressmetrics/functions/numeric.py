"""Exact ratios and rounding.

Ratios of money and counts are divided in decimal arithmetic and rounded half
away from zero at the requested place, then returned as doubles.  Dividing in
doubles first would turn exact ties such as 12.345 into 12.3449999 and round
them the wrong way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_decimal(c: Column, scale: int = 0) -> Column:
    return c.cast(f"decimal(24,{scale})")


def exact_div(num: Column, den: Column, num_scale: int = 0, den_scale: int = 0) -> Column:
    """num / den as a decimal with at least 12 fractional digits; NULL when den is 0 or NULL."""
    return F.try_divide(as_decimal(num, num_scale), as_decimal(den, den_scale))


def rounded(c: Column, digits: int) -> Column:
    """Round half away from zero and return a double.

    Decimal input is rounded exactly; double input is rounded on its shortest
    decimal representation.
    """
    return F.round(c, digits).cast("double")


def ratio(num: Column, den: Column, digits: int, multiplier: int = 1,
          num_scale: int = 0, den_scale: int = 0) -> Column:
    """round(num * multiplier / den, digits) as a double, NULL when den is 0 or NULL."""
    if multiplier != 1:
        num = num * F.lit(multiplier)
    return rounded(exact_div(num, den, num_scale, den_scale), digits)


def pct_change(current: Column, previous: Column, digits: int = 2, scale: int = 0) -> Column:
    """round((current - previous) / previous * 100, digits); NULL when previous is 0 or NULL."""
    return ratio(current - previous, previous, digits, 100, scale, scale)


def mean_exact(c: Column, scale: int = 0) -> Column:
    """Aggregate: mean of the non-NULL values as an exact decimal; NULL if none."""
    return exact_div(F.sum(c), F.count(c), scale, 0)


def rounded_mean(total: Column, count: Column, scale: int = 0) -> Column:
    """Mean of non-NULL values from their sum and count, rounded to 2 places, exact."""
    return F.round(exact_div(total, count, scale, 0), 2)


def ratio_of_means(num_mean: Column, den_mean: Column, multiplier: int = 100) -> Column:
    """Unrounded ``multiplier * num_mean / den_mean`` of two means already rounded to
    2 places; NULL when the denominator mean is 0 or NULL."""
    return exact_div(num_mean * F.lit(multiplier), den_mean, 2, 2)


def composite_score(means: list[Column]) -> Column:
    """Unrounded equal-weight mean of means already rounded to 2 places (NULL if any is)."""
    total = means[0]
    for m in means[1:]:
        total = total + m
    return exact_div(total, F.lit(len(means)), 2, 0)
