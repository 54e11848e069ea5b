"""Arithmetic and aggregate expressions that return null instead of failing when the result is undefined."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide and round toward negative infinity, without losing precision on 64-bit integers."""
    value = as_column(value)
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def floor_to(value: Column | str, step: int) -> Column:
    """Round ``value`` down to the nearest multiple of ``step``."""
    return as_column(value) - F.pmod(value, F.lit(step))


def composite_sort_key(
    major: Column | str, minor: Column | str, minor_bits: int
) -> Column:
    """Pack two integers, one 32-bit and one 64-bit, into a decimal sort key that cannot overflow.

    Unlike a struct, a decimal is fixed-width, so ``max_by`` can use a hash aggregate and avoid a sort.
    """
    return as_column(major) * F.lit(Decimal(2**minor_bits)) + as_column(minor)


def divide_if_positive(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    denominator = as_column(denominator)
    return F.when(denominator > 0, as_column(numerator) / denominator)


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted array (the mean of the middle two for an even length), or null if empty."""
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2


def is_non_constant(value: Column | str) -> Column:
    """Aggregate: check whether any values differ. Unlike a variance check, this is immune to rounding error."""
    return F.min(value) < F.max(value)


def slope(y: Column | str, x: Column | str) -> Column:
    """Aggregate: return the least-squares slope of ``y`` on ``x``, or null if ``x`` is constant."""
    return F.when(is_non_constant(x), F.try_divide(F.covar_pop(x, y), F.var_pop(x)))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate: return the Pearson correlation, or null if either column is constant."""
    return F.when(
        is_non_constant(x) & is_non_constant(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Aggregate: return the weighted mean over rows with a non-null value and a positive weight."""
    value = as_column(value)
    weight = as_column(weight)
    valid_weight = F.when(value.isNotNull() & (weight > 0), weight)
    return F.sum(value * valid_weight) / F.sum(valid_weight)
