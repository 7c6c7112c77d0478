"""Numeric parsing, price ratios and statistical helpers."""

import math
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    covar_pop,
    expr,
    get,
    lit,
    shiftright,
    signum,
    stddev_pop,
    try_divide,
    try_multiply,
    when,
)

# Floating-point sums vary slightly with summation order. Ratios are therefore rounded to
# RATIO_DECIMALS before any comparison, and prices within PRICE_TOLERANCE are treated as equal.
RATIO_DECIMALS = 9
PRICE_TOLERANCE = 1e-9

# Sign, digits, optional decimals, optional exponent. Spark's cast also accepts "nan" or " 1".
_NUMBER_PATTERN = r"\A[+-]?+[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+\z"


def is_finite(number: Column | str) -> Column:
    """Return whether ``number`` is neither NaN nor infinite, preserving nulls."""
    return F.abs(number) < math.inf


def parse_number(text: Column) -> Column:
    """Parse a numeric string as a double, returning null if it is malformed or overflows."""
    number = text.try_cast("double")
    return when(
        text.rlike(_NUMBER_PATTERN) & (number > -math.inf) & (number < math.inf), number
    )


def rounded(ratio: Column | str) -> Column:
    """Round ``ratio`` to remove floating-point noise, with ties rounded away from zero.

    Spark's ``round`` does the same via a decimal conversion, which is as expensive as pairing the venues.
    """
    scale = 10.0**RATIO_DECIMALS
    scaled = (try_multiply(ratio, lit(scale)) + signum(ratio) * 0.5).try_cast("bigint")
    return coalesce(scaled / scale, ratio)


def relative_gap(price: Column | str, reference_price: Column | str) -> Column:
    """Return ``price / reference_price - 1``, rounded."""
    return rounded(try_divide(price, reference_price) - 1)


def clip(value: Column, limit: float) -> Column:
    """Clip ``value`` to ``[-limit, limit]``, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted array (the mean of the middle two for even sizes), or null if empty."""
    size = F.size(values)
    return (get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))) / 2


def exact_sum(sql_expr: str) -> Column:
    """Aggregate ``sql_expr`` into an order-independent sum that is exactly zero if the terms cancel.

    Each term is split into 30-bit chunks, which can be summed as doubles without rounding for up to
    eight million terms with magnitudes between 1e-11 and 1e18. Outside those limits it rounds like a
    regular sum, so it neither overflows earlier nor drops tiny terms.
    """

    def quantise(exponent: int, value: str) -> str:
        return f"rint(({value}) * {2.0**-exponent!r}D) * {2.0**exponent!r}D"

    remainder = f"({sql_expr}) - {quantise(30, sql_expr)}"
    approximations = [
        "0D",
        *[quantise(exponent, remainder) for exponent in (0, -30, -60)],
        remainder,
    ]
    chunks = [
        quantise(30, sql_expr),
        *[f"({finer}) - {coarser}" for coarser, finer in pairwise(approximations)],
    ]
    return expr(" + ".join(f"sum({chunk})" for chunk in chunks))


def has_multiple_values(value: Column | str) -> Column:
    """Return whether a group has more than one distinct value. Unlike a variance check, this aggregate is exact."""
    return F.min(value) < F.max(value)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return a group's Pearson correlation, or null if either input is constant (where ``corr`` would raise)."""
    stddev_product = stddev_pop(x) * stddev_pop(y)
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(x, y), stddev_product),
    )
