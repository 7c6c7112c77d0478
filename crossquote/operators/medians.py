"""Exact weighted medians for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task's memory. Here a group
that is too large to sort in one task is reduced first: a histogram locates the buckets containing its
median, and all values below and above them are aggregated into two rows, which preserves the median.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, greatest, least, lit, log

from crossquote.operators.relational import join_lookup
from crossquote.session import materialise

MAX_SORTED_ROWS = 2_000_000

# Histogram buckets per unit of ln(value), coarse then fine. All doubles span 1.5 million coarse
# buckets, a coarse bucket spans a million fine ones, and a fine one holds under 9 million doubles.
_RESOLUTIONS = (2**10, 2**30)


def weighted_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    max_sorted_rows: int = MAX_SORTED_ROWS,
) -> DataFrame:
    """Return one row per ``keys`` with the weighted ``median`` of ``value`` and the group's ``total`` weight.

    Values must be non-negative and weights must be positive. If the weight splits exactly between
    two values, the median is their mean, so using counts as weights gives the ordinary median.
    ``df`` is read more than once, so materialise it first.
    """
    df = df.select(*keys, col(value).alias("value"), col(weight).alias("weight"))
    for resolution in _RESOLUTIONS:
        if df.groupBy(*keys).count().filter(col("count") > max_sorted_rows).isEmpty():
            break
        df = materialise(_clamp_to_median_buckets(df, keys, resolution))
    bounds = _find_median_bounds(df, keys, "value", col("value"), col("value"))
    return bounds.select(
        *keys, ((col("lower") + col("upper")) / 2).alias("median"), "total"
    )


def _find_median_bounds(
    df: DataFrame, keys: Sequence[str], order_col: str, lower: Column, upper: Column
) -> DataFrame:
    """Return the ``lower`` and ``upper`` bounds of the rows at the midpoint of each group's cumulative weight."""
    window = Window.partitionBy(*keys).orderBy(order_col)
    weight_sum = F.sum("weight")
    cumulative_df = df.withColumns(
        {
            "before": coalesce(
                weight_sum.over(window.rowsBetween(Window.unboundedPreceding, -1)),
                lit(0),
            ),
            "total": weight_sum.over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    preceding_weight = col("before")
    total_weight = col("total")
    return (
        cumulative_df.filter(
            (2 * preceding_weight <= total_weight)
            & (2 * (preceding_weight + col("weight")) >= total_weight)
        )
        .groupBy(*keys)
        .agg(
            F.min(lower).alias("lower"),
            F.max(upper).alias("upper"),
            F.max(total_weight).alias("total"),
        )
    )


def _clamp_to_median_buckets(
    df: DataFrame, keys: Sequence[str], resolution: int
) -> DataFrame:
    """Clamp each group's values to the histogram buckets containing its median. Zero's bucket is null and sorts first."""
    histogram = df.groupBy(*keys, floor(log("value") * resolution).alias("bucket")).agg(
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        F.sum("weight").alias("weight"),
    )
    bounds = _find_median_bounds(
        histogram, keys, "bucket", col("least"), col("greatest")
    )
    clamped_value = least(greatest("value", "lower"), "upper").alias("value")
    return (
        join_lookup(df, bounds, keys)
        .groupBy(*keys, clamped_value)
        .agg(F.sum("weight").alias("weight"))
    )
