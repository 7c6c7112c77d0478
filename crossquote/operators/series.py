"""Window functions over per-minute time series, partitioned by day.

Partitioning by series alone would sort its entire history in one task. Here each window partition
covers one day of one series: bounded windows replicate a few rows across the day boundary, and
unbounded ones carry partial aggregates between days. All inputs have a minute-aligned ``window_start``.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    when,
)

from crossquote.functions.times import (
    DAY,
    MINUTE,
    MINUTES_PER_DAY,
    add_minutes,
    window_number,
)
from crossquote.session import materialise

# 2 ** -_UNDERFLOW_EXPONENT underflows to zero in double precision.
_UNDERFLOW_EXPONENT = 1075

# Each aggregate function, paired with a null-safe function that merges two partial results.
_RUNNING_AGGREGATES = {
    "min": (F.min, least),
    "max": (F.max, greatest),
    "sum": (F.sum, lambda left, right: coalesce(left + right, left, right)),
}


def _with_minute_and_day_index(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "_minute": window_number("window_start", MINUTE),
            "_day": window_number("window_start", DAY),
        }
    )


def with_bounded_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    max_offset: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns that look at most ``max_offset`` minutes back (negative) or ahead (positive).

    ``build_columns`` receives a window ordered by minute index, so range frames are measured in clock minutes.
    """
    farthest_target_day = window_number(add_minutes("window_start", -max_offset), DAY)
    replicated = _with_minute_and_day_index(df).withColumn(
        "_reader_day", explode(sequence("_day", farthest_target_day))
    )
    window = Window.partitionBy(*keys, "_reader_day").orderBy("_minute")
    return (
        replicated.withColumns(dict(build_columns(window)))
        .filter(is_same_day())
        .drop("_minute", "_day", "_reader_day")
    )


def is_same_day() -> Column:
    """Return whether a row belongs to its partition's UTC day. Only valid within `with_bounded_window_columns`."""
    return col("_reader_day") == col("_day")


def with_adjacent_minute(
    df: DataFrame, keys: Sequence[str], step: Literal[-1, 1], **source_cols: str
) -> DataFrame:
    """Add values from the previous (-1) or next (1) clock minute as new columns, or nulls if it has no row."""

    def build_shifted_columns(window: WindowSpec) -> dict[str, Column]:
        is_adjacent = lead("window_start", step).over(window) == add_minutes(
            "window_start", step
        )
        return {
            name: when(is_adjacent, lead(source, step).over(window))
            for name, source in source_cols.items()
        }

    return with_bounded_window_columns(df, keys, step, build_shifted_columns)


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    agg_name: Literal["min", "max", "sum"],
    value_col: Column | str,
    *,
    backwards: bool = False,
    inclusive: bool = True,
) -> DataFrame:
    """Add the cumulative aggregate of ``value_col`` over all earlier minutes, or later ones if ``backwards``.

    ``inclusive`` controls whether the current minute is included. The result is null if there is nothing
    to aggregate. Without ``keys``, Spark warns about a single-partition window, but that partition holds
    only one row per day.
    """
    agg_fn, merge_fn = _RUNNING_AGGREGATES[agg_name]
    sort_order = desc if backwards else asc
    df = materialise(_with_minute_and_day_index(df))

    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy(sort_order("_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily = df.groupBy(*keys, "_day").agg(agg_fn(value_col).alias("_carried"))
    carryover = daily.withColumn("_carried", agg_fn("_carried").over(prior_days_window))

    intraday_window = Window.partitionBy(*keys, "_day").orderBy(sort_order("_minute"))
    intraday_agg = agg_fn(value_col).over(
        intraday_window.rangeBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    return (
        df.join(carryover, [*keys, "_day"])
        .withColumn(output_col, merge_fn(intraday_agg, col("_carried")))
        .drop("_minute", "_day", "_carried")
    )


def with_ewma(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    value_col: str,
    half_life: float,
) -> DataFrame:
    """Add the exponentially weighted moving average of ``value_col``, with ``half_life`` in clock minutes.

    Decaying old weights is equivalent to growing new ones, which turns the recurrence into two
    cumulative sums. Weights reset at midnight to avoid overflowing a double, and each day's sums
    are carried forward to later days until their decay factor underflows to zero.
    """
    half_lives_per_day = MINUTES_PER_DAY / half_life
    if not 0 < half_lives_per_day <= MINUTES_PER_DAY:
        raise ValueError("The half-life must be at least one minute.")
    minutes_from_noon = (
        col("_minute") - col("_day") * MINUTES_PER_DAY - MINUTES_PER_DAY // 2
    )
    weight = F.pow(2.0, minutes_from_noon / half_life)
    weighted = materialise(
        _with_minute_and_day_index(df).withColumns(
            {"_weight": weight, "_weighted": weight * col(value_col)}
        )
    )

    max_age_days = int(_UNDERFLOW_EXPONENT / half_lives_per_day) + 1
    sqrt_decay = F.pow(2.0, -col("_age") * half_lives_per_day / 2)
    carryover = (
        weighted.groupBy(*keys, "_day")
        .agg(F.sum("_weight").alias("_weight"), F.sum("_weighted").alias("_weighted"))
        .withColumn("_age", explode(sequence(lit(1), lit(max_age_days))))
        .groupBy(*keys, (col("_day") + col("_age")).alias("_day"))
        .agg(
            F.sum(col("_weight") * sqrt_decay * sqrt_decay).alias("_old_weight"),
            F.sum(col("_weighted") * sqrt_decay * sqrt_decay).alias("_old_weighted"),
        )
    )
    intraday_window = (
        Window.partitionBy(*keys, "_day")
        .orderBy("_minute")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    weighted_sum = F.sum("_weighted").over(intraday_window) + coalesce(
        "_old_weighted", lit(0.0)
    )
    total_weight = F.sum("_weight").over(intraday_window) + coalesce(
        "_old_weight", lit(0.0)
    )
    return weighted.join(carryover, [*keys, "_day"], "left").select(
        *df.columns, (weighted_sum / total_weight).alias(output_col)
    )


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], value_col: Column
) -> DataFrame:
    """Return one row per maximal run of consecutive minutes, with its bounds, length and ``peak`` of ``value_col``.

    Runs are found within each day using gaps-and-islands. Only partial runs at a day boundary, at most
    two per series and day, are then merged in a shared window partition.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys, "_day").orderBy("_minute")
    )
    partial_runs = (
        _with_minute_and_day_index(df)
        .withColumn("_run", col("_minute") - row_number)
        .groupBy(*keys, "_day", "_run")
        .agg(
            F.min("window_start").alias("first_minute"),
            count("*").alias("length"),
            F.max(value_col).alias("peak"),
        )
        .withColumn("_end", window_number("first_minute", MINUTE) + col("length"))
    )
    end = col("_end")
    at_day_boundary = (end % MINUTES_PER_DAY == 0) | (
        (end - col("length")) % MINUTES_PER_DAY == 0
    )
    merge_window = Window.partitionBy(*keys, "_alone").orderBy("_end")
    return (
        partial_runs.withColumn("_alone", when(~at_day_boundary, end))
        .withColumn("_run", end - F.sum("length").over(merge_window))
        .groupBy(*keys, "_alone", "_run")
        .agg(
            F.min("first_minute").alias("first_minute"),
            F.sum("length").alias("minute_count"),
            F.max("peak").alias("peak"),
        )
        .withColumn("last_minute", add_minutes("first_minute", col("minute_count") - 1))
        .select(*keys, "first_minute", "last_minute", "minute_count", "peak")
    )
