"""Sessionisation of each listing's trades into runs separated by an inactivity gap.

Runs are first computed within time slices, which distributes a listing's history across all tasks.
Only runs at a slice boundary, at most two per slice, then need to be merged across slices.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from crossquote.functions.times import HOUR, to_micros, window_number
from crossquote.keys import LISTING_KEY
from crossquote.operators.prices import price_aggregates

_SLICE_WIDTH = HOUR


def sliced_runs(trades: DataFrame, max_pause: timedelta, tasks: int) -> DataFrame:
    """Group usable ``trades`` into runs split at slice boundaries, with time bounds and `price_aggregates`.

    Trades in the same time bucket of width ``max_pause`` always belong to the same run. Buckets are
    pre-aggregated before sorting, so a slice's size is bounded regardless of its trade count.
    """
    buckets = (
        trades.withColumn("slice", window_number("trade_time", _SLICE_WIDTH))
        .repartition(tasks, *LISTING_KEY, "slice")
        .groupBy(
            *LISTING_KEY, "slice", window_number("trade_time", max_pause).alias("cell")
        )
        .agg(
            F.min("trade_time").alias("first_time"),
            F.max("trade_time").alias("last_time"),
            *price_aggregates("vwap"),
        )
    )
    return _merged(buckets, max_pause)


def merge_partial_runs(
    partial_runs: DataFrame,
    max_pause: timedelta,
    tasks: int,
    may_overlap: Column,
    predicate: Column,
) -> DataFrame:
    """Merge ``partial_runs`` into complete runs and return those that match ``predicate``.

    The input is one result of `sliced_runs` plus any additional runs. ``may_overlap`` must be true for
    the additional runs and for every partial run within ``max_pause`` of one.
    """
    padded_start = timestamp_micros(unix_micros("first_time") - to_micros(max_pause))
    padded_end = timestamp_micros(unix_micros("last_time") + to_micros(max_pause))
    is_complete = (
        window_number(padded_start, _SLICE_WIDTH)
        == window_number(padded_end, _SLICE_WIDTH)
    ) & ~may_overlap
    candidates = partial_runs.filter(predicate | ~is_complete).withColumn(
        "slice", when(is_complete, window_number("first_time", _SLICE_WIDTH))
    )
    return _merged(
        candidates.repartition(tasks, *LISTING_KEY, "slice"), max_pause
    ).filter(predicate)


def _merged(partial_runs: DataFrame, max_pause: timedelta) -> DataFrame:
    """Merge partial runs of the same listing and ``slice`` that overlap or are at most ``max_pause`` apart."""
    window = Window.partitionBy("slice", *LISTING_KEY).orderBy("first_time")
    max_prior_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_runs.withColumn(
            "starts",
            unix_micros("first_time") - unix_micros(max_prior_end)
            > to_micros(max_pause),
        )
        .withColumn("run", count_if("starts").over(window))
        .groupBy(*LISTING_KEY, "slice", "run")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            *[
                F.sum(name).alias(name)
                for name in ("trade_count", "volume", "turnover")
            ],
        )
        .withColumn("vwap", try_divide("turnover", "volume"))
        .drop("slice", "run")
    )
