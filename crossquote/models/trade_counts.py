"""Forecast each pair's next-minute trade count from its history.

The series are sparse: most pairs have no trades in most minutes. Only active minutes are shuffled,
by pair and day, and the missing minutes are zero-filled within each partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expm1,
    floor,
    greatest,
    lead,
    least,
    lit,
    log1p,
    posexplode,
    row_number,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from crossquote.functions.times import (
    MINUTE,
    MINUTES_PER_DAY,
    minute_start,
    window_number,
)
from crossquote.keys import PAIR_KEY
from crossquote.models.training import Timeline, fit_least_squares
from crossquote.operators.prices import compute_minute_prices
from crossquote.operators.relational import join_lookup
from crossquote.session import materialise

# Each feature is the mean of ln(1 + trades) over this many preceding minutes.
LOOKBACK_WINDOWS = {
    "last_minute": 1,
    "last_5_minutes": 5,
    "last_20_minutes": 20,
    "last_2_hours": 120,
}

_MAX_LOOKBACK_MINUTES = max(LOOKBACK_WINDOWS.values())


def _minute_to_day(minute: Column) -> Column:
    return floor(minute / MINUTES_PER_DAY)


def _group_counts_by_day(counts: DataFrame, timeline: Timeline) -> DataFrame:
    """Assign each ``day`` its counts, its lookback counts and an initial zero row, for pairs seen before the cutoff."""
    minute, day = col("minute"), col("day")
    counts = counts.select(
        *PAIR_KEY, window_number("window_start", MINUTE).alias("minute"), "trade_count"
    )
    training_pairs = (
        counts.groupBy(*PAIR_KEY)
        .agg(F.min(minute).alias("minute"))
        .filter(minute < timeline.cutoff)
    )
    seed_rows = (
        training_pairs.withColumn(
            "day",
            explode(
                sequence(_minute_to_day(minute), _minute_to_day(lit(timeline.last)))
            ),
        )
        .withColumn(
            "minute", greatest(minute, day * MINUTES_PER_DAY - _MAX_LOOKBACK_MINUTES)
        )
        .withColumn("trade_count", lit(0))
    )
    return (
        join_lookup(counts, training_pairs.select(*PAIR_KEY), PAIR_KEY)
        .withColumn(
            "day",
            explode(
                sequence(
                    _minute_to_day(minute),
                    _minute_to_day(minute + _MAX_LOOKBACK_MINUTES),
                )
            ),
        )
        .unionByName(seed_rows)
    )


def _build_samples(
    counts_by_day: DataFrame, first_minute: int, end_minute: int
) -> DataFrame:
    """Build the ``level`` label and `LOOKBACK_WINDOWS` features per pair and minute in [first_minute, end_minute)."""
    minute = col("minute")
    day_start = col("day") * MINUTES_PER_DAY
    day_window = Window.partitionBy(*PAIR_KEY, "day").orderBy("minute", "trade_count")

    def running_sum(lag: int) -> Column:
        return zeroifnull(
            F.sum("level").over(day_window.rowsBetween(Window.unboundedPreceding, -lag))
        )

    # Compute trailing means as differences of running sums, so the cost is independent of the lookback length.
    preceding_minutes = row_number().over(day_window) - 1
    features = {
        name: try_divide(
            running_sum(1) - running_sum(lookback + 1),
            least(preceding_minutes, lit(lookback)),
        )
        for name, lookback in LOOKBACK_WINDOWS.items()
    }
    return (
        counts_by_day.filter(
            (day_start < end_minute) & (day_start + MINUTES_PER_DAY > first_minute)
        )
        # A few rows explode into a full day, so set the partition count to stop AQE from coalescing small partitions.
        .repartition(
            int(counts_by_day.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            *PAIR_KEY,
            "day",
        )
        .withColumn(
            "next",
            least(
                lead(minute).over(day_window),
                day_start + MINUTES_PER_DAY,
                lit(end_minute),
            ),
        )
        .filter(minute < col("next"))
        .select(
            *PAIR_KEY,
            "day",
            "trade_count",
            posexplode(sequence(minute, col("next") - 1)).alias("age", "minute"),
        )
        .withColumn(
            "trade_count", when(col("age") == 0, col("trade_count")).otherwise(0)
        )
        .withColumn("level", log1p("trade_count"))
        .withColumns({"window_start": minute_start(minute), **features})
        .filter((minute >= day_start) & (minute >= first_minute))
        .dropna(subset=list(LOOKBACK_WINDOWS))
    )


def forecast_trade_counts(trades: DataFrame) -> DataFrame:
    """Train one autoregressive model on all pairs before the cutoff and return one-step-ahead forecasts from there on."""
    counts = materialise(
        compute_minute_prices(trades, PAIR_KEY).select(
            "window_start", *PAIR_KEY, "trade_count"
        )
    )
    timeline = Timeline.of(counts)
    counts_by_day = materialise(_group_counts_by_day(counts, timeline))
    model = fit_least_squares(
        _build_samples(counts_by_day, timeline.first, timeline.cutoff),
        list(LOOKBACK_WINDOWS),
        "level",
    )
    return _build_samples(counts_by_day, timeline.cutoff, timeline.last + 1).select(
        "window_start",
        *PAIR_KEY,
        col("trade_count").alias("actual_trades"),
        greatest(expm1(model.value()), lit(0.0)).alias("forecast_trades"),
    )
