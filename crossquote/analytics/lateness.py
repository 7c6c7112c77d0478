"""Identify the trades that a watermark would drop, based on arrival order in the archive.

The maximum event time seen so far never decreases, so each minute window is closed by the first
trade that advances the watermark to its end or beyond. A trade is late if and only if its id is greater
than that closing trade's id. This needs only a small per-minute lookup table and avoids sorting trades.
"""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    stack,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from crossquote.functions.times import HOUR, MINUTE, SECOND, floor_time, to_micros
from crossquote.keys import LISTING_KEY
from crossquote.operators.relational import join_lookup
from crossquote.operators.series import with_running_aggregate


def with_late_flags(trades: DataFrame, delay_seconds: Sequence[int]) -> DataFrame:
    """Add each trade's ``window_start`` and a ``late_<seconds>`` flag for each watermark delay."""
    bucket_width = timedelta(seconds=math.gcd(MINUTE // SECOND, *delay_seconds))
    first_arrivals = (
        trades.groupBy(floor_time("trade_time", bucket_width).alias("tick"))
        .agg(F.min("trade_id").alias("first_id"))
        .withColumn("delay", explode(lit(list(delay_seconds))))
    )
    close_offset_micros = col("delay").cast("long") * to_micros(SECOND) + to_micros(
        MINUTE
    )
    latest_closed_window = floor_time(
        timestamp_micros(unix_micros("tick") - close_offset_micros), MINUTE
    )
    # Each bucket closes all windows up to `latest_closed_window`. A placeholder ensures its own minute has a row.
    window_entries = stack(
        lit(2), latest_closed_window, "first_id", floor_time("tick", MINUTE), lit(None)
    )
    windows = (
        first_arrivals.select("delay", window_entries.alias("window_start", "first_id"))
        .groupBy("delay", "window_start")
        .agg(F.min("first_id").alias("first_id"))
    )
    closing_id_cols = [
        F.min(when(col("delay") == delay, col("closer"))).alias(f"late_{delay}")
        for delay in delay_seconds
    ]
    closing_ids = (
        with_running_aggregate(
            windows, ["delay"], "closer", "min", "first_id", backwards=True
        )
        .groupBy("window_start")
        .agg(*closing_id_cols)
    )
    flags = {
        name: (col("trade_id") > col(name)).eqNullSafe(True)
        for name in closing_ids.columns[1:]
    }
    return join_lookup(
        trades.withColumn("window_start", floor_time("trade_time", MINUTE)),
        closing_ids,
        ["window_start"],
        "left",
    ).withColumns(flags)


def count_late_trades_by_delay(
    trades: DataFrame, delay_seconds: Sequence[int]
) -> DataFrame:
    """Count the trades that would be late, per venue and watermark delay."""
    counts = [
        struct(
            lit(delay).alias("delay_seconds"),
            count_if(f"late_{delay}").alias("late_trades"),
        )
        for delay in delay_seconds
    ]
    return (
        with_late_flags(trades, delay_seconds)
        .groupBy("venue")
        .agg(count("*").alias("trade_count"), array(*counts).alias("counts"))
        .select("venue", "trade_count", inline("counts"))
        .select("venue", "delay_seconds", "trade_count", "late_trades")
    )


def compute_price_drift(trades: DataFrame, delay_seconds: int) -> DataFrame:
    """Compute each minute price affected by late trades both without them (as the live job does) and with them."""
    is_late = col(f"late_{delay_seconds}")
    price = col("price")
    quantity = col("quantity")
    on_time_quantity = when(~is_late, quantity)
    return (
        with_late_flags(trades, [delay_seconds])
        .groupBy("window_start", *LISTING_KEY)
        .agg(
            count("*").alias("trade_count"),
            count_if(is_late).alias("late_trades"),
            (F.sum(price * on_time_quantity) / F.sum(on_time_quantity)).alias(
                "live_price"
            ),
            (F.sum(price * quantity) / F.sum(quantity)).alias("full_price"),
        )
        .filter(col("late_trades") > 0)
    )


def compute_publication_delays(
    deliveries: DataFrame, deadline_seconds: int
) -> DataFrame:
    """Summarise latency from window start to an average's first delivery, with overdue counts, per venue and hour."""
    delay = (unix_micros("received_at") - unix_micros("window_start")) / to_micros(
        SECOND
    )
    return (
        deliveries.groupBy("window_start", *LISTING_KEY)
        .agg(F.min(delay).alias("delay"))
        .groupBy("venue", floor_time("window_start", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("average_count"),
            count_if(col("delay") > deadline_seconds).alias("overdue_averages"),
            avg("delay").alias("mean_delay_seconds"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )
