"""Alerts with hysteresis: they open at one threshold and clear below a lower one to prevent flapping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from crossquote.functions.numbers import relative_gap
from crossquote.keys import PAIR_KEY
from crossquote.operators.series import with_running_aggregate


def compute_minute_edges(prices: DataFrame) -> DataFrame:
    """Compute ``edge``, the relative max-min price gap, per pair and minute with positive prices on multiple venues."""
    return (
        prices.filter(col("price") > 0)
        .groupBy(*PAIR_KEY, "window_start")
        .agg(
            count("*").alias("venue_count"),
            relative_gap(F.max("price"), F.min("price")).alias("edge"),
        )
        .filter(col("venue_count") > 1)
        .drop("venue_count")
    )


def update_alerts(
    edges: DataFrame,
    open_alerts: DataFrame,
    open_threshold: float,
    clear_threshold: float,
) -> DataFrame:
    """Apply the newer minutes in ``edges`` and return the updated ``open_alerts`` plus any new alerts.

    Minutes that reach the open threshold are grouped into alerts by the next minute below the clear threshold,
    which avoids processing a pair's history sequentially. An open alert is carried over as one ``wide`` row.
    """
    edge = col("edge")
    carried_over = open_alerts.select(
        *PAIR_KEY,
        col("opened_at").alias("window_start"),
        col("peak_edge").alias("edge")
    )
    signals = (
        edges.filter((edge >= open_threshold) | (edge < clear_threshold))
        .withColumn("wide", edge >= open_threshold)
        .unionByName(carried_over.withColumn("wide", lit(True)))
    )
    clear_time = when(~col("wide"), col("window_start"))
    return (
        with_running_aggregate(
            signals, PAIR_KEY, "cleared_at", "min", clear_time, backwards=True
        )
        .filter("wide")
        .groupBy(*PAIR_KEY, "cleared_at")
        .agg(F.min("window_start").alias("opened_at"), F.max("edge").alias("peak_edge"))
    )
