"""Monitoring jobs over a stream of decoded trades."""

import logging
import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from crossquote.functions.times import (
    MILLISECOND,
    MINUTE,
    floor_time,
    to_interval_string,
    to_micros,
)
from crossquote.keys import LISTING_KEY, TRADE_COLS
from crossquote.operators.matches import (
    find_higher_price_matches,
    find_match_candidates,
    find_candidate_cells,
)
from crossquote.operators.prices import price_aggregates
from crossquote.operators.runs import merge_partial_runs, sliced_runs
from crossquote.operators.trades import trade_sort_key, filter_usable_trades
from crossquote.session import cached, materialise
from crossquote.sources.layout import (
    BURSTS,
    LATE_TRADES,
    MATCHES,
    OPEN_RUNS,
    PRICE_BOARD,
    RECENT_TRADES,
    SLIDING_VWAPS,
)
from crossquote.sources.store import Store
from crossquote.streaming.averaging import ALLOWED_DELAY
from crossquote.streaming.clock import (
    EVENT_TIME,
    with_event_time_watermark,
    window_start,
)
from crossquote.streaming.runner import StreamOutput

_log = logging.getLogger(__name__)


def _watermark_trades(trades: DataFrame, delay: timedelta) -> DataFrame:
    return with_event_time_watermark(
        filter_usable_trades(trades).select(*TRADE_COLS), "trade_time", delay
    )


def _instant(epoch_micros: int | None) -> Column:
    return timestamp_micros(lit(epoch_micros).cast("long"))


def sliding_vwap_job(
    trades: DataFrame,
    store: Store,
    width: timedelta = 5 * MINUTE,
    delay: timedelta = ALLOWED_DELAY,
) -> list[StreamOutput]:
    """Store each listing's VWAP for finalised sliding windows of ``width`` with a one-minute slide."""
    vwaps = (
        _watermark_trades(trades, delay)
        .groupBy(
            window(EVENT_TIME, to_interval_string(width), to_interval_string(MINUTE)),
            *LISTING_KEY,
        )
        .agg(*price_aggregates("vwap"))
        .select(window_start(), *LISTING_KEY, "vwap", "volume", "trade_count")
    )
    return [StreamOutput("sliding_vwaps", vwaps, store.table(SLIDING_VWAPS).absorb)]


def price_board_job(trades: DataFrame, store: Store) -> list[StreamOutput]:
    """Upsert each listing's latest trade by event time. State is one row per listing."""
    latest_trades = (
        filter_usable_trades(trades)
        .groupBy(*LISTING_KEY)
        .agg(
            F.max("trade_time").alias("last_trade_time"),
            *[
                max_by(name, trade_sort_key()).alias(f"last_{name}")
                for name in ("trade_id", "price")
            ],
            count("*").alias("trade_count"),
        )
    )
    return [
        StreamOutput(
            "price_board", latest_trades, store.table(PRICE_BOARD).absorb, mode="update"
        )
    ]


def burst_job(
    trades: DataFrame,
    store: Store,
    max_pause: timedelta = timedelta(seconds=5),
    min_trades: int = 3,
    delay: timedelta = ALLOWED_DELAY,
    trades_per_task: int = 250_000,
) -> list[StreamOutput]:
    """Store closed bursts: runs of at least ``min_trades`` trades on a listing with no gap over ``max_pause``.

    Session windows would sort a listing's entire backlog in one task. Instead, each batch is partitioned
    by listing and time into tasks of about ``trades_per_task`` trades, and only open runs are saved as
    state. A run closes once the latest trade is ``max_pause + delay`` past its end. Trades that far
    behind the latest event time of earlier batches are dropped with a warning.
    """
    if max_pause <= timedelta(0) or delay < timedelta(0):
        raise ValueError("max_pause must be positive, and delay must not be negative.")

    def is_expired(time_col: str, max_event_time: Column) -> Column:
        lag_micros = unix_micros(floor_time(max_event_time, MILLISECOND)) - unix_micros(
            time_col
        )
        return max_event_time.isNotNull() & (lag_micros >= to_micros(max_pause + delay))

    def write_batch(batch_df: DataFrame, label: str) -> None:
        state = store.dataset(OPEN_RUNS)
        if state.find(label):
            return
        # The latest trade's run is always open, so the saved runs give the maximum event time so far.
        open_runs = state.read()
        previous_max_time = _instant(
            open_runs.agg(F.max(unix_micros("last_time"))).first()[0]
        )
        is_late = is_expired("trade_time", previous_max_time)
        row_count, late_count, batch_max_micros = batch_df.agg(
            count("*"), count_if(is_late), F.max(unix_micros("trade_time"))
        ).first()
        if late_count:
            _log.warning(
                "Dropped %d trades that came too late for their burst.", late_count
            )
        if late_count == row_count:
            return

        num_partitions = max(
            math.ceil(row_count / trades_per_task),
            store.spark.sparkContext.defaultParallelism,
        )
        partial_runs = sliced_runs(
            batch_df.filter(~is_late), max_pause, num_partitions
        ).unionByName(open_runs)
        gap_micros = unix_micros("first_time") - unix_micros(previous_max_time)
        may_overlap = previous_max_time.isNotNull() & (
            gap_micros <= to_micros(max_pause)
        )
        is_open = ~is_expired(
            "last_time", greatest(previous_max_time, _instant(batch_max_micros))
        )
        is_burst = col("trade_count") >= min_trades
        with cached(
            merge_partial_runs(
                partial_runs, max_pause, num_partitions, may_overlap, is_burst | is_open
            )
        ) as (runs, _):
            if not runs.filter(~is_open).isEmpty():
                store.table(BURSTS).absorb(runs.filter(~is_open), label)
            state.replace(runs.filter(is_open).hint("rebalance"), label)

    return [
        StreamOutput(
            "bursts",
            filter_usable_trades(trades).select(*TRADE_COLS),
            write_batch,
            cache=False,
        )
    ]


def matching_job(
    trades: DataFrame,
    store: Store,
    horizon: timedelta = timedelta(seconds=2),
    min_ratio: float = 1.005,
    delay: timedelta = ALLOWED_DELAY,
) -> list[StreamOutput]:
    """For each trade, store the number of higher-priced trades that follow on other venues within ``horizon``.

    A stream-stream join would emit a row per match, which is quadratic for a heavily traded pair.
    Instead, each batch is unioned with the trades from the last ``delay + horizon``, and older trades
    are evicted from state. Trades more than ``delay`` behind the high-water mark of earlier batches can
    no longer be matched and are quarantined. A trade cannot advance that mark past its own arrival time.

    The two matching passes over a batch also compute the new high-water mark and the trades to retain.
    """
    trade_time_micros = unix_micros("trade_time")
    high_water_mark = F.max(least(trade_time_micros, unix_micros("received_at"))).alias(
        "clock"
    )

    def get_high_water_mark(df: DataFrame) -> int:
        return df.agg(high_water_mark).first()[0]

    def write_batch(batch_df: DataFrame, label: str) -> None:
        state = store.dataset(RECENT_TRADES)
        if state.find(label) or batch_df.isEmpty():
            return
        if state.version():
            recent_trades = state.read()
            is_late = trade_time_micros < get_high_water_mark(
                recent_trades
            ) - to_micros(delay)
            late_trades = batch_df.filter(is_late).withColumn(
                "reject_reason", lit("too_late_to_match")
            )
            if late_count := late_trades.count():
                _log.warning(
                    "Quarantined %d trades that came too late to be matched.",
                    late_count,
                )
                store.dataset(LATE_TRADES).absorb(late_trades, label)
            batch_df = batch_df.filter(~is_late).unionByName(recent_trades)

        observation = Observation()
        candidate_cells = materialise(
            find_candidate_cells(
                batch_df.observe(observation, high_water_mark), horizon, min_ratio
            )
        )
        is_recent = trade_time_micros >= observation.get["clock"] - to_micros(
            delay + horizon
        )
        # Matching needs neither column, so shuffle them only for the trades retained in state.
        passthrough = when(is_recent, struct("received_at", "quantity"))
        candidates = find_match_candidates(
            batch_df, candidate_cells, horizon, min_ratio, passthrough
        )
        store.table(MATCHES).absorb(
            find_higher_price_matches(
                batch_df, horizon, min_ratio, candidates=candidates
            ),
            label,
        )
        state.replace(
            candidates.filter(col("carried").isNotNull()).select("*", "carried.*"),
            label,
        )

    return [
        StreamOutput(
            "matches",
            filter_usable_trades(trades).select("trade_id", "received_at", *TRADE_COLS),
            write_batch,
            cache=False,
        )
    ]
