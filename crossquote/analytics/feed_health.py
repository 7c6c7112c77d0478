"""Feed health metrics: ingest volumes, records rejected during normalisation, and outages."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    stack,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from crossquote.functions.numbers import is_finite
from crossquote.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    from_epoch_millis,
    to_micros,
    utc_day,
)
from crossquote.keys import PAIR_KEY
from crossquote.operators.feeds import (
    extract_binance_symbols,
    extract_bitfinex_trades,
    classify_frames,
    extract_hitbtc_symbols,
    normalise_all,
)
from crossquote.operators.relational import join_lookup
from crossquote.operators.series import with_running_aggregate
from crossquote.session import materialise


def count_frames(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and distinct frames per feed, arrival hour and frame kind."""
    classified_frames = [
        classify_frames(feed, df).select(
            lit(feed).alias("feed"),
            floor_time("received_at", HOUR).alias("hour_start"),
            col("kind").alias("frame_kind"),
            "frame_id",
        )
        for feed, df in frames.items()
    ]
    return (
        reduce(DataFrame.unionByName, classified_frames)
        .groupBy("feed", "hour_start", "frame_kind")
        .agg(
            count("*").alias("row_count"),
            count_distinct("frame_id").alias("frame_count"),
        )
    )


def summarise_ingest_outcomes(
    frames: Mapping[str, DataFrame], catalogue: DataFrame
) -> DataFrame:
    """Compute trade counts and shares per feed, arrival day and ``outcome`` (``published`` or a reject reason).

    A malformed frame whose trade count cannot be determined counts as one trade.
    """
    feed_total = F.sum("trade_count").over(Window.partitionBy("feed", "received_day"))
    outcome = coalesce("reject_reason", lit("published"))
    return (
        normalise_all(frames, catalogue)
        .groupBy(
            "feed",
            utc_day("received_at").alias("received_day"),
            outcome.alias("outcome"),
        )
        .agg(count("*").alias("trade_count"), F.min("frame_id").alias("first_frame_id"))
        .withColumn("trade_share", col("trade_count") / feed_total)
    )


def find_unknown_symbols(
    binance_frames: DataFrame, hitbtc_frames: DataFrame, symbol_lines: DataFrame
) -> DataFrame:
    """Find symbols in trade frames that are missing from their venue's symbol list."""
    columns = ["venue", "symbol", "frame_id", "received_at"]
    return (
        extract_binance_symbols(binance_frames)
        .select(*columns)
        .unionByName(extract_hitbtc_symbols(hitbtc_frames).select(*columns))
        .filter(col("venue").isNotNull() & col("symbol").isNotNull())
        .join(symbol_lines, ["venue", "symbol"], "left_anti")
        .groupBy("venue", "symbol")
        .agg(
            count_distinct("frame_id").alias("frame_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def compute_order_flow(bitfinex_frames: DataFrame) -> DataFrame:
    """Compute buy and sell volume per minute and pair, taking the side from the sign of the Bitfinex amount."""
    amount = col("amount")
    trades = (
        extract_bitfinex_trades(bitfinex_frames)
        .filter(
            is_finite("trade.price")
            & is_finite("trade.amount")
            & (col("trade.amount") != 0)
        )
        .select(
            "frame_id",
            floor_time(from_epoch_millis(col("trade.mts")), MINUTE).alias(
                "window_start"
            ),
            *PAIR_KEY,
            "trade.amount",
        )
        .dropna()
        .distinct()
    )
    buy_volume = F.sum(greatest(amount, lit(0.0)))
    sell_volume = F.sum(greatest(-amount, lit(0.0)))
    return trades.groupBy("window_start", *PAIR_KEY).agg(
        buy_volume.alias("bought"),
        sell_volume.alias("sold"),
        (buy_volume / (buy_volume + sell_volume)).alias("buy_share"),
        count("*").alias("trade_count"),
    )


def detect_outages(
    trades: DataFrame, min_duration: timedelta = 2 * MINUTE
) -> DataFrame:
    """Find gaps longer than ``min_duration`` between a venue's trades, and count other venues' trades during each.

    An outage always crosses a minute boundary, so each minute's first and last trade suffice to find it.
    The trade count is a difference of per-minute running totals, adjusted for the trades in the two
    boundary minutes. This avoids sorting individual trades.
    """
    if min_duration < MINUTE:
        raise ValueError("An outage must last at least a minute.")
    trade_times = trades.select(
        "venue", "trade_time", floor_time("trade_time", MINUTE).alias("window_start")
    )
    minute_stats = materialise(
        trade_times.groupBy("venue", "window_start").agg(
            F.min("trade_time").alias("silent_until"),
            F.max("trade_time").alias("last"),
            count("*").alias("trades"),
        )
    )
    outage_keys = ["venue", "silent_from", "silent_until"]
    start_micros = unix_micros("silent_from")
    end_micros = unix_micros("silent_until")
    # Trades strictly inside an outage = trades before its end - trades at or before its start.
    boundaries = materialise(
        with_running_aggregate(
            minute_stats, ["venue"], "silent_from", "max", "last", inclusive=False
        )
        .filter(end_micros - start_micros > to_micros(min_duration))
        .select(
            *outage_keys,
            stack(lit(2), end_micros, lit(1), start_micros + 1, lit(-1)).alias(
                "limit", "sign"
            ),
        )
        .withColumn("window_start", floor_time(timestamp_micros("limit"), MINUTE))
    )
    minute_totals = (
        minute_stats.select("window_start", "trades")
        .unionByName(boundaries.select("window_start", lit(0).alias("trades")))
        .groupBy("window_start")
        .agg(F.sum("trades").alias("trades"))
    )
    running_totals = with_running_aggregate(
        minute_totals, [], "earlier", "sum", "trades", inclusive=False
    )
    prior_counts = boundaries.join(running_totals, "window_start").select(
        *outage_keys, col("sign") * zeroifnull("earlier")
    )
    boundary_counts = (
        join_lookup(trade_times.drop("venue"), boundaries, ["window_start"])
        .filter(unix_micros("trade_time") < col("limit"))
        .select(*outage_keys, col("sign").cast("long").alias("trades"))
    )
    return (
        boundary_counts.union(prior_counts)
        .groupBy(*outage_keys)
        .agg(F.sum("trades").alias("trades_elsewhere"))
    )


def stored_per_pair(
    trades: DataFrame, averages: DataFrame, diffs: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return each traded pair's row counts in the three tables and the minute of its latest diff.

    ``by`` lists extra grouping columns, which must exist in all three tables.
    """
    keys = [*by, *PAIR_KEY]
    return (
        trades.select(*keys, lit(True).alias("is_trade"))
        .unionByName(
            averages.select(*keys, lit(True).alias("is_average")),
            allowMissingColumns=True,
        )
        .unionByName(
            diffs.select(*keys, lit(True).alias("is_diff"), "window_start"),
            allowMissingColumns=True,
        )
        .groupBy(*keys)
        .agg(
            *[
                count(f"is_{kind}").alias(f"{kind}_rows")
                for kind in ("trade", "average", "diff")
            ],
            F.max("window_start").alias("newest_diff"),
        )
        .filter(col("trade_rows") > 0)
    )


def compute_totals_per_delivery(
    daily_counts: DataFrame, num_deliveries: int
) -> DataFrame:
    """Compute each pair's totals after every delivery, assuming keys are never deleted from the tables.

    ``daily_counts`` is the output of `stored_per_pair` by ``day``, for the days that each ``delivery_no``
    changed. A day's counts are carried forward until a later delivery updates them.
    """
    next_delivery_no = lead("delivery_no", default=num_deliveries + 1).over(
        Window.partitionBy("day", *PAIR_KEY).orderBy("delivery_no")
    )
    return (
        daily_counts.withColumn(
            "holds_for", sequence("delivery_no", next_delivery_no - 1)
        )
        .withColumn("delivery_no", explode("holds_for"))
        .groupBy("delivery_no", *PAIR_KEY)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("trade_rows", "average_rows", "diff_rows")
            ],
            F.max("newest_diff").alias("newest_diff"),
        )
    )
