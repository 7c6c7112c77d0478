"""Streaming jobs that run until the recorded input is exhausted. Each query returns its job's stored output."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from crossquote.analytics.feed_health import (
    compute_totals_per_delivery,
    stored_per_pair,
)
from crossquote.functions.numbers import PRICE_TOLERANCE
from crossquote.functions.times import utc_day
from crossquote.keys import AVERAGE_COLS, SPREAD_KEY, VENUE_PAIR_KEY
from crossquote.operators.deliveries import split_by_arrival_time, split_at_midpoint
from crossquote.session import materialise
from crossquote.sources import layout
from crossquote.sources.datasets import VERSION
from crossquote.sources.inputs import read_input, stream_input
from crossquote.sources.store import Store
from crossquote.sources.tables import TableSpec
from crossquote.streaming import averaging, monitors, subtraction
from crossquote.streaming.replay import Job, Replay, replay_in_batches
from crossquote.streaming.runner import run, running


def aggregate_trade_stream(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Run the averaging job: store trades, then store and publish a price per closed one-minute window and listing.

    Returns the averages table. All valid messages are aggregated, including duplicates; invalid ones are quarantined.
    Open windows remain in the checkpointed state until a later run closes them.
    """
    store = Store.open(spark, store_dir)
    stream_messages = partial(stream_input, spark, data_dir, "trade_messages")
    run(
        averaging.averaging_job(
            stream_messages(), store, portions=stream_messages(in_portions=True)
        ),
        store,
    )
    return store.table(layout.AVERAGES).read().select(*AVERAGE_COLS)


def store_trade_stream(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Upsert the topic's trades into a table keyed by listing and millisecond, keeping the latest message per key.

    Returns the trades table. Late trades are always accepted, but fills in the same millisecond collapse into
    one row; `key_collision_loss` measures the resulting data loss.
    """
    store = Store.open(spark, store_dir)
    run(
        averaging.trade_storage_job(
            stream_input(spark, data_dir, "trade_messages", in_portions=True), store
        ),
        store,
    )
    return (
        store.table(layout.TRADES)
        .read()
        .select(*layout.TRADES.key, "price", "quantity")
    )


def publish_average_stream(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Publish finalised minute prices for the spread job and return the published messages.

    One message per minute and listing: a ``msg_key`` of UTC window start, base, quote and venue, and its
    ``price``, which is null for a minute with no volume.
    """
    store = Store.open(spark, store_dir)
    run(
        averaging.publishing_job(
            stream_input(spark, data_dir, "trade_messages"), store
        ),
        store,
    )
    price = col("msg_value").cast("string").cast("double")
    return (
        store.topic(layout.AVERAGE_TOPIC)
        .read()
        .select(col("msg_key").cast("string"), price.alias("price"))
    )


def subtract_average_stream(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Run the spread job: store the price difference per closed one-minute window, pair and venue pair.

    Returns the diffs table. ``venue_pair`` holds two ids from the venues table in sorted order, and ``diff`` is
    the second venue's price minus the first's. Equal prices produce no row, and redelivered averages are
    deduplicated by keeping the latest message.
    """
    store = Store.open(spark, store_dir)
    messages = stream_input(spark, data_dir, "average_messages")
    venues = read_input(spark, data_dir, "venues")
    run(subtraction.spread_job(messages, store, venues), store)
    return store.table(layout.DIFFS).read().drop(*VENUE_PAIR_KEY)


def _run_with_restart(
    job: Job, messages: DataFrame, spec: TableSpec, with_portions: bool = False
) -> DataFrame:
    """Stop ``job`` halfway through ``messages``, resume it, then restart it with no new input.

    Returns every written row with its ``run_no``, so duplicate writes are visible.
    """
    store = Store.open(messages.sparkSession)
    table = store.table(spec)
    first_half, second_half = split_at_midpoint(messages)
    replay = Replay(job, messages.schema, store, with_portions)
    replay.resume(first_half)
    first_run_version = table.dataset.version()
    replay.resume(second_half)
    replay.resume()
    run_no = when(col(VERSION) <= first_run_version, 1).otherwise(2)
    return table.stored_rows().withColumn("run_no", run_no).drop(VERSION)


def restart_trade_aggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the averaging job's recovery: open windows are restored, and late trades reach only the trades table.

    The job is stopped at the midpoint of the topic's arrival times. Returns each average with its
    ``trade_count`` and the ``run_no`` (1 or 2) in which its window closed.
    """
    messages = read_input(spark, data_dir, "trade_messages")
    averages = _run_with_restart(
        averaging.averaging_job, messages, layout.AVERAGES, with_portions=True
    )
    return averages.select(*AVERAGE_COLS, "trade_count", "run_no")


def restart_spread_subtraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the spread job's recovery: no spread is lost, duplicated or rewritten after a restart.

    The job is stopped at the midpoint of the topic's arrival times. Returns each diff with the ``run_no``
    (1 or 2) in which its window closed; messages for a closed window are ignored.
    """
    job = partial(subtraction.spread_job, venues=read_input(spark, data_dir, "venues"))
    messages = read_input(spark, data_dir, "average_messages")
    return _run_with_restart(job, messages, layout.DIFFS).drop(*VENUE_PAIR_KEY)


def live_averages_with_late_drops(
    spark: SparkSession, data_dir: str, *, batches: int = 3
) -> DataFrame:
    """Replay the trade topic in ordered micro-batches, dropping late trades from the averages as the live job would.

    Returns the finalised averages with their ``trade_count``. The watermark advances only between batches,
    so more ``batches`` drop more late trades; on-time trades are always included.
    """
    store = Store.open(spark)
    messages = read_input(spark, data_dir, "trade_messages")
    replay_in_batches(averaging.publishing_job, messages, "message_id", batches, store)
    return (
        store.table(layout.AVERAGES).stored_rows().select(*AVERAGE_COLS, "trade_count")
    )


def serve_live_tables(
    spark: SparkSession, data_dir: str, *, deliveries: int = 8
) -> DataFrame:
    """Read the trades, averages and diffs tables while the averaging and spread jobs write and compact them.

    The topic is delivered in equal time intervals. Returns one row per delivery and pair with a stored trade, with
    its row count in each table and its ``newest_diff``. Data files are immutable, so only changed days are reread.
    """
    store = Store.open(spark)
    messages = read_input(spark, data_dir, "trade_messages")
    delivery_counts = []
    averages = store.topic(layout.AVERAGE_TOPIC).subscribe()
    spread_job = subtraction.spread_job(
        averages, store, read_input(spark, data_dir, "venues"), PRICE_TOLERANCE
    )
    tables = [
        store.table(spec) for spec in (layout.TRADES, layout.AVERAGES, layout.DIFFS)
    ]
    last_versions = dict.fromkeys(tables, 0)
    with running(spread_job, store) as spread_queries:

        def record_row_counts() -> None:
            for query in spread_queries:
                query.processAllAvailable()
            changed_days = {
                day
                for table in tables
                for day in table.days_changed_since(last_versions[table])
            }
            last_versions.update({table: table.dataset.version() for table in tables})
            # Averages and diffs fall on the same day as their trades, so each day can be counted independently.
            changed_dfs = [
                table.read(changed_days).withColumn("day", utc_day(table.spec.time))
                for table in tables
            ]
            counts = stored_per_pair(*changed_dfs, by=["day"])
            delivery_counts.append(
                materialise(
                    counts.select(
                        lit(len(delivery_counts) + 1).alias("delivery_no"), "*"
                    )
                )
            )

        replay = Replay(
            averaging.averaging_job, messages.schema, store, with_portions=True
        )
        replay.play(
            *split_by_arrival_time(messages, deliveries), after_each=record_row_counts
        )
    return compute_totals_per_delivery(
        reduce(DataFrame.unionByName, delivery_counts), deliveries
    )


def stream_trades_to_spreads(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Compute and store spreads from the trade topic in one job, avoiding the average topic's two minutes of latency.

    One row per closed one-minute window, pair and venue pair whose averages differ by more than rounding error.
    The diffs and the stored averages come from the same micro-batch.
    """
    store = Store.open(spark, store_dir)
    run(
        averaging.direct_spread_job(
            stream_input(spark, data_dir, "trade_messages"), store
        ),
        store,
    )
    return store.table(layout.DIFFS).read().select("window_start", *SPREAD_KEY, "diff")


def stream_revised_averages(
    spark: SparkSession, data_dir: str, *, batches: int = 3
) -> DataFrame:
    """Replay the trade topic into an averages table that is current at once and that late trades revise.

    Returns the final table with ``volume`` and ``trade_count``. No minute ever closes, so it is the same
    however the topic is cut into ``batches``.
    """
    store = Store.open(spark)
    messages = read_input(spark, data_dir, "trade_messages")
    replay_in_batches(averaging.revising_job, messages, "message_id", batches, store)
    return (
        store.table(layout.AVERAGES)
        .read()
        .select(*AVERAGE_COLS, "volume", "trade_count")
    )


def stream_drop_resent_trades(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate trades that a feed resends after a reconnect, before they distort the averages.

    One row per distinct trade. The deduplication key is all six decoded fields, so ``1.50`` matches
    ``1.5``, while fills that share only a timestamp are all kept.
    """
    store = Store.open(spark, store_dir)
    run(
        averaging.deduplicating_job(
            stream_input(spark, data_dir, "trade_messages"), store
        ),
        store,
    )
    return store.dataset(layout.UNIQUE_TRADES).read()


def stream_sliding_vwap(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Stream each listing's VWAP over a five-minute window that slides every minute.

    One row per listing and window with a usable trade, written once the latest event time is a minute past
    the window end.
    """
    store = Store.open(spark, store_dir)
    run(
        monitors.sliding_vwap_job(stream_input(spark, data_dir, "trades"), store), store
    )
    return store.table(layout.SLIDING_VWAPS).read()


def stream_latest_price_board(
    spark: SparkSession, data_dir: str, *, batches: int = 3
) -> DataFrame:
    """Replay the archive into a table of the latest trade per listing; late arrivals never overwrite newer trades.

    Returns the final table, with each listing's ``trade_count``. Trades are ordered by the venue's event time,
    with ties broken by id.
    """
    store = Store.open(spark)
    replay_in_batches(
        monitors.price_board_job,
        read_input(spark, data_dir, "trades"),
        "trade_id",
        batches,
        store,
    )
    return store.table(layout.PRICE_BOARD).read()


def stream_spread_alerts(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Raise one alert when a pair's cross-venue spread reaches 1%, and clear it below 0.5%.

    One row per alert, with its ``opened_at`` and ``cleared_at`` (null while open) minutes and its
    ``peak_edge``: the maximum spread between the highest and lowest venue prices.
    """
    store = Store.open(spark, store_dir)
    run(
        subtraction.alert_job(stream_input(spark, data_dir, "average_messages"), store),
        store,
    )
    return store.table(layout.ALERTS).read()


def stream_trade_bursts(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Detect completed bursts: sessions of three or more trades on a listing with no gap over five seconds.

    One row per burst, with its first and last trade time, size and VWAP. A burst is written once the latest
    event time is 65 seconds past its end: the session gap plus the watermark delay.
    """
    store = Store.open(spark, store_dir)
    run(monitors.burst_job(stream_input(spark, data_dir, "trades"), store), store)
    return store.table(layout.BURSTS).read()


def stream_cross_venue_matches(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Find arbitrage opportunities: trades followed within two seconds by trades priced 0.5% higher on another venue.

    One row per matched trade, with the ``match_count`` and ``best_price`` of the higher-priced trades.
    """
    store = Store.open(spark, store_dir)
    run(monitors.matching_job(stream_input(spark, data_dir, "trades"), store), store)
    return store.table(layout.MATCHES).read().drop("trade_time")
