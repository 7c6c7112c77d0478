"""Audit queries that check data quality and the assumptions the jobs depend on."""

from pyspark.sql import DataFrame, SparkSession

from crossquote.analytics import (
    feed_health,
    lateness,
    listings,
    quality,
    reconciliation,
)
from crossquote.functions.times import SECOND
from crossquote.maintenance.validation import (
    decode_average_dump,
    decode_trade_dump,
    validate_archive,
)
from crossquote.operators.catalogue import parse_symbol_lines
from crossquote.operators.messages import decode_averages
from crossquote.operators.relational import filter_accepted
from crossquote.plans.loading import (
    read_catalogue,
    read_frames,
    read_gaps,
    read_prices,
    read_trades,
)
from crossquote.session import materialise_with_stats
from crossquote.sources.inputs import read_input, read_symbol_files
from crossquote.sources.store import Store

SWEPT_DELAY_SECONDS = (0, 10, 30, 60, 120, 300, 900)


def reconcile_published_averages(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Reconcile published averages against averages recomputed from a dump of the trade topic.

    Returns one row per minute and listing on either topic. ``verdict`` is ``orphan`` if there are no trades.
    If there is no average message, it is ``pending`` while the minute is open and ``missing`` once it has
    closed. Otherwise it is ``ok`` or ``wrong``. Invalid messages are quarantined.
    """
    store = Store.open(spark, store_dir)
    is_valid = "status = 'accepted'"
    trades = decode_trade_dump(
        read_input(spark, data_dir, "audit_trade_messages"), store
    )
    deliveries = decode_average_dump(
        read_input(spark, data_dir, "audit_average_messages"), store
    )
    return reconciliation.reconcile(
        trades.filter(is_valid), deliveries.filter(is_valid)
    )


def redelivery_spread_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spreads that a naive signed sum miscalculates when the average topic redelivers a message.

    Returns one row per pair, minute and ``venue_pair`` where either venue has multiple messages with a price.
    ``summed_diff`` sums all messages, while ``clean_diff`` uses the latest per venue. Each is null where
    that method would write no row.
    """
    deliveries = filter_accepted(
        decode_averages(read_input(spark, data_dir, "average_messages"))
    )
    return quality.find_redelivery_errors(
        deliveries, read_input(spark, data_dir, "venues")
    )


def key_collision_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the trades and volume lost to collisions on the trades table's millisecond-precision key.

    Returns one row per listing with ``lost_trades``, ``lost_repeats`` (those that are harmless duplicates of
    the retained trade), ``lost_volume_share`` and the maximum number of trades per key.
    """
    return quality.compute_key_collision_losses(read_trades(spark, data_dir))


def trade_quality_report(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Split the archive into valid and quarantined trades, and count each error type per day and venue.

    Returns one row per arrival day, venue and ``verdict``, with ``first_trade_id`` as a sample. Each trade gets
    the first matching verdict of ``no_time``, ``no_listing``, ``unknown_venue``, ``no_number``,
    ``not_positive``, ``repeat`` and ``ok``, so the counts sum to the archive's row count.
    """
    archive = read_input(spark, data_dir, "trades")
    venues = read_input(spark, data_dir, "venues")
    return quality.count_verdicts(
        validate_archive(archive, venues, Store.open(spark, store_dir))
    )


def outlier_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect fat-finger or off-market trades that deviate from their listing's hourly median and distort its averages.

    A trade is an outlier if its relative ``distance`` from ``median_price`` exceeds both 5% and ten times the
    hour's median distance. Hours with fewer than five trades are skipped.
    """
    return quality.detect_outliers(read_trades(spark, data_dir))


def common_pairs(
    spark: SparkSession, data_dir: str, *, min_venues: int = 2
) -> DataFrame:
    """Find pairs listed on multiple venues, for which spreads can be computed.

    Returns one row per pair in the symbol lists of at least ``min_venues`` venues, with the sorted venue ids.
    """
    return listings.find_shared_pairs(read_catalogue(spark, data_dir), min_venues)


def venue_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each venue pair, count the pairs listed on both venues and the minutes in which both traded the same pair.

    Returns one row per venue pair from the venues table, including those with no overlap. ``traded_pairs``
    counts the pairs that contribute to ``shared_minutes``, whether listed or not.
    """
    venues = read_input(spark, data_dir, "venues")
    return listings.compute_venue_overlap(
        read_catalogue(spark, data_dir), read_trades(spark, data_dir), venues
    )


def listing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for stale symbol lists by finding listings with no trades and trades with no listing.

    Returns one row per listing in the catalogue or the trades. ``coverage`` is ``active`` if it is in both,
    ``silent`` if only listed, and ``unlisted`` if only traded.
    """
    return listings.classify_listing_coverage(
        read_catalogue(spark, data_dir), read_trades(spark, data_dir)
    )


def ticker_alias_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aliases missed by ticker normalisation: different tickers with matching prices on different venues.

    Returns one row per two listings with the same quote whose prices are within 2% for at least five minutes
    and 80% of their overlapping minutes. Tickers that trade alongside each other on any venue are distinct
    assets and are excluded.
    """
    return listings.find_alias_candidates(read_prices(spark, data_dir))


def ticker_clash_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spurious spreads caused by two venues using the same ticker for different assets.

    Returns one row per pair and venue pair where the median ratio of the higher price to the lower is at
    least 1.2, over three or more overlapping minutes.
    """
    return listings.find_ticker_collisions(read_gaps(spark, data_dir))


def unknown_feed_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find binance and hitbtc feed symbols that are missing from the symbol lists, so their trades are rejected.

    Returns one row per venue and symbol, with the number of distinct frames and the first and last
    arrival times.
    """
    binance = read_input(spark, data_dir, "binance_frames")
    hitbtc = read_input(spark, data_dir, "hitbtc_frames")
    return feed_health.find_unknown_symbols(
        binance, hitbtc, parse_symbol_lines(read_symbol_files(spark, data_dir))
    )


def feed_frame_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frames by feed, hour and type, including types that ingestion skips.

    ``frame_kind`` is the venue's own message type, ``broken`` for invalid JSON, or ``other`` if there is no
    type. ``row_count`` includes duplicate frames, while ``frame_count`` is deduplicated.
    """
    return feed_health.count_frames(read_frames(spark, data_dir))


def feed_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trades that ingestion publishes or rejects, by feed, day and reject reason.

    Returns one row per ``outcome`` (``published`` or a reject reason), with its share of the daily total and
    ``first_frame_id`` as a sample. This query does not publish anything.
    """
    catalogue = materialise_with_stats(read_catalogue(spark, data_dir))
    return feed_health.summarise_ingest_outcomes(
        read_frames(spark, data_dir), catalogue
    )


def average_publication_delay(
    spark: SparkSession, data_dir: str, *, due_seconds: int = 240
) -> DataFrame:
    """Measure the publication latency of averages from window start, and count those too late for the spread job.

    Returns one row per venue and hour, based on each average's first delivery. By default an average is overdue
    after four minutes, which is when the spread job closes the window if the other averages are on time.
    """
    deliveries = filter_accepted(
        decode_averages(read_input(spark, data_dir, "average_messages"))
    )
    return lateness.compute_publication_delays(deliveries, due_seconds)


def venue_outages(
    spark: SparkSession, data_dir: str, *, min_seconds: int = 120
) -> DataFrame:
    """Detect periods with no trades on a venue, and measure activity on the other venues during each one.

    Returns one row per gap longer than ``min_seconds`` between a venue's consecutive trades across all pairs.
    A high ``trades_elsewhere`` suggests a feed outage, while a low one suggests a quiet market.
    """
    return feed_health.detect_outages(
        read_trades(spark, data_dir), min_seconds * SECOND
    )


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late trades dropped per venue under different watermark delays, to help tune the watermark.

    Returns one row per venue and delay. Trade ids define arrival order. A trade is late if an earlier arrival
    has an event time at least that delay past the end of the trade's minute.
    """
    return lateness.count_late_trades_by_delay(
        read_trades(spark, data_dir), SWEPT_DELAY_SECONDS
    )


def late_trade_price_drift(
    spark: SparkSession, data_dir: str, *, delay_seconds: int = 60
) -> DataFrame:
    """Compare streaming averages, which drop late trades, with averages over all stored trades.

    Returns one row per minute and listing with a late trade. ``live_price`` excludes late trades and is null
    if every trade is late; ``full_price`` includes them.
    """
    return lateness.compute_price_drift(read_trades(spark, data_dir), delay_seconds)
