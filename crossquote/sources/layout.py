"""Definitions of all topics, tables and datasets that the jobs write."""

from dataclasses import dataclass, replace

from crossquote.keys import LISTING_KEY, PAIR_KEY, SPREAD_KEY
from crossquote.sources.datasets import VERSION
from crossquote.sources.inputs import ARCHIVE_SCHEMA, MESSAGE_SCHEMA, TRADE_COLUMNS
from crossquote.sources.tables import TableSpec


@dataclass(frozen=True)
class DatasetSpec:
    """Schema and partitioning of an unkeyed dataset. ``name`` is its path relative to the store root."""

    name: str
    schema: str
    partition_by: str | None = None


TRADE_TOPIC = "all"
AVERAGE_TOPIC = "agg"

_PAIR_COLUMNS = "base string, quote string"
_LISTING_COLUMNS = f"{_PAIR_COLUMNS}, venue string"

TRADES = TableSpec(
    "trades",
    f"{TRADE_COLUMNS}, trade_id bigint, part_no int",
    key=(*PAIR_KEY, "trade_time", "venue"),
    time="trade_time",
    order=("trade_id", "part_no"),
    fed_in_time_order=True,
)
# Trades loaded from deliveries: a later delivery takes precedence regardless of its trade IDs.
DELIVERED_TRADES = replace(TRADES, name="delivered_trades", order=(VERSION, "trade_id"))
COLD_TRADES = replace(TRADES, name="cold_trades", fed_in_time_order=False)
# Averages computed from trades carry the trade totals. Those loaded from the topic carry delivery metadata instead.
AVERAGES = TableSpec(
    "averages",
    f"window_start timestamp, {_LISTING_COLUMNS}, price double, volume double, trade_count bigint, turnover double, "
    "deliveries bigint, changed boolean",
    key=(*PAIR_KEY, "window_start", "venue"),
    time="window_start",
)
DIFFS = TableSpec(
    "diffs",
    f"{_PAIR_COLUMNS}, window_start timestamp, venue_pair string, low_venue string, high_venue string, diff double",
    key=(*PAIR_KEY, "window_start", "venue_pair"),
    time="window_start",
)
SPREADS = TableSpec(
    "spreads",
    f"window_start timestamp, {_PAIR_COLUMNS}, low_venue string, high_venue string, "
    "low_price double, high_price double, diff double, gap double",
    key=(*SPREAD_KEY, "window_start"),
    time="window_start",
)
DEVIATIONS = TableSpec(
    "deviations",
    f"{_PAIR_COLUMNS}, window_start timestamp, selected_venue string, other_venue string, deviation double",
    key=(*PAIR_KEY, "selected_venue", "window_start", "other_venue"),
    time="window_start",
)
CATALOGUE = TableSpec(
    "catalogue",
    f"venue string, symbol string, {_PAIR_COLUMNS}, line_no int",
    key=("venue", "symbol"),
)
BREADTH_SKETCHES = TableSpec(
    "breadth_sketches",
    "venue string, trade_day date, trade_count bigint, pair_sketch binary, level_sketch binary",
    key=("venue", "trade_day"),
)
SLIDING_VWAPS = TableSpec(
    "sliding_vwaps",
    f"window_start timestamp, {_LISTING_COLUMNS}, vwap double, volume double, trade_count bigint",
    key=(*PAIR_KEY, "window_start", "venue"),
    time="window_start",
)
PRICE_BOARD = TableSpec(
    "price_board",
    f"{_LISTING_COLUMNS}, last_trade_id bigint, last_trade_time timestamp, last_price double, trade_count bigint",
    key=LISTING_KEY,
)
BURSTS = TableSpec(
    "bursts",
    f"{_LISTING_COLUMNS}, first_time timestamp, last_time timestamp, trade_count bigint, volume double, vwap double",
    key=(*LISTING_KEY, "first_time"),
    time="first_time",
)
ALERTS = TableSpec(
    "alerts",
    f"{_PAIR_COLUMNS}, opened_at timestamp, cleared_at timestamp, peak_edge double",
    key=(*PAIR_KEY, "opened_at"),
    time="opened_at",
)
MATCHES = TableSpec(
    "matches",
    f"trade_id bigint, trade_time timestamp, {_LISTING_COLUMNS}, price double, match_count bigint, best_price double",
    key=("trade_time", "trade_id"),
    time="trade_time",
)

TABLES = {
    spec.name: spec
    for spec in (
        TRADES,
        DELIVERED_TRADES,
        COLD_TRADES,
        AVERAGES,
        DIFFS,
        SPREADS,
        DEVIATIONS,
        CATALOGUE,
        BREADTH_SKETCHES,
        SLIDING_VWAPS,
        PRICE_BOARD,
        BURSTS,
        ALERTS,
        MATCHES,
    )
}

UNIQUE_TRADES = DatasetSpec("datasets/unique_trades", TRADE_COLUMNS)

# These store accepted and quarantined rows in separate partitions, so both are written in a single pass.
_VALIDATED_MESSAGE_COLUMNS = (
    "reject_reason string, msg_key binary, msg_value binary, status string"
)
DECODED_TRADES = DatasetSpec(
    "datasets/decoded_trades",
    f"message_id bigint, {TRADE_COLUMNS}, {_VALIDATED_MESSAGE_COLUMNS}",
    partition_by="status",
)
DECODED_AVERAGES = DatasetSpec(
    "datasets/decoded_averages",
    f"message_id bigint, window_start timestamp, {_LISTING_COLUMNS}, price double, {_VALIDATED_MESSAGE_COLUMNS}",
    partition_by="status",
)
VALIDATED_TRADES = DatasetSpec(
    "datasets/judged_trades",
    f"{ARCHIVE_SCHEMA}, verdict string, status string",
    partition_by="status",
)

# State that streaming jobs persist between micro-batches.
OPEN_ALERTS = DatasetSpec("state/open_alerts", ALERTS.schema)
RECENT_TRADES = DatasetSpec("state/recent_trades", ARCHIVE_SCHEMA)
# Stored under the job's checkpoint location, so resetting the checkpoint doesn't double-count these trades.
OPEN_RUNS = DatasetSpec(
    "progress/bursts/open_runs", f"{BURSTS.schema}, turnover double"
)
JOB_STATES = (OPEN_ALERTS, RECENT_TRADES, OPEN_RUNS)

BAD_FRAMES = DatasetSpec(
    "quarantine/frames",
    "feed string, frame_id bigint, part_no int, received_at timestamp, venue string, symbol string, "
    "trade_time timestamp, price string, quantity string, content string, reject_reason string",
)
BAD_TRADE_MESSAGES = DatasetSpec(
    "quarantine/trade_messages", f"{MESSAGE_SCHEMA}, reject_reason string"
)
BAD_AVERAGE_MESSAGES = DatasetSpec(
    "quarantine/average_messages", f"{MESSAGE_SCHEMA}, reject_reason string"
)
INCOMPLETE_TRADES = DatasetSpec(
    "quarantine/incomplete_trades", f"{ARCHIVE_SCHEMA}, reject_reason string"
)
LATE_TRADES = DatasetSpec(
    "quarantine/late_trades", f"{ARCHIVE_SCHEMA}, reject_reason string"
)
UNENCODABLE_TRADES = DatasetSpec(
    "quarantine/unencodable_trades", f"{ARCHIVE_SCHEMA}, reject_reason string"
)
SYMBOL_LINE_ISSUES = DatasetSpec(
    "quarantine/symbol_lines",
    "venue string, line_no int, symbol string, finding string",
)
