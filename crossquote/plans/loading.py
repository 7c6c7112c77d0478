"""Input readers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from crossquote.operators.catalogue import build_catalogue, parse_symbol_lines
from crossquote.operators.feeds import FEEDS
from crossquote.operators.prices import compute_minute_prices
from crossquote.operators.spreads import compute_venue_gaps
from crossquote.operators.trades import filter_usable_trades
from crossquote.sources.inputs import read_input, read_symbol_files

# Default reference venue for cross-venue comparisons.
DEFAULT_VENUE = "coinbase"


def read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the usable trades from the archive."""
    return filter_usable_trades(read_input(spark, data_dir, "trades"))


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price per minute and listing."""
    return compute_minute_prices(read_trades(spark, data_dir))


def read_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise price gaps between venues that price the same pair in the same minute."""
    return compute_venue_gaps(read_prices(spark, data_dir))


def read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalogue directly from the symbol files."""
    return build_catalogue(parse_symbol_lines(read_symbol_files(spark, data_dir)))


def read_frames(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the captured frames of every feed, keyed by feed name."""
    return {feed: read_input(spark, data_dir, f"{feed}_frames") for feed in FEEDS}
