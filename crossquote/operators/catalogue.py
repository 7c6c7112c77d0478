"""The symbol catalogue, which maps venue-specific symbols to standardised pairs.

``<venue>.pair`` lists one symbol per line. Venues whose symbols have no delimiter also have
``<venue>.base`` and ``<venue>.quote``, aligned with it by line number.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    left,
    length,
    max_by,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    when,
)

from crossquote.functions.tickers import (
    SYMBOL_DELIMITERS,
    UNDELIMITED_VENUES,
    split_symbol,
    normalise_pair,
    ticker_pair_or_null,
)
from crossquote.keys import PAIR_KEY
from crossquote.operators.relational import (
    filter_accepted,
    first_failed_check,
    latest_by_key,
)

_FILE_NAME_PATTERN = r"\A(.*)\.(pair|base|quote)\z"


def _align_symbol_lines(symbol_files: DataFrame) -> DataFrame:
    """Pivot the files to one row per venue and line number, with nulls where a file has fewer lines."""
    venue, file_type = col("venue"), col("role")
    lines = split(regexp_replace("file_text", r"\n\z", ""), "\n")
    return (
        symbol_files.withColumn(
            "venue", regexp_extract("file_name", _FILE_NAME_PATTERN, 1)
        )
        .withColumn("role", regexp_extract("file_name", _FILE_NAME_PATTERN, 2))
        .filter(
            venue.isin(*UNDELIMITED_VENUES)
            | (venue.isin(*SYMBOL_DELIMITERS) & (file_type == "pair"))
        )
        .filter(col("file_text") != "")
        .select("venue", "role", posexplode(lines).alias("position", "line"))
        .groupBy("venue", (col("position") + 1).alias("line_no"))
        .agg(
            F.max(when(file_type == "pair", col("line"))).alias("symbol"),
            F.max(when(file_type == "base", col("line"))).alias("base"),
            F.max(when(file_type == "quote", col("line"))).alias("quote"),
        )
    )


def parse_symbol_lines(symbol_files: DataFrame) -> DataFrame:
    """Parse each line of the known venues' files into a standardised pair or a ``reject_reason``.

    ``unequal_files`` flags lines that are present in only some of a venue's three files.
    """
    venue, symbol = col("venue"), col("symbol")
    tickers = ticker_pair_or_null(array(*PAIR_KEY))
    for venue_name in SYMBOL_DELIMITERS:
        tickers = when(venue == venue_name, split_symbol(symbol, venue_name)).otherwise(
            tickers
        )
    checks = {
        "unequal_files": ~venue.isin(*UNDELIMITED_VENUES)
        | concat(symbol, *PAIR_KEY).isNotNull(),
        "no_symbol": symbol != "",
        "no_tickers": col("tickers").isNotNull(),
    }
    return (
        _align_symbol_lines(symbol_files)
        .withColumn("tickers", tickers)
        .withColumns(
            {
                **normalise_pair(col("tickers"), venue),
                "reject_reason": first_failed_check(checks),
            }
        )
        .select("venue", "symbol", *PAIR_KEY, "line_no", "reject_reason")
    )


def build_catalogue(lines: DataFrame) -> DataFrame:
    """Deduplicate the output of `parse_symbol_lines` by venue and symbol, keeping the last accepted line."""
    return latest_by_key(filter_accepted(lines), ["venue", "symbol"], ["line_no"])


def split_by_known_quotes(symbols: DataFrame, symbol_files: DataFrame) -> DataFrame:
    """Split each ``symbol`` into a standardised pair by longest suffix match against its venue's known quotes.

    Unmatched symbols are dropped, as are symbols containing a comma, which the topic's wire format can't encode.
    """
    symbol, quote = col("symbol"), col("quote")
    known_quotes = (
        _align_symbol_lines(symbol_files)
        .filter(quote != "")
        .select("venue", "quote")
        .distinct()
    )
    base = left(symbol, length(symbol) - length(quote))
    return (
        symbols.filter(~symbol.contains(","))
        .join(known_quotes, "venue")
        .filter(symbol.endswith(quote) & (symbol != quote))
        .groupBy("venue", "symbol")
        .agg(max_by(quote, length(quote)).alias("quote"))
        .withColumns(normalise_pair(array(base, quote), col("venue")))
    )


def find_symbol_line_issues(lines: DataFrame) -> DataFrame:
    """Return lines for a maintainer to review: rejected lines and duplicates (``repeated``) overridden by a later line."""
    accepted_line_no = when(col("reject_reason").isNull(), col("line_no"))
    is_overridden = accepted_line_no < F.max(accepted_line_no).over(
        Window.partitionBy("venue", "symbol")
    )
    finding = coalesce("reject_reason", when(is_overridden, "repeated"))
    return lines.select("venue", "line_no", "symbol", finding.alias("finding")).dropna(
        subset="finding"
    )
