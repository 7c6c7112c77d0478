"""Wire format of the trade and average topics.

A trade has key ``time,base,quote,venue`` and value ``price,quantity``. An average has key
``start,base,quote,venue`` and its price, or null, as value. Both are UTF-8 without escaping.
Decoding never raises: an invalid message gets a ``reject_reason`` and null fields.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    get,
    size,
    split,
    try_validate_utf8,
    when,
)

from crossquote.functions.numbers import parse_number
from crossquote.functions.times import (
    MINUTE,
    floor_time,
    format_instant,
    format_seconds,
    parse_time,
)
from crossquote.keys import LISTING_KEY, TRADE_COLS
from crossquote.operators.relational import (
    filter_accepted,
    evaluate_once,
    first_failed_check,
    latest_by_key,
)
from crossquote.operators.trades import completeness_checks


def _decode_utf8(binary_col: str) -> Column:
    return try_validate_utf8(col(binary_col).cast("string"))


def _has_fields(fields_col: str, min_count: int) -> Column:
    return (size(fields_col) >= min_count) & ~array_position(fields_col, "").between(
        1, min_count
    )


def _with_key_fields(messages: DataFrame, time_col: str) -> DataFrame:
    listing_cols = {
        name: get("key_fields", position)
        for position, name in enumerate(LISTING_KEY, start=1)
    }
    split_df = messages.withColumn("key_fields", split(_decode_utf8("msg_key"), ","))
    return split_df.withColumns(
        {time_col: parse_time(get("key_fields", 0)), **listing_cols}
    )


def _validate_messages(
    parsed_df: DataFrame, fields: tuple[str, ...], value_checks: dict[str, Column]
) -> DataFrame:
    """Add ``reject_reason`` and set ``fields`` to null on rejected messages. The first field must be the timestamp."""
    checks = {
        "bad_key": _has_fields("key_fields", 4),
        "bad_time": col(fields[0]).isNotNull(),
        **value_checks,
    }
    reason = col("reject_reason")
    masked_cols = {name: when(reason.isNull(), col(name)) for name in fields}
    validated_df = parsed_df.withColumn("reject_reason", first_failed_check(checks))
    return evaluate_once(validated_df, **masked_cols, reject_reason=reason).drop(
        "key_fields", "value_fields"
    )


def decode_trades(messages: DataFrame) -> DataFrame:
    """Add the six trade fields and ``reject_reason`` to trade messages. Extra fields are ignored."""
    parsed_df = (
        _with_key_fields(messages, "trade_time")
        .withColumn("value_fields", split(_decode_utf8("msg_value"), ","))
        .withColumn("price", parse_number(get("value_fields", 0)))
        .withColumn("quantity", parse_number(get("value_fields", 1)))
    )
    has_valid_numbers = col("price").isNotNull() & col("quantity").isNotNull()
    return _validate_messages(
        parsed_df,
        TRADE_COLS,
        {"bad_value": _has_fields("value_fields", 2), "bad_number": has_valid_numbers},
    )


def decode_averages(messages: DataFrame) -> DataFrame:
    """Add ``window_start``, the listing key, ``price`` and ``reject_reason`` to average messages.

    A null value is valid: it is published for minutes with zero volume.
    """
    parsed_df = _with_key_fields(messages, "window_start").withColumns(
        {
            "window_start": floor_time("window_start", MINUTE),
            "price": parse_number(_decode_utf8("msg_value")),
        }
    )
    has_valid_price = col("msg_value").isNull() | col("price").isNotNull()
    return _validate_messages(
        parsed_df,
        ("window_start", *LISTING_KEY, "price"),
        {"bad_number": has_valid_price},
    )


def get_latest_averages(messages: DataFrame) -> DataFrame:
    """Return the ``price`` of the latest valid message per minute and listing, deduplicating redeliveries."""
    dedup_key = ("window_start", *LISTING_KEY)
    valid_df = filter_accepted(decode_averages(messages)).select(
        *dedup_key, "price", "message_id"
    )
    return latest_by_key(valid_df, dedup_key, ["message_id"]).drop("message_id")


def encode_trades(trades: DataFrame) -> DataFrame:
    """Add ``msg_key`` and ``msg_value``. Numeric strings are preserved and doubles are formatted losslessly."""
    return trades.withColumns(
        {
            "msg_key": concat_ws(",", format_instant("trade_time"), *LISTING_KEY),
            "msg_value": concat_ws(
                ",", col("price").cast("string"), col("quantity").cast("string")
            ),
        }
    )


def encode_averages(averages: DataFrame) -> DataFrame:
    """Add ``msg_key`` and ``msg_value`` to minute prices."""
    return averages.withColumns(
        {
            "msg_key": concat_ws(",", format_seconds("window_start"), *LISTING_KEY),
            "msg_value": col("price").cast("string"),
        }
    )


def validate_encodable(trades: DataFrame) -> DataFrame:
    """Add a ``reject_reason`` to archived trades that wouldn't round-trip through encoding and decoding."""
    is_listing_encodable = concat_ws(",", *LISTING_KEY).rlike(r"\A[^,]+,[^,]+,[^,]+\z")
    return trades.withColumn(
        "reject_reason",
        first_failed_check({**completeness_checks(), "bad_text": is_listing_encodable}),
    )


def clear_accepted_bytes(decoded_df: DataFrame) -> DataFrame:
    """Keep the raw key and value only on rejected messages, where they are needed for quarantine."""
    is_rejected = col("reject_reason").isNotNull()
    return decoded_df.withColumns(
        {name: when(is_rejected, col(name)) for name in ("msg_key", "msg_value")}
    )
