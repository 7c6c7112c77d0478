"""Builders for small test DataFrames. Naive datetimes are interpreted as UTC."""

from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crossquote.sources.inputs import ARCHIVE_SCHEMA, MESSAGE_SCHEMA

START = datetime(2020, 1, 31, 10)


def time_at(minutes: float, seconds: float = 0) -> datetime:
    return START + timedelta(minutes=minutes, seconds=seconds)


def make_df(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    utc_rows = [
        [
            value.replace(tzinfo=UTC) if isinstance(value, datetime) else value
            for value in row
        ]
        for row in rows
    ]
    records = [dict(zip(schema.names, row, strict=True)) for row in utc_rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def trades(spark: SparkSession, rows, first_id: int = 1) -> DataFrame:
    """Build an XBT/USD trade archive from (time, venue, price, quantity) rows in arrival order."""
    indexed_rows = enumerate(rows, first_id)
    return make_df(
        spark,
        ARCHIVE_SCHEMA,
        [
            (n, time_at(0, n), time, "XBT", "USD", *rest)
            for n, (time, *rest) in indexed_rows
        ],
    )


def make_prices(spark: SparkSession, rows) -> DataFrame:
    """Build XBT/USD minute prices from (minute, venue, price) rows."""
    schema = (
        "window_start timestamp, base string, quote string, venue string, price double"
    )
    return make_df(
        spark,
        schema,
        [
            (time_at(minute), "XBT", "USD", venue, price)
            for minute, venue, price in rows
        ],
    )


def make_messages(spark: SparkSession, rows, first_id: int = 1) -> DataFrame:
    """Build topic messages from (key, value) rows."""
    return make_df(
        spark,
        MESSAGE_SCHEMA,
        [(n, None, time_at(0, n), *row) for n, row in enumerate(rows, first_id)],
    )


def trade_messages(spark: SparkSession, rows, first_id: int = 1) -> DataFrame:
    """Build trade topic messages from (time, venue, price, quantity) rows."""
    key_values = [
        (f"{time}+00:00,XBT,USD,{venue}", f"{price},{quantity}")
        for time, venue, price, quantity in rows
    ]
    return make_messages(spark, key_values, first_id)


def average_messages(spark: SparkSession, rows, first_id: int = 1) -> DataFrame:
    """Build average topic messages from (minute, venue, price) rows."""
    key_values = [
        (f"{time_at(minute)},XBT,USD,{venue}", None if price is None else str(price))
        for minute, venue, price in rows
    ]
    return make_messages(spark, key_values, first_id)


def make_venues(spark: SparkSession, *venue_ids: str) -> DataFrame:
    return make_df(
        spark,
        "venue string, display_name string",
        [(venue, venue.upper()) for venue in venue_ids],
    )
