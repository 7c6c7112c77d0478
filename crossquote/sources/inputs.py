"""Schemas and readers for the input tables, each a ``<name>.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crossquote.sources.filesystem import HadoopPath

TRADE_COLUMNS = "trade_time timestamp, base string, quote string, venue string, price double, quantity double"
ARCHIVE_SCHEMA = f"trade_id bigint, received_at timestamp, {TRADE_COLUMNS}"

# message_id orders messages with the same key. The optional part_no orders messages from the same frame.
MESSAGE_SCHEMA = "message_id bigint, part_no int, received_at timestamp, msg_key binary, msg_value binary"

_FRAME_COLUMNS = "frame_id bigint, received_at timestamp"

INPUT_SCHEMAS = {
    "trades": ARCHIVE_SCHEMA,
    "trade_messages": MESSAGE_SCHEMA,
    "average_messages": MESSAGE_SCHEMA,
    "audit_trade_messages": MESSAGE_SCHEMA,
    "audit_average_messages": MESSAGE_SCHEMA,
    "binance_frames": f"{_FRAME_COLUMNS}, site string, payload string",
    "bitfinex_frames": f"{_FRAME_COLUMNS}, kind string, trade struct<mts bigint, price double, amount double, symbol string>",
    "coinbase_frames": f"{_FRAME_COLUMNS}, payload string",
    "hitbtc_frames": f"{_FRAME_COLUMNS}, kind string, symbol string, payload string",
    "kraken_frames": f"{_FRAME_COLUMNS}, payload string",
    "symbol_files": "file_name string, file_text string",
    "venues": "venue string, display_name string",
    "venue_fees": "venue string, fee_rate double",
}

# File and Kafka source options that split a backlog into bounded micro-batches.
FILE_TRIGGER_LIMITS = {"maxBytesPerTrigger": 128 * 2**30}
KAFKA_TRIGGER_LIMITS = {"maxOffsetsPerTrigger": 10**9}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def get_input_label(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return an idempotency label for writes derived from an input table. It is stable until the files change."""
    location = HadoopPath(spark, f"{data_dir}/{name}.parquet")
    return f"{name}-{location.fingerprint()}"


def stream_input(
    spark: SparkSession, data_dir: str, name: str, in_portions: bool = False
) -> DataFrame:
    """Stream an input table from the beginning, picking up new files as they are added.

    By default a backlog is read as one micro-batch, so none of it is treated as late data. Jobs without a
    watermark can set ``in_portions`` to limit the batch size, bounding cache usage and reprocessing on failure.
    """
    path = f"{data_dir}/{name}.parquet"
    if not HadoopPath(spark, path).is_folder():
        # The file stream source accepts a directory or a glob, but not the path of a single file.
        path = f"{data_dir}/{{{name}.parquet}}"
    options = FILE_TRIGGER_LIMITS if in_portions else {}
    return (
        spark.readStream.schema(read_input(spark, data_dir, name).schema)
        .options(**options)
        .parquet(path)
    )


def read_symbol_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the symbol lists as one row per text file to preserve line order.

    Use the text files in ``<data_dir>/symbol_files/`` if that directory exists, and otherwise
    fall back to the input table of the same name.
    """
    symbol_dir = f"{data_dir}/symbol_files"
    if not HadoopPath(spark, symbol_dir).is_folder():
        return read_input(spark, data_dir, "symbol_files")
    files_df = spark.read.text(symbol_dir, wholetext=True)
    return files_df.select(
        col("_metadata.file_name").alias("file_name"), col("value").alias("file_text")
    )
