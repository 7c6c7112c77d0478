"""Corpus table readers and column expressions shared by the operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_replace,
    sha2,
    struct,
    substring,
    unhex,
)

# Space, tab, line feed, vertical tab, form feed and carriage return, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars`` and any extra columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and ``quality`` (1 for good, 0 for bad) for the manually labelled documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def sanitised_text() -> Column:
    """Return ``text`` with nulls replaced by the empty string and invalid UTF-8 bytes by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def text_digest() -> Column:
    """Return the first 16 bytes of the sanitised text's SHA-256 digest."""
    return unhex(substring(sha2(sanitised_text(), 256), 1, 32))


def word_count() -> Column:
    """Count the whitespace-delimited words in the text."""
    return regexp_count(sanitised_text(), lit(f"[^{WHITESPACE_CHARS}]+")).cast("long")


def collapse_whitespace() -> Column:
    """Replace each run of whitespace in the text with a single space, without trimming."""
    return regexp_replace(
        sanitised_text(),
        rf"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]+|(?<!\x20))",
        " ",
    )


def assign_fold(num_folds: int) -> Column:
    """Assign each document to one of ``num_folds`` folds by hashing ``doc_id``. A null id yields null."""
    return crc32(col("doc_id").cast("string")) % num_folds


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def pack_passthrough_columns(
    keep: Sequence[str], exclude: Sequence[str] = ()
) -> Column:
    """Pack the ``keep`` columns not in ``exclude`` into a ``carried`` struct to avoid clashes with internal columns."""
    return struct(*[named(name) for name in keep if name.lower() not in exclude]).alias(
        "carried"
    )
