"""Skew-resistant group aggregates and prefix sums that avoid shuffling a whole group into one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
)

from crossquote.session import materialise

NUM_SALTS = 1024


def with_row_id(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a unique, monotonically increasing ``row`` id that is consecutive within a partition."""
    return materialise(df.withColumn("row", monotonically_increasing_id()))


def _salt(spread_by: str) -> Column:
    return pmod(F.hash(spread_by), lit(NUM_SALTS)).cast("short")


def aggregate_with_salts(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, spread_by: str = "row"
) -> DataFrame:
    """Return one row per key with the ``aggregates`` and the ``salts`` required by `salted_join`."""
    return df.groupBy(*keys).agg(
        *aggregates, collect_set(_salt(spread_by)).alias("salts")
    )


def salted_join(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], spread_by: str = "row"
) -> DataFrame:
    """Inner join ``df`` to its optionally filtered `aggregate_with_salts` summary. Join keys must not be null.

    Each key's rows are distributed across up to `NUM_SALTS` tasks. Its summary row is replicated only
    for the salts present in those rows, so a rare key costs no more than in an unsalted join.
    """
    replicated_df = summary_df.withColumn("salt", explode("salts")).drop("salts")
    return (
        df.withColumn("salt", _salt(spread_by))
        .join(replicated_df, [*keys, "salt"])
        .drop("salt")
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, spread_by: str = "row"
) -> DataFrame:
    """Add the ``aggregates`` to each row, like a window partitioned by ``keys``. Reads ``df`` twice."""
    return salted_join(
        df,
        aggregate_with_salts(df, keys, *aggregates, spread_by=spread_by),
        keys,
        spread_by,
    )


def exclusive_prefix_sum(
    value: Column | str, keys: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Sum ``value`` over the preceding rows with the same ``keys``. Each group must fit in one task."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))


def with_exclusive_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum for each of ``values``, with no limit on group size.

    Rows are range-partitioned, and each partition is offset by the totals of the preceding partitions. The
    offsets are broadcast (one row per partition plus one per key), so ``keys`` must have low cardinality.
    """
    partitioned_df = materialise(
        df.repartitionByRange(*keys, *order_by).withColumn("part", spark_partition_id())
    )
    partition_keys = [*keys, "part"]
    totals_df = partitioned_df.groupBy(*partition_keys).agg(
        *[F.sum(value).alias(name) for name, value in values.items()]
    )
    preceding_totals = struct(
        *[exclusive_prefix_sum(name, keys, ["part"]).alias(name) for name in values]
    )
    offsets_df = totals_df.select(*partition_keys, preceding_totals.alias("from"))
    prefix_sums = {
        name: col("from")[name] + exclusive_prefix_sum(value, partition_keys, order_by)
        for name, value in values.items()
    }
    return (
        partitioned_df.join(broadcast(offsets_df), partition_keys)
        .withColumns(prefix_sums)
        .drop("part", "from")
    )
