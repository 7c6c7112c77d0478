"""Correlation matrices for many sparse minute series, computed by block matrix multiplication.

A self-join on the minute would produce one row per pair of series per minute. Instead, each family's
members are hashed into blocks and time is bucketed into spans. Each task multiplies two blocks over
one span and emits a single row of partial sums per pair of members.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    rint,
    sequence,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from crossquote.functions.numbers import RATIO_DECIMALS, has_multiple_values
from crossquote.functions.times import MINUTE, window_number
from crossquote.operators import kernels
from crossquote.operators.relational import join_lookup
from crossquote.session import materialise

BLOCK_MEMBERS = 256
SPAN_MINUTES = 4096

_MOMENTS_SCHEMA = (
    "family string, first string, second string, samples bigint, products double, "
    "first_sum double, first_squares double, first_varies boolean, "
    "second_sum double, second_squares double, second_varies boolean"
)


def compute_correlation_matrices(
    series: DataFrame,
    family: str,
    member: str,
    ratio: str,
    min_samples: int,
    block_members: int = BLOCK_MEMBERS,
    span_minutes: int = SPAN_MINUTES,
) -> DataFrame:
    """Compute the correlation of ``ratio`` for each member pair (``first_<member>``, ``second_<member>``) in a ``family``.

    Only minutes present in both series are used, and pairs with fewer than ``min_samples`` are dropped. The result is
    null if either is constant over those minutes. Ratios are rounded to `RATIO_DECIMALS`, which makes their sums exact.
    """
    observations = materialise(
        series.select(
            col(family).alias("family"),
            col(member).alias("member"),
            window_number("window_start", MINUTE).alias("minute"),
            rint(col(ratio) * 10.0**RATIO_DECIMALS).alias("value"),
        )
    )
    block = col("block")
    other_block = col("other_block")
    moments = (
        join_lookup(
            observations,
            _assign_member_blocks(observations, min_samples, block_members),
            ["family", "member"],
        )
        .withColumn("other_block", explode(sequence(lit(0), col("blocks") - 1)))
        .select(
            "family",
            "member",
            "minute",
            "block",
            (col("value") - col("centre")).alias("value"),
            floor(col("minute") / span_minutes).alias("span"),
            least(block, other_block).alias("low_block"),
            greatest(block, other_block).alias("high_block"),
        )
        .groupBy("family", "span", "low_block", "high_block")
        .applyInPandas(kernels.co_moments, _MOMENTS_SCHEMA)
    )
    return (
        moments.groupBy("family", "first", "second")
        .agg(
            F.sum("samples").alias("sample_count"),
            _pearson_correlation().alias("correlation"),
        )
        .where(col("sample_count") >= min_samples)
        .withColumnsRenamed(
            {"family": family, "first": f"first_{member}", "second": f"second_{member}"}
        )
    )


def _assign_member_blocks(
    observations: DataFrame, min_samples: int, block_members: int
) -> DataFrame:
    """Hash each member with enough samples to a ``block``, and compute its rounded mean (``centre``) to keep sums small."""
    members = (
        observations.groupBy("family", "member")
        .agg(count("*").alias("points"), rint(avg("value")).alias("centre"))
        .where(col("points") >= min_samples)
    )
    block_counts = members.groupBy("family").agg(
        ceil(count("*") / block_members).alias("blocks")
    )
    return members.join(block_counts, "family").withColumn(
        "block", pmod(xxhash64("member"), "blocks")
    )


def _pearson_correlation() -> Column:
    """Aggregate the partial moments (`_MOMENTS_SCHEMA`) of all spans into a Pearson correlation."""

    def co_moment(products_column: str, left: str, right: str) -> Column:
        return F.sum(products_column) - F.sum(f"{left}_sum") * F.sum(
            f"{right}_sum"
        ) / F.sum("samples")

    def has_variance(side: str) -> Column:
        return bool_or(f"{side}_varies") | has_multiple_values(
            col(f"{side}_sum") / col("samples")
        )

    denominator = sqrt(
        co_moment("first_squares", "first", "first")
        * co_moment("second_squares", "second", "second")
    )
    return when(
        has_variance("first") & has_variance("second"),
        try_divide(co_moment("products", "first", "second"), denominator),
    )
