"""Mix data sources using weights that change over the course of training.

Training time runs from 0 to 1. Each source has a piecewise linear schedule, defined by weights at
evenly spaced times. The schedule's integral determines how many words the source contributes, and its
cumulative integral is the demand for those words over time. Each document is positioned at the time when
cumulative demand reaches it, so sorting by position interleaves the sources according to their schedules.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    input_file_block_start,
    input_file_name,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from crossquote.llm.corpus import pack_passthrough_columns, word_count
from crossquote.llm.groups import exclusive_prefix_sum, with_exclusive_prefix_sums
from crossquote.operators.relational import join_lookup
from crossquote.session import materialise

# Schedules with mean weights of 1, 2 and 3, which start close together and diverge.
TIERS = ((1.5, 0.5), (2.0, 2.0), (2.5, 3.5))

_PLAN_COLS = ("size", "source_size", "target", "positions")


def assign_tiered_schedules(
    docs: DataFrame, tiers: Sequence[Sequence[float]] = TIERS
) -> DataFrame:
    """Assign the schedules in ``tiers`` round-robin to sources, sorted by code point with nulls last."""
    sources = with_exclusive_prefix_sums(
        docs.select("source").distinct(), [asc_nulls_last("source")], {"place": lit(1)}
    )
    tier_weights = array(*[lit([float(weight) for weight in tier]) for tier in tiers])
    return sources.select(
        "source", tier_weights[col("place") % len(tiers)].alias("weights")
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("pool")


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return each schedule's ``weights``, cumulative trapezoidal ``areas`` at each knot, and mean ``weight``."""
    clamped = transform(
        "weights", lambda weight: greatest(weight.cast("double"), lit(0.0))
    )
    weights = col("weights")
    areas = aggregate(
        sequence(lit(1), F.size(weights) - 1),
        array(lit(0.0)).cast("array<double>"),
        lambda acc, knot: array_append(
            acc, acc[knot - 1] + (weights[knot - 1] + weights[knot]) / 2
        ),
    )
    return (
        schedules.filter(F.size("weights") > 0)
        .groupBy(_source_join_key())
        .agg(
            F.max(
                when(F.size(clamped) == 1, concat(clamped, clamped)).otherwise(clamped)
            ).alias("weights")
        )
        .withColumn("areas", areas)
        .withColumn("weight", array_max("areas") / (F.size(weights) - 1))
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the word budget by ``weight``, redistributing any excess over a source's cap (water-filling).

    Sources with the lowest cap-to-weight ratio saturate first. Each possible number of saturated sources
    implies a rate of words per unit weight for the rest, and the correct rate is the maximum of these.
    """
    cap = col("source_size") * max_epochs
    weight = col("weight")
    total_size, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    words_per_weight = 0.0
    if total_weight:
        ranked = with_exclusive_prefix_sums(
            sources.filter(weight > 0),
            [cap / weight, "pool"],
            {"given": cap, "gone": weight},
        )
        implied_rate = try_divide(
            budget * total_size - col("given"), total_weight - col("gone")
        )
        words_per_weight = ranked.agg(F.max(implied_rate)).first()[0]
    return sources.withColumn(
        "target",
        least(cap.cast("double"), coalesce(weight, lit(0.0)) * words_per_weight),
    )


def _invert_cumulative_demand(fraction: Column) -> Column:
    """Return the time when a source's demand reaches ``fraction`` of its target, by solving a quadratic between two knots."""
    weights, areas = col("weights"), col("areas")
    demand = fraction * array_max(areas)
    knot = F.size(F.filter(areas, lambda area: area < demand)) - 1
    remaining = demand - areas[knot]
    start_weight = weights[knot]
    slope = weights[knot + 1] - weights[knot]
    weight_at_root = sqrt(
        greatest(start_weight * start_weight + 2 * slope * remaining, lit(0.0))
    )
    return (knot + 2 * remaining / (start_weight + weight_at_root)) / (
        F.size(weights) - 1
    )


def _with_size_and_shuffle_key(
    docs: DataFrame, passthrough: Column, seed: int
) -> DataFrame:
    """Compute each document's word count (``size``) and the hash that orders it within its source (``turn``)."""
    shuffle_key = xxhash64(lit(seed), "doc_id", "text")
    return docs.select(
        passthrough,
        _source_join_key(),
        word_count().alias("size"),
        shuffle_key.alias("turn"),
    )


def _plan_positions(
    df: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    # Split each source into range buckets by the top bits of the hash, so no task processes a whole source.
    bucket_bits = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 2
    )
    df = df.withColumn("stretch", shiftright("turn", 64 - bucket_bits))
    bucket_keys = ["pool", "stretch"]

    bucket_sizes = materialise(
        df.groupBy(*bucket_keys).agg(F.sum("size").alias("size"))
    )
    source_sizes = bucket_sizes.groupBy("pool").agg(F.sum("size").alias("source_size"))
    sources = _with_targets(
        materialise(source_sizes.join(_integrate_schedules(schedules), "pool", "left")),
        budget,
        max_epochs,
    )
    bucket_offsets = bucket_sizes.select(
        *bucket_keys, exclusive_prefix_sum("size", ["pool"], ["stretch"]).alias("start")
    ).join(sources, "pool")

    size, target = col("size"), col("target")
    midpoints = array(
        *[col("middle") + epoch * col("source_size") for epoch in range(max_epochs)]
    )
    selected_midpoints = F.filter(
        midpoints, lambda midpoint: (midpoint < target) & (size > 0)
    )
    return (
        df.join(bucket_offsets, bucket_keys)
        .withColumn(
            "middle",
            col("start") + exclusive_prefix_sum(size, bucket_keys, ["turn"]) + size / 2,
        )
        .withColumn(
            "positions",
            transform(
                selected_midpoints,
                lambda midpoint: _invert_cumulative_demand(midpoint / target),
            ),
        )
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``size`` in words, its source's ``source_size`` and ``target``, and its training ``positions``.

    ``schedules`` has ``source`` and ``weights`` columns. The mix contains ``budget`` times the corpus word
    count, with each source capped at ``max_epochs`` times its own. Each source is cycled through in a
    fixed random order, and a document is selected whenever its midpoint falls within the target, so a
    source deviates from its target by at most half a document.

    Null is treated as a source of its own. Sources without a schedule and texts without words get no positions.
    Null and negative weights count as zero. Duplicate rows are separate documents, and long texts are never
    truncated. Empty input returns no rows. Output columns replace any ``keep`` columns with the same name.
    """
    sized_docs = materialise(
        _with_size_and_shuffle_key(
            docs, pack_passthrough_columns(keep, _PLAN_COLS), seed
        )
    )
    return _plan_positions(sized_docs, schedules, budget, max_epochs).select(
        "carried.*", *_PLAN_COLS
    )


def mix_sources(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row once per position assigned by `plan_curriculum`, range-sorted into training order."""
    # Computing word counts twice avoids materialising a copy of the texts in shared storage.
    plan = _plan_positions(
        _with_size_and_shuffle_key(docs, pack_passthrough_columns(docs.columns), seed),
        schedules,
        budget,
        max_epochs,
    )
    exploded = plan.select("carried", "turn", explode("positions").alias("position"))
    return exploded.orderBy("position", "turn").select("carried.*")


def with_training_step(
    mixed: DataFrame, keep: Sequence[str] = ("doc_id", "text")
) -> DataFrame:
    """Add a consecutive, zero-based training ``step`` to a mix that was written out and read back.

    Spark does not guarantee file read order, so the order is recovered from file names and block offsets.
    """
    file_split = struct(
        input_file_name(), input_file_block_start(), spark_partition_id()
    ).alias("piece")
    rows = mixed.select(
        pack_passthrough_columns(keep, ["step"]),
        file_split,
        monotonically_increasing_id().alias("row"),
    )
    split_stats = rows.groupBy("piece").agg(
        F.min("row").alias("first_row"), count("*").alias("count")
    )
    split_offsets = with_exclusive_prefix_sums(
        split_stats, ["piece"], {"start": col("count")}
    )
    step = col("start") + col("row") - col("first_row")
    rows, split_offsets = (
        df.withColumn("piece", xxhash64("piece")) for df in (rows, split_offsets)
    )
    return join_lookup(rows, split_offsets, ["piece"]).select(
        "carried.*", step.alias("step")
    )
