"""Generic DataFrame transformations shared by the other operators."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, max_by, struct, when

from crossquote.session import materialise_with_stats


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns without downstream filters re-evaluating them.

    Predicate pushdown otherwise inlines a column's expression into each filter on it, parsing the
    same text several times. Spark never pushes a filter on a generator's output below the generator.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.withColumns(columns).select(
        *passthrough_cols, inline(array(struct(*columns)))
    )


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check that is false or null, or null if all pass."""
    return coalesce(
        *[when(~condition.eqNullSafe(True), name) for name, condition in checks.items()]
    )


def filter_accepted(rows: DataFrame) -> DataFrame:
    """Return the rows with a null ``reject_reason``, dropping that column."""
    return rows.filter(col("reject_reason").isNull()).drop("reject_reason")


def filter_rejected(rows: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``reject_reason``."""
    return rows.filter(col("reject_reason").isNotNull())


def latest_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the highest ``order_by`` values.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [
        *order_by,
        *[name for name in rows.columns if name not in (*keys, *order_by)],
    ]
    if len(order_by) == 1:
        # Avoiding a struct lets Spark use hash aggregation instead of sort aggregation for numeric columns.
        agg_exprs = [max_by(name, order_by[0]).alias(name) for name in value_cols]
    else:
        agg_exprs = [
            F.max(struct(*value_cols))[name].alias(name) for name in value_cols
        ]
    return rows.groupBy(*keys).agg(*agg_exprs).select(*rows.columns)


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number in ``place``.

    Each task applies the limit before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= limit)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a ``lookup`` table with few rows per key.

    The lookup is materialised with statistics, so Spark broadcasts it if it is below the session's
    threshold. Otherwise adaptive query execution splits skewed partitions, but only if both sides are
    shuffled for the join and no downstream step relies on their partitioning. To meet those conditions,
    the lookup's lineage is truncated and the output join keys are rebuilt as new expressions.
    """
    renamed_lookup = materialise_with_stats(lookup).withColumnsRenamed(
        {key: f"_{key}" for key in keys}
    )
    joined = rows.join(
        renamed_lookup, [col(key) == col(f"_{key}") for key in keys], how
    )
    return joined.withColumns({key: coalesce(key, f"_{key}") for key in keys}).drop(
        *[f"_{key}" for key in keys]
    )
