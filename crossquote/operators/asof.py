"""A single-shuffle as-of join whose cost is independent of the event density on either side."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    last,
    lit,
    pmod,
    sequence,
    stack,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from crossquote.functions.times import to_micros, window_number
from crossquote.operators.relational import join_lookup

MAX_SLICE_ROWS = 500_000


def asof_join(
    rows: DataFrame,
    marks: DataFrame,
    keys: Sequence[str],
    time: str,
    fields: Sequence[str],
    max_age: timedelta,
    row_id: str,
    max_slice_rows: int = MAX_SLICE_ROWS,
) -> DataFrame:
    """Add a ``latest`` struct with the most recent record in ``marks`` at or before each row, within ``max_age``.

    The struct contains ``time`` and ``fields``, and is null if there is no match. Timestamp ties are
    broken by the greatest ``fields``.

    Both sides are unioned and sorted within time slices of length ``max_age``. A slice has at most one
    mark per microsecond, plus the last mark of the previous slice. Skewed slices with more than
    ``max_slice_rows`` rows are salted by ``row_id``, and their marks are replicated to every salt value.
    """
    slice_keys = [*keys, "_slice"]
    sliced_rows = rows.withColumn("_slice", window_number(time, max_age))
    skewed_slices = (
        sliced_rows.groupBy(*slice_keys)
        .agg(ceil(count("*") / max_slice_rows).alias("_parts"))
        .filter("_parts > 1")
    )
    candidates = _build_asof_candidates(marks, keys, time, fields, max_age)

    is_left_row = col("_mark").isNull()
    num_salts = coalesce("_parts", lit(1))
    salts = when(is_left_row, array(pmod(xxhash64(row_id), num_salts))).otherwise(
        sequence(lit(0), num_salts - 1)
    )
    running_window = (
        Window.partitionBy(*slice_keys, "_salt")
        .orderBy(time, is_left_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    age = unix_micros(time) - unix_micros(col("latest")[time])
    return (
        join_lookup(
            sliced_rows.unionByName(candidates, allowMissingColumns=True),
            skewed_slices,
            slice_keys,
            "left",
        )
        .withColumn("_salt", explode(salts))
        .withColumn("latest", last("_mark", ignorenulls=True).over(running_window))
        .filter(is_left_row)
        .select(
            *rows.columns,
            when(age <= to_micros(max_age), col("latest")).alias("latest"),
        )
    )


def _build_asof_candidates(
    marks: DataFrame,
    keys: Sequence[str],
    time: str,
    fields: Sequence[str],
    max_age: timedelta,
) -> DataFrame:
    """Deduplicate marks per key and timestamp, and copy each slice's latest ``_mark`` into the next slice."""
    current_slice = window_number(time, max_age)
    slice_assignments = stack(
        lit(2), current_slice, time, current_slice + 1, lit(None)
    ).alias("_slice", "_instant")
    return (
        marks.select(*keys, slice_assignments, struct(time, *fields).alias("_mark"))
        .groupBy(*keys, "_slice", "_instant")
        .agg(F.max("_mark").alias("_mark"))
        .select(*keys, "_slice", "_mark", col("_mark")[time].alias(time))
    )
