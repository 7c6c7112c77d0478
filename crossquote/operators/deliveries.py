"""Split a recorded table into batches to simulate incremental delivery. Each row belongs to exactly one batch."""

from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from crossquote.functions.times import MICROSECOND


def _get_arrival_range(df: DataFrame) -> list[int]:
    arrival_micros = unix_micros("received_at")
    return [
        bound or 0
        for bound in df.agg(F.min(arrival_micros), F.max(arrival_micros)).first()
    ]


def get_arrival_boundaries(df: DataFrame, num_batches: int) -> list[datetime]:
    """Return the end times of ``num_batches`` equal intervals covering the ``received_at`` range."""
    (first, last), epoch = _get_arrival_range(df), datetime.fromtimestamp(0, UTC)
    return [
        epoch + (first + (last - first) * i // num_batches) * MICROSECOND
        for i in range(1, num_batches + 1)
    ]


def split_by_arrival_time(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split rows into ``num_batches`` equal ``received_at`` intervals. Rows on a boundary go to the earlier batch."""
    arrival_time = col("received_at")
    boundaries = get_arrival_boundaries(df, num_batches)
    later_batches = [
        df.filter((arrival_time > start) & (arrival_time <= end))
        for start, end in pairwise(boundaries)
    ]
    return [df.filter(arrival_time <= boundaries[0]), *later_batches]


def split_at_midpoint(df: DataFrame) -> list[DataFrame]:
    """Split rows in two at the midpoint of the ``received_at`` range. The first batch includes the midpoint."""
    return split_by_arrival_time(df, 2)


def split_by_id_range(
    df: DataFrame, id_column: str, num_batches: int
) -> list[DataFrame]:
    """Split rows into ``num_batches`` contiguous, equal-width ``id_column`` ranges, which benefit from file skipping."""
    if num_batches < 1:
        raise ValueError("There must be at least one delivery.")
    min_id, max_id = (
        bound or 0 for bound in df.agg(F.min(id_column), F.max(id_column)).first()
    )
    boundaries = [
        min_id + (max_id + 1 - min_id) * i // num_batches
        for i in range(num_batches + 1)
    ]
    return [
        df.filter(col(id_column).between(start, end - 1))
        for start, end in pairwise(boundaries)
    ]
