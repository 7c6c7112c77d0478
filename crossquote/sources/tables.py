"""Merge-on-read keyed tables on plain Parquet: upserts are appended, and reads deduplicate by key."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crossquote.functions.times import MICROSECOND, utc_day
from crossquote.operators.relational import latest_by_key
from crossquote.sources.datasets import VERSION, Commit, Dataset, Partitions

_DAY_COLUMN = "day"


@dataclass(frozen=True)
class TableSpec:
    """Schema, key and storage layout of a keyed table.

    Files are sorted by ``key`` and, if ``time`` names a key column, partitioned by its UTC day.
    Deduplication keeps the row with the highest ``order`` for each key. The default is
    last-write-wins, which requires keys to be unique within each write.

    ``fed_in_time_order`` indicates that upserts come directly from a topic or an archive. Each task
    then covers only a day or two and writes its rows without a shuffle.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    time: str | None = None
    order: tuple[str, ...] = (VERSION,)
    fed_in_time_order: bool = False


class KeyedTable:
    """A table with one row per key. Supports one writer at a time, though `compact` may run concurrently.

    The optional ``forward`` callback receives the rows of every upsert and replacement, one per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        forward: Callable[[DataFrame], None] | None = None,
    ):
        self.spec = spec
        self._forward = forward
        if spec.time:
            self.dataset = Dataset(
                spark,
                path,
                f"{spec.schema}, {_DAY_COLUMN} date",
                partition_by=_DAY_COLUMN,
            )
        else:
            self.dataset = Dataset(spark, path, spec.schema)

    def upsert(self, df: DataFrame, label: str) -> Commit:
        """Upsert ``df`` without reading the table. Idempotent per ``label``."""
        sorted_df = (
            self._as_they_come(df)
            if self.spec.fed_in_time_order
            else self._clustered(df)
        )
        return self._forwarded(self.dataset.append(sorted_df, label))

    def absorb(self, df: DataFrame, label: str) -> Commit:
        """Upsert a micro-batch and compact commits as they accumulate to keep reads fast."""
        commit = self.dataset.absorb(self._as_they_come(df), label, self._merged)
        return self._forwarded(commit)

    def replace(self, df: DataFrame, label: str | None = None) -> Commit:
        """Replace the entire table with ``df``, which must have unique keys. Idempotent per ``label``."""
        return self._forwarded(self.dataset.replace(self._clustered(df), label))

    def compact(self) -> None:
        """Deduplicate and rewrite the partitions that received upserts since the last compaction.

        The old files stay live until the new ones are committed, and concurrent upserts
        are applied on top of the result.
        """
        partitions = self.dataset.partitions()
        to_compact = {
            name: commits
            for name, commits in partitions.items()
            if len(commits) > 1 or not commits[0].level
        }
        if to_compact:
            self.dataset.rewrite(
                self._merged(self.dataset.scan(to_compact)), to_compact
            )

    def rewrite(
        self, days: Collection[date], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Atomically rewrite the rows of ``days`` using ``transform``, which must return one row per key.

        Use this to delete rows. Changes are not passed to ``forward``.
        """
        if days:
            partitions = _filter_partitions_by_day(self.dataset.partitions(), days)
            self.dataset.rewrite(
                self._clustered(transform(self._current(partitions))), partitions
            )

    def days(self) -> list[date]:
        """Return the UTC days that contain data."""
        return sorted(
            date.fromisoformat(name.removeprefix(f"{_DAY_COLUMN}="))
            for name in self.dataset.partitions()
        )

    def days_changed_since(self, version: int) -> set[str]:
        """Return the UTC days modified after ``version``, as strings because `date` can't represent every year."""
        previous = self.dataset.partitions(version)
        current = self.dataset.partitions()
        return {
            name.removeprefix(f"{_DAY_COLUMN}=")
            for name in {*previous, *current}
            if previous.get(name) != current.get(name)
        }

    def read(
        self, days: Collection[date | str] | None = None, as_of: int | None = None
    ) -> DataFrame:
        """Read the table, or only the given UTC days, at version ``as_of``, defaulting to the latest.

        Only partitions that may have duplicate keys are shuffled. Filters on key columns are pushed down to Parquet.
        """
        partitions = self.dataset.partitions(as_of)
        return self._current(
            partitions if days is None else _filter_partitions_by_day(partitions, days)
        )

    def read_period(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read the rows in ``[start, end)``, pruning other day partitions. Naive datetimes are treated as UTC."""
        start, end = (
            bound and bound.replace(tzinfo=bound.tzinfo or UTC).astimezone(UTC)
            for bound in (start, end)
        )
        first_day = start.date() if start else date.min
        last_day = (end - MICROSECOND).date() if end else date.max
        df = self.read(
            [day for day in self.days() if first_day <= day <= last_day]
            if start or end
            else None
        )
        df = df.filter(col(self.spec.time) >= start) if start else df
        return df.filter(col(self.spec.time) < end) if end else df

    def stored_rows(self) -> DataFrame:
        """Read all rows in live commits with their ``version``, without deduplicating."""
        return self.dataset.scan(self.dataset.partitions()).drop(_DAY_COLUMN)

    def written_by(self, commit: Commit) -> DataFrame:
        """Read the rows written by ``commit``."""
        return self.dataset.read_commit(commit).drop(_DAY_COLUMN)

    def _current(self, partitions: Partitions) -> DataFrame:
        to_deduplicate = {
            name: commits
            for name, commits in partitions.items()
            if self._may_repeat_keys(commits)
        }
        already_unique = {
            name: commits
            for name, commits in partitions.items()
            if name not in to_deduplicate
        }
        df = (
            self._winners(self.dataset.scan(to_deduplicate))
            if to_deduplicate
            else self.dataset.scan(already_unique)
        )
        if to_deduplicate and already_unique:
            df = df.unionByName(self.dataset.scan(already_unique))
        return df.drop(_DAY_COLUMN, VERSION)

    def _may_repeat_keys(self, commits: Sequence[Commit]) -> bool:
        return len(commits) > 1 or (
            commits[0].level == 0 and self.spec.order != (VERSION,)
        )

    def _winners(self, stored_df: DataFrame) -> DataFrame:
        return latest_by_key(stored_df, self.spec.key, self.spec.order)

    def _merged(self, stored_df: DataFrame) -> DataFrame:
        return self._clustered(self._winners(stored_df))

    def _forwarded(self, commit: Commit) -> Commit:
        """Forward the commit's rows unless a newer write exists. Retries are resent in case forwarding failed."""
        if self._forward and commit.version == self.dataset.last_delivery():
            df = self.written_by(commit)
            order_cols = [name for name in self.spec.order if name != VERSION]
            self._forward(
                latest_by_key(df, self.spec.key, order_cols) if order_cols else df
            )
        return commit

    def _with_partition(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        return (
            (df.withColumn(_DAY_COLUMN, utc_day(self.spec.time)), [_DAY_COLUMN])
            if self.spec.time
            else (df, [])
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Range-partition and sort by key so that a filter on the trading pair skips most files."""
        df, partition_cols = self._with_partition(df)
        return df.repartitionByRange(
            *partition_cols, *self.spec.key
        ).sortWithinPartitions(*partition_cols, *self.spec.key)

    def _as_they_come(self, df: DataFrame) -> DataFrame:
        """Sort within partitions for a single-pass write. Rebalancing splits skewed days and coalesces small ones."""
        df, partition_cols = self._with_partition(df)
        if not self.spec.fed_in_time_order:
            df = df.hint("rebalance", *partition_cols)
        return df.sortWithinPartitions(*partition_cols, *self.spec.key)


def _filter_partitions_by_day(
    partitions: Partitions, days: Collection[date | str]
) -> Partitions:
    return {
        name: partitions[name]
        for name in partitions.keys() & {f"{_DAY_COLUMN}={day}" for day in days}
    }
