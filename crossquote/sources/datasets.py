"""Parquet datasets with atomic, idempotent writes.

Each write goes to a staging directory that is then atomically renamed to ``commit=<version>``. That
directory holds a small manifest of all live commits, so reads and writes never have to inspect older
commits to find them. A write whose label is already committed is skipped, which makes it safe to
replay a micro-batch or delivery. Data is never overwritten or deleted: newer commits only supersede
older ones, and `Dataset.superseded` lists the obsolete directories.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce
from pyspark.sql.types import StructType

from crossquote.session import overridden
from crossquote.sources.filesystem import HadoopPath

VERSION = "version"

# Compaction threshold: this many same-level commits in a partition are merged into one at the next level.
FAN_IN = 6

_COMMIT, _MANIFEST = "commit", "_manifest.json"

# Holds one empty marker, named after a recent commit, where the search for the latest version starts.
_RECENT_VERSION_HINT = "_recent"

_WRITE_SETTINGS = {
    # Unlike Spark's default timestamp type, this one has statistics that enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The manifest already marks a write as complete.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


@dataclass(frozen=True, order=True)
class Commit:
    """A completed write. ``level`` is zero for an append and higher for a replacement or rewrite."""

    version: int
    level: int


# The commits to read, keyed by partition directory name. An unpartitioned dataset uses the single key "".
Partitions = Mapping[str, Sequence[Commit]]


def batch_label(stream_id: str, batch_id: int) -> str:
    """Return a micro-batch's label. Only a stream's last batch can be replayed, so only that label is retained."""
    return f"{stream_id}#{batch_id}"


@dataclass
class _Manifest:
    """Commit metadata. ``live`` stores each partition's commits as [first version, last version, level] ranges."""

    version: int = 0
    live: dict[str, list[list[int]]] = field(default_factory=dict)
    labels: dict[str, tuple[str, int, int]] = field(default_factory=dict)
    last_delivery: int = 0

    def partitions(self) -> Partitions:
        return {
            name: [
                Commit(version, level)
                for first, last, level in ranges
                for version in range(first, last + 1)
            ]
            for name, ranges in self.live.items()
        }

    def add(self, partition: str, commit: Commit) -> None:
        ranges = self.live.setdefault(partition, [])
        if ranges and ranges[-1][1:] == [commit.version - 1, commit.level]:
            ranges[-1][1] = commit.version
        else:
            ranges.append([commit.version, commit.version, commit.level])

    def hide(self, replaced: Partitions) -> None:
        partitions = self.partitions()
        for name, commits in replaced.items():
            if not set(commits) <= set(partitions.get(name, ())):
                raise OSError(
                    "Another write replaced the rows that were being rewritten."
                )
            del self.live[name]
            for commit in sorted(set(partitions[name]) - set(commits)):
                self.add(name, commit)


def _commit_folder_name(version: int) -> str:
    return f"{_COMMIT}={version:010d}"


class Dataset:
    """A directory of commits with a fixed schema, optionally partitioned by one column within each commit."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._versioned = StructType(list(self.schema)).add(VERSION, "long")
        self._partition_by = [partition_by] if partition_by else []
        self._location = HadoopPath(spark, path)

    def append(self, df: DataFrame, label: str) -> Commit:
        """Append ``df``, unless ``label`` is already committed."""
        return self.find(label) or self._write(
            _conform_to_schema(df, self.schema), 0, {}, label
        )

    def replace(self, df: DataFrame, label: str | None = None) -> Commit:
        """Replace the entire dataset with ``df``, unless ``label`` is already committed."""
        return (label and self.find(label)) or self._write(
            _conform_to_schema(df, self.schema), 1, None, label
        )

    def rewrite(self, df: DataFrame, replaced: Partitions) -> Commit:
        """Replace only the given commits with ``df``, preserving any existing ``version`` values."""
        level = 1 + max(
            (commit.level for commits in replaced.values() for commit in commits),
            default=0,
        )
        return self._write(_conform_to_schema(df, self._versioned), level, replaced)

    def absorb(
        self,
        df: DataFrame,
        label: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Commit:
        """Append a micro-batch and compact small commits to keep the number of live commits low.

        Each row is rewritten once per level, so write amplification is logarithmic in the number of writes.
        """
        commit = self.append(df, label)
        while to_compact := self._crowded():
            stored_df = self.scan(to_compact)
            self.rewrite(
                merge(stored_df) if merge else stored_df.hint("rebalance"), to_compact
            )
        return commit

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self.scan(self.partitions()).drop(VERSION)

    def read_commit(self, commit: Commit) -> DataFrame:
        """Read the rows written by ``commit``."""
        return self.scan(
            dict.fromkeys(
                self._partitions_in(_commit_folder_name(commit.version)), [commit]
            )
        ).drop(VERSION)

    def stream(self, **options: int) -> DataFrame:
        """Read the dataset from the beginning as a file stream with ``options``. The dataset must be append-only."""
        self._location.create_folder()
        return (
            self.spark.readStream.schema(self.schema)
            .options(**options)
            .parquet(self.path, recursiveFileLookup=True)
        )

    def scan(self, partitions: Partitions) -> DataFrame:
        """Read ``partitions`` with the ``version`` that added each row, without listing any other directory."""
        if not partitions:
            return _conform_to_schema(self.spark.range(0).drop("id"), self._versioned)
        paths = [
            f"{self.path}/{_commit_folder_name(commit.version)}/{name}"
            for name in partitions
            for commit in partitions[name]
        ]
        df = (
            self.spark.read.schema(self._versioned)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return df.select(
            *self.schema.names,
            coalesce(VERSION, F.col(_COMMIT).cast("long")).alias(VERSION),
        )

    def version(self) -> int:
        """Return the latest version, or zero before the first write."""
        version = max(self._versions_in(_RECENT_VERSION_HINT), default=0)
        while self._location.is_folder(_commit_folder_name(version + 1)):
            version += 1
        return version

    def last_delivery(self) -> int:
        """Return the latest version that is not a `rewrite`."""
        return self._manifest().last_delivery

    def find(self, label: str) -> Commit | None:
        """Return the commit written under ``label``, if any."""
        last_label, *commit_fields = self._manifest().labels.get(
            label.partition("#")[0], [None]
        )
        return Commit(*commit_fields) if last_label == label else None

    def partitions(self, as_of: int | None = None) -> Partitions:
        """Return each partition's live commits at version ``as_of``, defaulting to the latest."""
        return self._manifest(as_of).partitions()

    def superseded(self) -> list[str]:
        """List the directories that new readers and writers no longer need, for a retention job to remove."""
        hint_version = max(self._versions_in(_RECENT_VERSION_HINT), default=0)
        live = {
            (commit.version, name)
            for name, commits in self.partitions().items()
            for commit in commits
        }
        live_versions = {version for version, _ in live}
        obsolete_paths = []
        for version in (
            version for version in self._versions_in(".") if version < hint_version
        ):
            names = (
                self._partitions_in(_commit_folder_name(version))
                if version in live_versions
                else [""]
            )
            obsolete_paths += [
                f"{self.path}/{_commit_folder_name(version)}/{name}"
                for name in names
                if (version, name) not in live
            ]
        return sorted(obsolete_paths)

    def _manifest(self, version: int | None = None) -> _Manifest:
        version = self.version() if version is None else version
        return _Manifest(
            **json.loads(
                self._location.read_text(f"{_commit_folder_name(version)}/{_MANIFEST}")
                if version
                else "{}"
            )
        )

    def _crowded(self) -> Partitions:
        to_compact = {}
        for name, commits in self.partitions().items():
            level, count = Counter(commit.level for commit in commits).most_common(1)[0]
            if count >= FAN_IN:
                to_compact[name] = [
                    commit for commit in commits if commit.level == level
                ]
        return to_compact

    def _versions_in(self, folder: str) -> list[int]:
        return [
            int(name.partition("=")[2])
            for name in self._location.partition_names(_COMMIT, folder)
        ]

    def _partitions_in(self, folder: str) -> list[str]:
        return (
            self._location.partition_names(*self._partition_by, folder)
            if self._partition_by
            else [""]
        )

    def _write(
        self,
        df: DataFrame,
        level: int,
        replaced: Partitions | None,
        label: str | None = None,
    ) -> Commit:
        """Stage and commit ``df``, superseding the ``replaced`` commits, or all commits if that is None."""
        staging_dir = f"_staging-{uuid.uuid4().hex}"
        with overridden(df.sparkSession, _WRITE_SETTINGS):
            df.write.partitionBy(self._partition_by).parquet(
                f"{self.path}/{staging_dir}"
            )
        return self._commit(staging_dir, level, replaced, label)

    def _commit(
        self,
        staging_dir: str,
        level: int,
        replaced: Partitions | None,
        label: str | None,
    ) -> Commit:
        """Commit with optimistic concurrency: if another writer takes the next version, retry on top of it."""
        while True:
            manifest = self._manifest()
            manifest.version += 1
            commit = Commit(manifest.version, level)
            if replaced:
                manifest.hide(replaced)
            else:
                manifest.live, manifest.last_delivery = (
                    {} if replaced is None else manifest.live
                ), commit.version
            for name in self._partitions_in(staging_dir):
                manifest.add(name, commit)
            if label:
                manifest.labels[label.partition("#")[0]] = label, commit.version, level
            self._location.write_text(
                f"{staging_dir}/{_MANIFEST}", json.dumps(asdict(manifest))
            )
            if self._location.rename_child(
                staging_dir, _commit_folder_name(commit.version)
            ):
                break

        hint_path = f"{_RECENT_VERSION_HINT}/{_commit_folder_name(commit.version)}"
        if hint_versions := self._versions_in(_RECENT_VERSION_HINT):
            self._location.rename_child(
                f"{_RECENT_VERSION_HINT}/{_commit_folder_name(max(hint_versions))}",
                hint_path,
            )
        else:
            self._location.create_folder(hint_path)
        return commit


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``, dropping extra columns and filling missing ones with null."""
    quoted_cols = {name: f"`{name}`" for name in df.columns}
    casts = [
        f"CAST({quoted_cols.get(col.name, 'NULL')} AS {col.dataType.simpleString()}) AS `{col.name}`"
        for col in schema
    ]
    return df.selectExpr(*casts)
