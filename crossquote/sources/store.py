"""The store: one root directory for a deployment's tables, topics, quarantine datasets and streaming checkpoints."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession

from crossquote.session import new_scratch_folder
from crossquote.sources.datasets import Dataset
from crossquote.sources.layout import DatasetSpec
from crossquote.sources.mirror import MIRRORED_COLUMNS, Mirror
from crossquote.sources.tables import KeyedTable, TableSpec
from crossquote.sources.topics import FolderTopic, KafkaTopic


@dataclass(frozen=True)
class Store:
    """Factory for a deployment's tables, datasets and topics.

    Topics use Kafka if ``kafka_servers`` is set. Trades, averages and diffs are replicated to ``mirror``, if set.
    """

    spark: SparkSession
    root: str
    kafka_servers: str | None = None
    mirror: Mirror | None = None

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> "Store":
        """Open the store at ``root``, or a new, empty store in the shared checkpoint directory."""
        return cls(spark, root or new_scratch_folder(spark))

    def table(self, spec: TableSpec) -> KeyedTable:
        """Return the keyed table for ``spec``."""
        write_to_mirror = (
            partial(self.mirror.write, spec.name)
            if self.mirror and spec.name in MIRRORED_COLUMNS
            else None
        )
        return KeyedTable(
            self.spark, f"{self.root}/tables/{spec.name}", spec, write_to_mirror
        )

    def dataset(self, spec: DatasetSpec) -> Dataset:
        """Return the dataset for ``spec``."""
        return Dataset(
            self.spark, f"{self.root}/{spec.name}", spec.schema, spec.partition_by
        )

    def topic(self, name: str) -> FolderTopic | KafkaTopic:
        """Return the topic with the given name."""
        if self.kafka_servers:
            return KafkaTopic(self.spark, self.kafka_servers, name)
        return FolderTopic(self.spark, f"{self.root}/topics/{name}")

    def progress(self, output_name: str) -> str:
        """Return the checkpoint location of a streaming output."""
        return f"{self.root}/progress/{output_name}"
