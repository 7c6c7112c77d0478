"""Message topics backed by Kafka or a Parquet directory. Both expose the same schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
)

from crossquote.sources.datasets import Commit, Dataset
from crossquote.sources.inputs import (
    FILE_TRIGGER_LIMITS,
    KAFKA_TRIGGER_LIMITS,
    MESSAGE_SCHEMA,
)


class FolderTopic:
    """A Parquet-backed topic. Each labelled batch of messages is published atomically and exactly once."""

    def __init__(self, spark: SparkSession, path: str):
        self._dataset = Dataset(spark, path, MESSAGE_SCHEMA)

    def publish(self, messages: DataFrame, label: str) -> None:
        """Append ``messages``, unless ``label`` was already published.

        If ``message_id`` is missing, generate unique IDs that exceed all earlier IDs and increase within each task.
        """
        if "message_id" not in messages.columns:
            # The low 33 bits hold the row number within the partition. Shift it to leave 20 bits for the partition ID.
            id_offset = (
                shiftleft(monotonically_increasing_id() % 2**33, 20)
                + spark_partition_id()
            )
            messages = messages.withColumn(
                "message_id", self._last_id() + 1 + id_offset
            )
        self._dataset.append(messages, label)

    def _last_id(self) -> int:
        for version in range(self._dataset.version(), 0, -1):
            max_id = (
                self._dataset.read_commit(Commit(version, 0))
                .agg(F.max("message_id"))
                .first()[0]
            )
            if max_id is not None:
                return max_id
        return 0

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return self._dataset.read()

    def subscribe(self, limit_batch_size: bool = False) -> DataFrame:
        """Stream from the earliest message. A backlog is read as one batch unless ``limit_batch_size`` is set."""
        return self._dataset.stream(**(FILE_TRIGGER_LIMITS if limit_batch_size else {}))


class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires the ``spark-sql-kafka-0-10`` package.

    Messages with the same key share a Kafka partition, so the offset orders them and serves as ``message_id``.
    """

    def __init__(self, spark: SparkSession, bootstrap_servers: str, name: str):
        self._spark = spark
        self.read_options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            "subscribe": name,
            "startingOffsets": "earliest",
        }
        self.write_options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            "topic": name,
        }

    def publish(self, messages: DataFrame, label: str) -> None:
        """Publish ``messages`` to Kafka. ``label`` is ignored."""
        self.to_records(messages).write.format("kafka").options(
            **self.write_options
        ).save()

    def read(self) -> DataFrame:
        """Read all messages that the topic still retains."""
        return self.from_records(
            self._spark.read.format("kafka").options(**self.read_options).load()
        )

    def subscribe(self, limit_batch_size: bool = False) -> DataFrame:
        """Stream from the earliest message. A backlog is read as one batch unless ``limit_batch_size`` is set."""
        options = {
            **self.read_options,
            **(KAFKA_TRIGGER_LIMITS if limit_batch_size else {}),
        }
        return self.from_records(
            self._spark.readStream.format("kafka").options(**options).load()
        )

    @staticmethod
    def to_records(messages: DataFrame) -> DataFrame:
        """Convert messages to the Kafka sink's key/value schema."""
        return messages.select(
            col("msg_key").cast("binary").alias("key"),
            col("msg_value").cast("binary").alias("value"),
        )

    @staticmethod
    def from_records(records: DataFrame) -> DataFrame:
        """Convert Kafka source records to the message schema."""
        return records.select(
            col("offset").alias("message_id"),
            lit(None).cast("int").alias("part_no"),
            col("timestamp").alias("received_at"),
            col("key").alias("msg_key"),
            col("value").alias("msg_value"),
        )
