"""Optional replication of the three serving tables to a database that a front end can query directly."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

_PAIR_COLUMN_MAP = {"base": "base", "quote": "quote"}

# Maps store column names to database column names for each mirrored table.
MIRRORED_COLUMNS = {
    "trades": {
        **_PAIR_COLUMN_MAP,
        "trade_time": "time",
        "venue": "exchange",
        "price": "price",
        "quantity": "quantity",
    },
    "averages": {
        **_PAIR_COLUMN_MAP,
        "window_start": "start",
        "venue": "exchange",
        "price": "price",
    },
    "diffs": {
        **_PAIR_COLUMN_MAP,
        "window_start": "start",
        "venue_pair": "exchanges",
        "diff": "diff",
    },
}


@dataclass(frozen=True)
class Mirror:
    """A Spark data source that treats appends as upserts by key, making batch writes idempotent.

    The ``{table}`` placeholder in an option value is replaced with the table name.
    """

    source: str
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def cassandra(cls, keyspace: str) -> "Mirror":
        """Mirror to a Cassandra keyspace. Requires the Spark connector and ``spark.cassandra.connection.host``."""
        return cls(
            "org.apache.spark.sql.cassandra", {"keyspace": keyspace, "table": "{table}"}
        )

    def write(self, table: str, df: DataFrame) -> None:
        """Upsert ``df`` into one of the `MIRRORED_COLUMNS` tables."""
        columns = [
            col(name).alias(target) for name, target in MIRRORED_COLUMNS[table].items()
        ]
        options = {
            name: value.replace("{table}", table)
            for name, value in self.options.items()
        }
        df.select(*columns).write.save(format=self.source, mode="append", **options)
