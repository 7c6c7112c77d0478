"""Run a job's outputs as checkpointed streaming queries and propagate their failures."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from crossquote.session import STATE_SETTINGS, cached, overridden
from crossquote.sources.datasets import batch_label
from crossquote.sources.store import Store
from crossquote.streaming.progress import ProgressLogger

# A live job writes at most one commit per output in each trigger interval.
LIVE_TRIGGER_INTERVAL = "5 seconds"

_POLL_SECONDS = 0.5

# An idle query without a trigger would otherwise list its input a hundred times a second.
_IDLE_SETTINGS = {"spark.sql.streaming.pollingDelay": "100ms"}


@dataclass(frozen=True)
class StreamOutput:
    """The definition of a streaming query and its ``foreachBatch`` sink.

    ``write`` receives each micro-batch of ``rows`` with a label that is stable when the batch is replayed
    after a failure. By default, batches are cached first and empty ones are skipped, so the query's
    state is updated exactly once even if ``write`` reads a batch twice or not at all.
    Set ``cache`` to false if the query is stateless or ``write`` reads each batch exactly once.
    """

    name: str
    rows: DataFrame
    write: Callable[[DataFrame, str], object]
    mode: str = "append"
    cache: bool = True
    settings: Mapping[str, str] = field(default_factory=dict)


@contextmanager
def running(
    outputs: Sequence[StreamOutput], store: Store, **trigger: str | bool
) -> Iterator[list[StreamingQuery]]:
    """Start all ``outputs`` from their checkpoints and stop them when the context exits."""
    with ExitStack() as stack:
        queries = []
        for output in outputs:
            queries.append(_start_query(output, store, trigger))
            stack.callback(queries[-1].stop)
        yield queries


def run(
    outputs: Sequence[StreamOutput], store: Store, backlog_only: bool = True
) -> None:
    """Run ``outputs`` until the backlog is processed, or indefinitely. On any failure, stop them all and raise."""
    trigger = (
        {"availableNow": True}
        if backlog_only
        else {"processingTime": LIVE_TRIGGER_INTERVAL}
    )
    with running(outputs, store, **trigger) as queries:
        progress_loggers = [ProgressLogger(query) for query in queries]
        while queries:
            queries = [
                query for query in queries if not query.awaitTermination(_POLL_SECONDS)
            ]
            for progress_logger in progress_loggers:
                progress_logger.catch_up()


def _start_query(
    output: StreamOutput, store: Store, trigger: Mapping[str, str | bool]
) -> StreamingQuery:
    writer = (
        output.rows.writeStream.queryName(f"{output.name} in {store.root}")
        .outputMode(output.mode)
        .option("checkpointLocation", store.progress(output.name))
        .foreachBatch(partial(_write_batch, output))
    )
    state_settings = {
        name: store.spark.conf.get(name, value)
        for name, value in STATE_SETTINGS.items()
    }
    with overridden(
        store.spark, {**state_settings, **_IDLE_SETTINGS, **output.settings}
    ):
        return (writer.trigger(**trigger) if trigger else writer).start()


def _write_batch(output: StreamOutput, rows: DataFrame, number: int) -> None:
    spark = rows.sparkSession
    # The query ID is unique to the checkpoint, so labels from a new checkpoint never collide with old ones.
    label = batch_label(
        spark.sparkContext.getLocalProperty("sql.streaming.queryId"), number
    )
    # Stateful queries disable adaptive query execution (AQE), but the downstream batch operations need it.
    with overridden(spark, {"spark.sql.adaptive.enabled": "true"}):
        if not output.cache:
            output.write(rows, label)
            return
        # A batch's output ordering can reference missing columns, which breaks caching in Spark 4.1.
        # Any projection that the optimiser can't remove clears the stale ordering.
        with cached(rows.withColumn("_projected", lit(True))) as (cached_df, row_count):
            if row_count:
                output.write(cached_df.drop("_projected"), label)
