"""Replay recorded rows through a streaming job in their original arrival order."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from crossquote.operators.deliveries import split_by_id_range
from crossquote.sources.datasets import batch_label
from crossquote.sources.inputs import FILE_TRIGGER_LIMITS
from crossquote.sources.layout import DatasetSpec
from crossquote.sources.store import Store
from crossquote.streaming.runner import StreamOutput, run, running

Job = Callable[[DataFrame, Store], Sequence[StreamOutput]]


class Replay:
    """Run a streaming job against a staging dataset to which input batches are appended one at a time.

    If ``with_portions`` is set, the job also receives ``portions``, a rate-limited stream of that dataset.
    """

    def __init__(
        self, job: Job, schema: StructType, store: Store, with_portions: bool = False
    ):
        self._store = store
        self._inbox = store.dataset(
            DatasetSpec("topics/replay", schema.toNullable().toDDL())
        )
        job_kwargs = (
            {"portions": self._inbox.stream(**FILE_TRIGGER_LIMITS)}
            if with_portions
            else {}
        )
        self._outputs = job(self._inbox.stream(), store, **job_kwargs)

    def resume(self, *batches: DataFrame) -> None:
        """Append ``batches``, resume the job from its checkpoint and stop once the backlog is processed."""
        for batch_df in batches:
            self._deliver(batch_df)
        run(self._outputs, self._store)

    def play(
        self, *batches: DataFrame, after_each: Callable[[], object] = lambda: None
    ) -> None:
        """Append ``batches`` one at a time while the job runs, processing each as a separate micro-batch."""
        with running(self._outputs, self._store) as queries:
            for batch_df in batches:
                self._deliver(batch_df)
                for query in queries:
                    query.processAllAvailable()
                after_each()

    def _deliver(self, batch_df: DataFrame) -> None:
        self._inbox.append(batch_df, batch_label("delivery", self._inbox.version()))


def replay_in_batches(
    job: Job, df: DataFrame, id_col: str, num_batches: int, store: Store
) -> None:
    """Split ``df`` into ``num_batches`` ranges of ``id_col`` and replay them through ``job`` in order."""
    Replay(job, df.schema, store).play(*split_by_id_range(df, id_col, num_batches))
