"""Log streaming query progress, especially late rows that the watermark would otherwise drop silently."""

import logging

from pyspark.sql.streaming import StreamingQuery

_log = logging.getLogger(__name__)


class ProgressLogger:
    """Log each completed micro-batch of a query once. Spark is only polled when INFO logging is enabled."""

    def __init__(self, query: StreamingQuery):
        self._query = query
        self._latest_timestamp = ""

    def catch_up(self) -> None:
        """Log the batches that finished since the last call."""
        last_progress = (
            self._query.lastProgress if _log.isEnabledFor(logging.INFO) else None
        )
        if last_progress is None or last_progress.timestamp == self._latest_timestamp:
            return
        for progress in self._query.recentProgress:
            if progress.timestamp <= self._latest_timestamp:
                continue
            self._latest_timestamp = progress.timestamp
            if progress.numInputRows:
                _log.info(
                    "Batch %d of %s read %d rows.",
                    progress.batchId,
                    progress.name,
                    progress.numInputRows,
                )
            if dropped_count := sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            ):
                _log.warning(
                    "Batch %d of %s dropped the late rows of %d groups.",
                    progress.batchId,
                    progress.name,
                    dropped_count,
                )
