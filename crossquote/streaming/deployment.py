"""Named streaming jobs, configured with a deployment's inputs and topics."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from functools import partial

from crossquote.functions.numbers import PRICE_TOLERANCE
from crossquote.maintenance.catalogue import build_full_catalogue
from crossquote.operators.feeds import CATALOGUE_FEEDS, FEEDS
from crossquote.session import materialise_with_stats
from crossquote.sources.inputs import read_symbol_files, stream_input
from crossquote.sources.layout import AVERAGE_TOPIC, TRADE_TOPIC
from crossquote.sources.store import Store
from crossquote.streaming import averaging, monitors, subtraction
from crossquote.streaming.ingest import ingest_job
from crossquote.streaming.runner import StreamOutput, run

# Data flow: feeds -> trade topic -> trades and averages -> average topic -> diffs.
MAIN_PIPELINE_JOBS = ("ingest", "averages", "spreads")

JOB_NAMES = (
    *MAIN_PIPELINE_JOBS,
    "direct_spreads",
    "revised_averages",
    "unique_trades",
    "alerts",
    "sliding_vwaps",
    "price_board",
    "bursts",
    "matches",
)

# Mutually exclusive jobs by target table: each table supports only one writer.
_TABLE_WRITERS = {
    "averages": {"averages", "direct_spreads", "revised_averages"},
    "diffs": {"spreads", "direct_spreads"},
}


@dataclass(frozen=True)
class Deployment:
    """The store, input directory and job configuration of a deployment.

    ``delay`` is how long a window accepts late data after it ends. See `ingest_job` for the last two fields.
    """

    store: Store
    data_dir: str
    feeds: Sequence[str] = FEEDS
    delay: timedelta = averaging.ALLOWED_DELAY
    aliases: Mapping[str, str] = field(default_factory=dict)
    max_clock_lead: timedelta | None = None

    def run(
        self, jobs: Sequence[str] = MAIN_PIPELINE_JOBS, backlog_only: bool = True
    ) -> None:
        """Run the named ``jobs`` in this Spark application.

        The jobs first process their backlogs sequentially, so each sees all of its input at once and
        data that accumulated during downtime is not treated as late. Unless ``backlog_only`` is set,
        they then run concurrently until one fails.
        """
        for table, writers in _TABLE_WRITERS.items():
            if len(conflicting_jobs := writers.intersection(jobs)) > 1:
                raise ValueError(
                    f"Only one of {', '.join(sorted(conflicting_jobs))} can write the {table} table."
                )
        stages = [self.outputs(job) for job in jobs]
        for outputs in stages:
            run(outputs, self.store)
        if not backlog_only:
            run(
                [output for outputs in stages for output in outputs],
                self.store,
                backlog_only=False,
            )

    def outputs(self, job: str) -> list[StreamOutput]:
        """Build the streaming outputs for a job in `JOB_NAMES` without starting them."""
        store, delay = self.store, self.delay
        trades = store.topic(TRADE_TOPIC).subscribe
        averages = store.topic(AVERAGE_TOPIC).subscribe
        archive = partial(stream_input, store.spark, self.data_dir, "trades")
        match job:
            case "ingest":
                return self._ingest()
            case "averages":
                return averaging.averaging_job(
                    trades(), store, delay, portions=trades(in_portions=True)
                )
            case "spreads":
                return subtraction.spread_job(
                    averages(), store, tolerance=PRICE_TOLERANCE, delay=delay
                )
            case "direct_spreads":
                return averaging.direct_spread_job(trades(), store, delay)
            case "revised_averages":
                return averaging.revising_job(trades(in_portions=True), store)
            case "unique_trades":
                return averaging.deduplicating_job(trades(), store)
            case "alerts":
                return subtraction.alert_job(averages(), store, delay=delay)
            case "sliding_vwaps":
                return monitors.sliding_vwap_job(archive(), store, delay=delay)
            case "price_board":
                return monitors.price_board_job(archive(in_portions=True), store)
            case "bursts":
                return monitors.burst_job(archive(), store, delay=delay)
            case "matches":
                return monitors.matching_job(archive(), store, delay=delay)
        raise ValueError(f"Unknown job {job!r}; choose from {', '.join(JOB_NAMES)}.")

    def _ingest(self) -> list[StreamOutput]:
        spark, symbols = self.store.spark, None
        if set(self.feeds) & set(CATALOGUE_FEEDS):
            symbols = materialise_with_stats(
                build_full_catalogue(
                    read_symbol_files(spark, self.data_dir), self.store
                )
            )
        frames = {
            feed: stream_input(spark, self.data_dir, f"{feed}_frames", in_portions=True)
            for feed in self.feeds
        }
        return ingest_job(
            frames, self.store, symbols, self.aliases, self.max_clock_lead
        )
