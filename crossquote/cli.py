"""Command-line interface for running named queries and streaming jobs, and inspecting or compacting a store."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from crossquote.analytics.charts import build_chart_series, get_pair_history
from crossquote.functions.times import HOUR
from crossquote.operators.feeds import FEEDS
from crossquote.plans.registry import get_named_queries
from crossquote.session import build_session
from crossquote.sources.inputs import read_input
from crossquote.sources.layout import AVERAGES, DIFFS, JOB_STATES, TABLES
from crossquote.sources.mirror import Mirror
from crossquote.sources.store import Store
from crossquote.streaming.averaging import ALLOWED_DELAY
from crossquote.streaming.deployment import JOB_NAMES, Deployment


def list_queries(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def describe_query(arguments: argparse.Namespace) -> None:
    """Print a named query's description and options."""
    query = get_named_queries()[arguments.name]
    print(inspect.getdoc(query))
    for option in _get_query_options(query).values():
        print(f"  option {option}")


def run_query(arguments: argparse.Namespace) -> None:
    """Run a named query against a data directory."""
    query = get_named_queries()[arguments.name]
    options = _parse_query_options(query, dict(arguments.set))
    _deliver(query(_session_from_args(arguments), arguments.data, **options), arguments)


def run_jobs(arguments: argparse.Namespace) -> None:
    """Run streaming jobs from their checkpoints until one fails or the backlog is processed."""
    mirror = (
        Mirror.cassandra(arguments.cassandra_keyspace)
        if arguments.cassandra_keyspace
        else None
    )
    store = Store(
        _session_from_args(arguments), arguments.store, arguments.kafka, mirror
    )
    feeds = arguments.feed or FEEDS
    aliases = dict(arguments.alias)
    deployment = Deployment(
        store, arguments.data, feeds, arguments.delay, aliases, arguments.max_clock_lead
    )
    deployment.run(arguments.jobs, backlog_only=arguments.backlog)


def show_chart(arguments: argparse.Namespace) -> None:
    """Show chart series comparing a pair's stored prices on other venues with a reference venue."""
    store = Store(_session_from_args(arguments), arguments.store)
    averages, diffs = (
        store.table(spec).read_period(arguments.start, arguments.end)
        for spec in (AVERAGES, DIFFS)
    )
    venues = read_input(store.spark, arguments.data, "venues")
    offset = arguments.utc_offset * HOUR
    _deliver(
        build_chart_series(
            averages, diffs, venues, arguments.pair, arguments.venue, offset
        ),
        arguments,
    )


def show_history(arguments: argparse.Namespace) -> None:
    """Show a pair's rows from a stored table, newest first."""
    table = Store(_session_from_args(arguments), arguments.store).table(
        TABLES[arguments.table]
    )
    df = table.read_period(arguments.start, arguments.end)
    _deliver(get_pair_history(df, arguments.pair, table.spec.time), arguments)


def compact_tables(arguments: argparse.Namespace) -> None:
    """Compact stored tables and print the superseded directories. Nothing is deleted."""
    store = Store(_session_from_args(arguments), arguments.store)
    tables = [store.table(TABLES[name]) for name in arguments.tables]
    for table in tables:
        table.compact()
    for dataset in [
        *(table.dataset for table in tables),
        *map(store.dataset, JOB_STATES),
    ]:
        for directory in dataset.superseded():
            print(directory)


def _session_from_args(arguments: argparse.Namespace) -> SparkSession:
    return build_session(settings=dict(arguments.conf))


def _get_query_options(query: Callable[..., DataFrame]) -> dict[str, inspect.Parameter]:
    return {
        name: param
        for name, param in inspect.signature(query).parameters.items()
        if param.kind is param.KEYWORD_ONLY
    }


def _parse_query_options(
    query: Callable[..., DataFrame], raw_options: dict[str, str]
) -> dict[str, object]:
    """Convert ``--set`` values to the types of the query's keyword parameters."""
    params = _get_query_options(query)
    if unknown := sorted(raw_options.keys() - params.keys()):
        raise SystemExit(
            f"{query.__name__} has no option {unknown[0]}; it takes: {', '.join(params) or 'none'}."
        )
    numeric_types = {
        name: param.annotation
        for name, param in params.items()
        if param.annotation in (int, float)
    }
    return {
        name: numeric_types.get(name, str)(value) for name, value in raw_options.items()
    }


def _deliver(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.out:
        result.write.parquet(arguments.out)
    else:
        result.show(arguments.rows, truncate=False)


def _make_pair_parser(separator: str) -> Callable[[str], tuple[str, str]]:
    def parse_pair(text: str) -> tuple[str, str]:
        first, _, second = text.partition(separator)
        if not (first and second):
            raise argparse.ArgumentTypeError(
                f"{text!r} is not of the form A{separator}B"
            )
        return first, second

    return parse_pair


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_parser() -> argparse.ArgumentParser:
    data, store, pair, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    data.add_argument("--data", required=True, help="folder of the input tables")
    store.add_argument(
        "--store",
        required=True,
        help="root folder of the tables, topics and streaming progress",
    )
    pair.add_argument(
        "--pair", required=True, type=_make_pair_parser("/"), metavar="BASE/QUOTE"
    )
    pair.add_argument(
        "--start",
        type=datetime.fromisoformat,
        help="first time to show, in UTC; by default the oldest",
    )
    pair.add_argument(
        "--end",
        type=datetime.fromisoformat,
        help="time before which to stop; by default none",
    )
    output.add_argument(
        "--out",
        help="write the whole result as Parquet to this new folder instead of printing it",
    )
    output.add_argument("--rows", type=int, default=20, help="number of rows to print")
    key_value_kwargs = {
        "action": "append",
        "default": [],
        "type": _make_pair_parser("="),
    }
    duration_kwargs = {"type": _seconds, "metavar": "SECONDS"}

    parser = argparse.ArgumentParser(
        prog="crossquote", description="Cross-venue price analytics on Spark."
    )
    parser.add_argument(
        "--conf", metavar="NAME=VALUE", help="a Spark setting", **key_value_kwargs
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        return subparser

    add_command("list", list_queries)
    add_command("describe", describe_query).add_argument(
        "name", choices=get_named_queries(), metavar="name"
    )

    query = add_command("query", run_query, data, output)
    query.add_argument("name", choices=get_named_queries(), metavar="name")
    query.add_argument(
        "--set",
        metavar="OPTION=VALUE",
        help="an option of the query",
        **key_value_kwargs,
    )

    stream = add_command("stream", run_jobs, data, store)
    stream.add_argument("jobs", nargs="+", choices=JOB_NAMES)
    stream.add_argument(
        "--backlog",
        action="store_true",
        help="stop when the input that is there now is used up",
    )
    stream.add_argument(
        "--feed",
        action="append",
        choices=FEEDS,
        help="a feed to ingest; all by default",
    )
    stream.add_argument(
        "--delay",
        default=ALLOWED_DELAY,
        help="how long a minute stays open after its end",
        **duration_kwargs,
    )
    stream.add_argument(
        "--max-clock-lead",
        help="quarantine trades dated further ahead of their arrival",
        **duration_kwargs,
    )
    stream.add_argument(
        "--alias",
        metavar="TICKER=STANDARD",
        help="a further ticker to rename",
        **key_value_kwargs,
    )
    stream.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="keep the topics on Kafka instead of in the store",
    )
    stream.add_argument(
        "--cassandra-keyspace",
        help="also write trades, averages and diffs to this keyspace",
    )

    chart = add_command("chart", show_chart, data, store, pair, output)
    chart.add_argument(
        "--venue", required=True, help="the venue that the others are compared with"
    )
    chart.add_argument(
        "--utc-offset",
        type=float,
        default=0.0,
        metavar="HOURS",
        help="shift the displayed times",
    )

    history = add_command("history", show_history, store, pair, output)
    history.add_argument(
        "table", choices=[name for name, spec in TABLES.items() if spec.time]
    )

    add_command("compact", compact_tables, store).add_argument(
        "tables", nargs="+", choices=TABLES
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    arguments.handler(arguments)
