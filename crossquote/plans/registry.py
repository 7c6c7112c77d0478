"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from crossquote.plans import (
    audits,
    ingestion,
    learning,
    live,
    market,
    network,
    serving,
    spreads,
    upkeep,
)

QUERY_MODULES = (
    ingestion,
    live,
    upkeep,
    serving,
    audits,
    market,
    spreads,
    network,
    learning,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
