"""Load the manually maintained symbol lists into the store."""

from pyspark.sql import DataFrame

from crossquote.operators.catalogue import (
    build_catalogue,
    find_symbol_line_issues,
    parse_symbol_lines,
)
from crossquote.session import materialise
from crossquote.sources.layout import CATALOGUE, SYMBOL_LINE_ISSUES
from crossquote.sources.store import Store


def check_symbol_files(symbol_files: DataFrame, store: Store) -> DataFrame:
    """Record rejected, misaligned and duplicate lines in the store's quarantine, and return all parsed lines."""
    lines = materialise(parse_symbol_lines(symbol_files))
    store.dataset(SYMBOL_LINE_ISSUES).replace(find_symbol_line_issues(lines))
    return lines


def _union_learned_symbols(listed: DataFrame, store: Store) -> DataFrame:
    table = store.table(CATALOGUE)
    if not table.dataset.version():
        return listed
    return listed.unionByName(
        table.read()
        .filter("line_no IS NULL")
        .join(listed, ["venue", "symbol"], "left_anti")
    )


def build_full_catalogue(symbol_files: DataFrame, store: Store) -> DataFrame:
    """Return the listed symbols plus any stored symbols learned from the feeds, which have a null ``line_no``."""
    return _union_learned_symbols(
        build_catalogue(parse_symbol_lines(symbol_files)), store
    )


def load_catalogue(symbol_files: DataFrame, store: Store) -> DataFrame:
    """Validate the symbol lists, overwrite the catalogue table and return it.

    The result is read back from files, so Spark has the size statistics to decide whether to broadcast it.
    """
    table = store.table(CATALOGUE)
    table.replace(
        _union_learned_symbols(
            build_catalogue(check_symbol_files(symbol_files, store)), store
        )
    )
    return table.read()
