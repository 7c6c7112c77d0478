"""Reference implementations of the queries in DuckDB SQL.

They favour clarity over scalability, and the tests compare each query with its reference implementation.
``sql/<query>.sql`` may use the input tables, the views in ``sql/views/`` and the `MACROS`.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

# SQL macros for parsing, formatting and ticker normalisation. ARG is the placeholder for the single argument.
MACROS = {
    "finite_number": r"""CASE WHEN regexp_full_match(ARG, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
        AND isfinite(try_cast(ARG AS DOUBLE)) THEN try_cast(ARG AS DOUBLE) END""",
    "real_time": r"""CASE WHEN ARG NOT LIKE '0000%'
        AND regexp_full_match(ARG, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
        THEN make_timestamp(epoch_us(try_cast(
            ARG || if(regexp_matches(ARG, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ))) END""",
    "instant_text": "replace(strftime(ARG, '%Y-%m-%d %H:%M:%S.%f+00:00'), '.000000', '')",
    "standard_ticker": "CASE ARG WHEN 'BTC' THEN 'XBT' WHEN 'DOGE' THEN 'XDG' ELSE ARG END",
}


def _load_statements(directory: Traversable) -> dict[str, str]:
    sql_files = [entry for entry in directory.iterdir() if entry.name.endswith(".sql")]
    return dict(
        sorted(
            (entry.name.removesuffix(".sql"), entry.read_text("utf-8").strip())
            for entry in sql_files
        )
    )


def expand_statement(statement: str) -> str:
    """Prepend the views that ``statement`` depends on as CTEs and expand its macros."""
    views = _load_statements(files(__package__) / "sql" / "views")

    def resolve_dependencies(sql: str) -> list[str]:
        referenced_views = [name for name in views if re.search(rf"\b{name}\b", sql)]
        return [
            view
            for name in referenced_views
            for view in (*resolve_dependencies(views[name]), name)
        ]

    if ctes := [
        f"{name} AS (\n{views[name]}\n)"
        for name in dict.fromkeys(resolve_dependencies(statement))
    ]:
        statement = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement}\n)"
    return re.sub(
        rf"({'|'.join(MACROS)})\(([^()]*)\)",
        lambda match: MACROS[match[1]].replace("ARG", match[2]),
        statement,
    )


def load_sql_definitions() -> dict[str, str]:
    """Return the self-contained SQL for each query that has a reference implementation, keyed by query name."""
    return {
        name: expand_statement(statement)
        for name, statement in _load_statements(files(__package__) / "sql").items()
    }
