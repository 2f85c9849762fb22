"""Reference implementations of the queries in plain DuckDB SQL, which the tests use to verify results.

A query's SQL is in ``sql/<function name>.sql`` next to its module, and refers to the input tables by name. It can
include the shared common table expressions in this directory: ``$summary`` expands to ``summary.sql``.
"""

import re
from collections.abc import Callable
from importlib.resources import files


def expand_fragments(statement: str) -> str:
    """Recursively replace each ``$name`` placeholder with the corresponding shared SQL fragment."""
    return re.sub(
        r"\$(\w+)",
        lambda match: expand_fragments(
            (files(__name__) / f"{match[1]}.sql").read_text().strip()
        ),
        statement,
    )


def get_query_sql(query: Callable) -> str | None:
    """Return the reference SQL for ``query`` with its default parameters, or ``None`` if it has no fixed result."""
    package = query.__module__.rpartition(".")[0]
    sql_file = files(package) / "sql" / f"{query.__name__}.sql" if package else None
    return (
        expand_fragments(sql_file.read_text())
        if sql_file and sql_file.is_file()
        else None
    )
