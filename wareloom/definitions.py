"""Reference SQL definitions of the queries, in DuckDB's dialect, for validating their results independently.

Each query is defined by the ``.sql`` file of the same name next to its module. A ``$name`` placeholder expands
to the subquery in ``wareloom/plans/<name>.sql``.
"""

import re
from collections.abc import Callable
from importlib.resources import files

_SUBQUERY_PATTERN = re.compile(r"\$(\w+)")


def get_sql_definition(query: Callable) -> str | None:
    """Return a query's SQL with subqueries expanded, or None if the query has no SQL equivalent."""
    sql_file = files(query.__module__) / f"{query.__name__}.sql"
    return (
        _expand_subqueries(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def _expand_subqueries(sql: str) -> str:
    def load_subquery(match: re.Match) -> str:
        subquery_file = files("wareloom.plans") / f"{match[1]}.sql"
        return f"(\n{_expand_subqueries(subquery_file.read_text(encoding='utf-8'))})"

    return _SUBQUERY_PATTERN.sub(load_subquery, sql)
