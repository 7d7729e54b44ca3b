"""Reference SQL statements, run in DuckDB to verify query results independently.

The statements are the ``.sql`` files alongside each package's code. A statement reads dataset
tables by name and can reference another statement's result by that statement's name. A ``{{name}}``
placeholder inlines the other statement as a subquery, so it resolves the tables in scope there.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def get_statement_names() -> set[str]:
    """Return the names of all statements, including queries and their shared CTEs."""
    return set(_files())


def statement(name: str) -> str:
    """Return the SQL for the named statement, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _files()[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency in _files() and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"({statement(match[1])})", sql
        )

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
