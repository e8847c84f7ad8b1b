"""Reference implementations of the exact queries, in plain DuckDB SQL over the input tables.

Each `<query>.sql` favours readability over performance; the tests compare the query's output
against it. Definitions shared by several statements are in `views/`.
"""

from __future__ import annotations

import re
from importlib.resources import files

_FOLDER = files(__name__)
_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN) (\w+)")


def names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    file_names = [entry.name for entry in _FOLDER.iterdir()]
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load a query's SQL statement, including the views it depends on."""
    return with_views((_FOLDER / f"{name}.sql").read_text())


def with_views(query: str) -> str:
    """Prepend the shared views that `query` depends on as CTEs, in dependency order."""
    views: dict[str, str] = {}

    def collect_views(sql: str) -> None:
        for name in _TABLE_NAME.findall(sql):
            view_file = _FOLDER / "views" / f"{name}.sql"
            if name not in views and view_file.is_file():
                collect_views(view_file.read_text())
                views[name] = view_file.read_text()

    collect_views(query)
    if not views:
        return query
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"
