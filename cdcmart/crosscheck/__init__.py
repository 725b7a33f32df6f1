"""Reference DuckDB SQL for validating query results against a second engine.

Each query's reference SQL is stored next to its module as `sql/<query>.sql` and reads the datasets
as views of the same name. It favors obvious correctness over performance. A `$name` placeholder
expands to the shared common table expressions (CTEs) in this directory's `name.sql`.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path
from string import Template


def get_expected_sql(query_fn: Callable) -> str | None:
    """Return a query function's reference SQL, or None if its result is approximate or not fully specified."""
    sql_path = (
        Path(inspect.getfile(query_fn)).parent / "sql" / f"{query_fn.__name__}.sql"
    )
    return expand_shared_sql(sql_path.read_text()) if sql_path.is_file() else None


def expand_shared_sql(sql: str) -> str:
    """Replace `$name` placeholders with the corresponding shared CTEs."""
    sql_files = (
        path for path in files(__name__).iterdir() if path.name.endswith(".sql")
    )
    return Template(sql).safe_substitute(
        {p.name.removesuffix(".sql"): p.read_text().strip() for p in sql_files}
    )
