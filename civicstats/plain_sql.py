"""Reference implementations of many jobs in plain DuckDB SQL.

The queries are in the ``sql`` directories next to the jobs. They are written for clarity rather than
scale, so they document exactly what a job returns, and the tests compare each job with its query.
A ``$name`` placeholder inlines the query of that name as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path


def sql_files() -> dict[str, Path]:
    """Return a mapping from query name to SQL file path."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def duckdb_sql(name: str) -> str:
    """Load a query and recursively expand its placeholders so that it depends only on the input tables."""
    sql = sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{duckdb_sql(match[1])})", sql)
