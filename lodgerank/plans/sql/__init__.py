"""Reference DuckDB SQL queries that compute each job's result from the input tables.

The queries favour readability over performance, and the tests compare job output against them. Within a
query, ``$name`` expands to the contents of ``name.sql`` as a subquery.
"""

from __future__ import annotations

import re
from importlib.resources import files


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with the given name exists."""
    return (files(__name__) / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load a SQL statement, recursively expanding ``$name`` references into subqueries."""
    sql = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{load_statement(match[1])})", sql)
