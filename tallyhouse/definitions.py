"""Reference SQL implementations of the queries, in the DuckDB dialect.

The statements live in a ``sql`` directory next to the code they describe and favor simplicity over
scalability. The tests compare each query with its reference SQL. A statement can include another as
a subquery with the ``({name})`` placeholder.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_SHARED_CTES_NAME = "shared_terms"


def list_sql_queries() -> list[str]:
    return sorted(set(_SQL_FILES) - {_SHARED_CTES_NAME})


def with_shared_ctes(query: str) -> str:
    query = re.sub(
        r"\(\{(\w+)\}\)", lambda match: f"(\n{_read_sql_file(match[1])})", query
    )
    return f"{_read_sql_file(_SHARED_CTES_NAME)}SELECT * FROM (\n{query})"


def load_sql_definition(name: str) -> str:
    """Return the complete SQL statement, which reads from views named after the source tables."""
    return with_shared_ctes(_read_sql_file(name))


def _read_sql_file(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")
