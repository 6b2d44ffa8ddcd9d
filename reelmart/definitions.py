"""Reference implementations of each query, written in DuckDB SQL over the source tables.

The statements live in the ``sql`` directory next to each query's code and use the shared CTEs in ``terms.sql``.
Jobs never run them: they favor clarity over speed, and the tests compare job output against them.
Surrogate keys with arbitrary values are omitted.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs to a statement so that it can run standalone."""
    return f"{(_PACKAGE / 'terms.sql').read_text()}\nSELECT * FROM (\n{statement}\n)"


def load_sql_definition(name: str) -> str:
    (path,) = _PACKAGE.glob(f"*/sql/{name}.sql")
    return with_shared_ctes(path.read_text())
