"""Load the DuckDB reference statements in ``sql``, which define the expected result of each exact query."""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"
_SHARED_CTES_NAME = "shared_steps"


def list_statement_names() -> list[str]:
    return sorted(
        path.stem for path in _SQL_DIR.glob("*.sql") if path.stem != _SHARED_CTES_NAME
    )


def load_statement(name: str) -> str:
    """Return the SQL statement for a query. It expects views named after the input tables."""
    return with_shared_ctes(_read_sql(name))


def with_shared_ctes(select_sql: str) -> str:
    """Prepend the CTEs in ``shared_steps.sql`` to a ``SELECT`` so that it is self-contained."""
    return f"{_read_sql(_SHARED_CTES_NAME)}\nSELECT * FROM (\n{select_sql}\n)"


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()
