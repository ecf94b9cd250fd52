"""Reference SQL kept beside the queries it states, for checking results with DuckDB.

Each ``<query>.sql`` file next to a module holds standard SQL over the stored tables
(registered as views under their names) that computes the same result as the Spark
query of that name.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql(name: str) -> str | None:
    for path in _ROOT.rglob(f"{name}.sql"):
        return path.read_text()
    return None


def all_reference_sql() -> dict[str, str]:
    return {path.stem: path.read_text() for path in sorted(_ROOT.rglob("*.sql"))}
