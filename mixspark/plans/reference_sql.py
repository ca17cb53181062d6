"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each ``sql/<query>.sql`` file computes the same rows as the query of that name over
the input tables registered as views; the tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


INCLUDE = "-- with: "


def _expand(text: str) -> str:
    """A file whose first line is ``-- with: <name>`` continues the shared CTE list in
    ``<name>.sql.inc``; the rest of the file adds CTEs or the final SELECT."""
    first, _, rest = text.partition("\n")
    if not first.startswith(INCLUDE):
        return text
    base = (SQL_DIR / f"{first[len(INCLUDE):].strip()}.sql.inc").read_text()
    return base + rest


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every query with reference SQL."""
    return {p.stem: _expand(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql"))}
