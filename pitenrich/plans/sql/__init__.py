"""Brute-force reference SQL (DuckDB dialect) for the exact reports.

Each file states, in plain SQL over the raw tables, what one job returns; the
test suite runs both and compares them as multisets.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql`` in this folder."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
