"""DuckDB SQL that states what a query returns, kept beside the query's code.

Each ``<query>.sql`` file in the package is a standalone DuckDB query over the
input tables registered as views under their names.  Tests run it and compare
its rows with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def load(name: str) -> str:
    return sql_files()[name].read_text()


def all_sql() -> dict[str, str]:
    return {name: path.read_text() for name, path in sql_files().items()}
