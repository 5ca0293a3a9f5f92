"""Reference SQL for the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file is DuckDB SQL over the input tables,
registered as views under their table names, that returns what the query
of the same name returns. The tests compare every such query with its SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
