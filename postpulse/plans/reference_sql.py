"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file in ``sql/`` beside this module is an independent
statement of one query's result over the tables registered as views under their
own names; the tests compare the Spark queries with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
