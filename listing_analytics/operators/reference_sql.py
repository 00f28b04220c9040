"""Reference SQL statements that state what several queries return.

Each ``sql/<query>.sql`` file is a self-contained statement over the snapshot
tables (registered as views under their table names) with the queries'
default parameters. They are written for an embedded SQL engine and serve as
independent checks of the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The reference statement for query ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    """Every reference statement, by query name."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
