"""Reference SQL for the jobs, written for DuckDB over the same tables.

Each file under ``sql/`` states in plain SQL what one job returns, reading the
tables as views named after them. Tests run it next to the Spark job and
compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The SQL text stating what the job ``name`` returns."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
