"""Reference SQL for queries whose answer plain SQL can state.

Each ``sql/<query>.sql`` file is written for DuckDB over views named after
the tables (``message_archive``, ``topic_records``, ``alert_records``). The
tests run it next to the Spark query and compare the two as bags of rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_sql() -> dict[str, str]:
    return {path.stem: path.read_text(encoding="utf-8") for path in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL = load_sql()
