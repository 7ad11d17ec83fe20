"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each query's SQL lives in ``sql/<name>.sql`` beside this module; the tables
are expected as views named after them (messages, stop_words, ...).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file shipped."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
