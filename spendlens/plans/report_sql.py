"""SQL statements of the table reports' results, one ``.sql`` file per report in ``sql/``.

Each file states a report's result in plain SQL over views named after the tables (``ad_facts``,
``campaigns``, ``fact_csv_lines``, ``metrics_store``), in the DuckDB dialect, so tests can check
the Spark jobs against an independent engine.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def report_sql() -> dict[str, str]:
    """Report name to SQL text, for every report whose result a SQL statement can state."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
