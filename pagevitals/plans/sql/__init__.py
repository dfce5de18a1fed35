"""Reference SQL for DuckDB, one file per query, stating what the query returns.

Each file reads views named after the export tables (`export_events`,
`intraday_events`, `site_properties`, `vital_thresholds`).  They serve as an
independent second implementation the Spark jobs are tested against.  Files of
queries over the summary write `{summary}` for the common tables that define it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """Text of the reference SQL for query `name`."""
    text = (_HERE / f"{name}.sql").read_text()
    return text.replace("{summary}", (_HERE / "common" / "summary.sql").read_text().rstrip())


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
