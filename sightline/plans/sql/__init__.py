"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state.

Each ``<job>.sql`` file computes what the job of the same name returns with
its default parameters, over views named after the tables.  The test suite
runs both and compares them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL text for one job."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all jobs with reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
