"""Reference SQL for DuckDB, one file per report, stating each report's result.

The statements read views named after the Parquet tables (``buyers``,
``products``, ``order_headers``, ``order_lines``, ``listings``...). Tests run
them over the same files and compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Return the DuckDB statement for report ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the reports that have a reference statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
