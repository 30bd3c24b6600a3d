"""Runnable jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds one Parquet folder or file per domain table
(``rx_claims.parquet``, ``drugs.parquet`` ...). Where a job's result can be
stated in plain SQL, the statement sits beside the job as ``<job>.sql`` and
serves as an independent check of it; ``reference_sql`` loads it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """Plain-SQL statement of what job ``name`` returns, over views named as the tables."""
    return (_HERE / "sql" / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in (_HERE / "sql").glob("*.sql"))
