"""Reference SQL queries that define each job's expected output.

A job with an exact result has ``<job name>.sql`` next to its module: the simplest equivalent DuckDB
query over the raw tables, written for readability rather than scale. Tests compare the two outputs.
For approximate results, a descriptively named file computes the exact underlying values.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def defining_sql(job: Callable[..., object]) -> str | None:
    """Return a job's reference SQL, or None if its result is approximate or not fully specified."""
    return read_job_sql(job, job.__name__)


def read_job_sql(job: Callable[..., object], name: str) -> str | None:
    """Read ``<name>.sql`` from the job's directory, or return None if it does not exist."""
    path = Path(inspect.getfile(job)).with_name(f"{name}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
