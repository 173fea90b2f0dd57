"""Load the reference SQL queries that jobs are tested against."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def load_reference_sql(job: Callable) -> str | None:
    """Return the DuckDB query in ``<job name>.sql`` next to the job's module, if it exists."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
