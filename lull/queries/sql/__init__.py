"""DuckDB reference queries for cross-checking the built-in jobs on small datasets.

``<job>.sql`` holds the query for that job. It reads the standard tables as views and references
the CTEs in ``shared/`` by file name. Timestamps are timezone-naive UTC.
"""

from __future__ import annotations

import re
from importlib.resources import files

# In dependency order: each CTE may reference the ones before it.
_SHARED_CTES = (
    "pushed",
    "event_time_rows",
    "event_time_bursts",
    "arrival_rows",
    "arrival_bursts",
    "arrival_groups",
    "decoded_entries",
)


def load_statements() -> dict[str, str]:
    """Return the full SQL of each available reference query, keyed by job name."""
    file_names = sorted(entry.name for entry in files(__name__).iterdir())
    sql_files = (name for name in file_names if name.endswith(".sql"))
    return {
        name.removesuffix(".sql"): _with_shared_ctes(_read_sql(name))
        for name in sql_files
    }


def _read_sql(path: str) -> str:
    return files(__name__).joinpath(path).read_text(encoding="utf-8")


def _with_shared_ctes(query: str) -> str:
    ctes: list[str] = []
    for name in reversed(_SHARED_CTES):
        if any(re.search(rf"\b{name}\b", sql) for sql in (query, *ctes)):
            ctes.insert(0, f"{name} AS (\n{_read_sql(f'shared/{name}.sql')})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query
