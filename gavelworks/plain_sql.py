"""Reference SQL queries that define each job's expected output.

Each query reads the input tables and lives next to the job's code in ``<job name>.duckdb.sql``.
The tests compare each job's output against it. ``{{name}}`` includes another such file.
"""

from __future__ import annotations

import re
from pathlib import Path

_SUFFIX = ".duckdb.sql"


def statement_names() -> set[str]:
    """Return the names of all job queries and the shared queries they include."""
    return {
        path.name.removesuffix(_SUFFIX)
        for path in Path(__file__).parent.rglob(f"*{_SUFFIX}")
    }


def load_sql(name: str) -> str:
    """Load the named query, recursively expanding its includes."""
    (path,) = Path(__file__).parent.rglob(f"{name}{_SUFFIX}")
    template = path.read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load_sql(match[1]), template)
