"""Reference SQL queries for the job outputs, run in DuckDB against views of the datasets.

Each ``<job>.sql`` is stored next to its job and implements the same logic as simply as possible,
without regard for scalability. The tests compare the two results. ``@name`` expands to the
subquery in ``shared_sql/name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_PLANS_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _PLANS_DIR / "shared_sql"


def _expand_sql_includes(path: Path) -> str:
    sql = path.read_text(encoding="utf-8")
    return re.sub(
        r"@(\w+)",
        lambda match: f"({_expand_sql_includes(_SHARED_SQL_DIR / f'{match[1]}.sql')})",
        sql,
    )


def sql_statements(root: Path = _PLANS_DIR) -> dict[str, str]:
    """Return the expanded SQL statements from the packages under ``root``, keyed by job name."""
    paths = (
        path for path in sorted(root.glob("*/*.sql")) if path.parent != _SHARED_SQL_DIR
    )
    return {path.stem: _expand_sql_includes(path) for path in paths}
