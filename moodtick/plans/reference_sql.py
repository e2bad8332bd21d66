"""Reference SQL for queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes what the query of that name returns,
written for DuckDB over the landed tables registered as views under their
own names.  ``{name}`` inside a file includes ``sql/name.sql`` as a subquery;
files starting with ``_`` are shared fragments, not queries.  Tests compare
every query with its reference.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
_INCLUDE = re.compile(r"\{(_?[a-z][a-z0-9_]*)\}")


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(name: str) -> str:
    """The expanded SQL of one query."""
    text = _strip_comments((SQL_DIR / f"{name}.sql").read_text())
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), text).strip()


def reference_queries() -> dict[str, str]:
    """Every query that has reference SQL, by name."""
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
