"""Reference SQL for the named jobs, one ``.sql`` file per job.

Each file states in plain SQL (DuckDB dialect) what its job returns over the
same tables registered as views under their names.  The test suite runs both
and compares them.  ``{{name}}`` includes another file as a sub-query; files
whose name starts with ``_`` are such shared fragments, not jobs.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


@lru_cache(maxsize=None)
def load_sql(name: str) -> str:
    """The SQL text of ``name``, with includes expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: load_sql(m.group(1)), text)


def reference_sql() -> dict[str, str]:
    """All job SQL texts by job name."""
    return {p.stem: load_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))
            if not p.stem.startswith("_")}
