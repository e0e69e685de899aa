"""Reference SQL definitions of job results.

Each ``.sql`` file next to a job's code defines its default result in DuckDB SQL and is not optimized for scale. Tests
validate the Spark plans against these queries. A ``${name}`` placeholder expands to the contents of ``name.sql``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def has_sql_definition(name: str) -> bool:
    """Return whether the job has a SQL definition. Approximate results and trained models cannot have one."""
    return name in _find_sql_files()


def load_sql_definition(name: str) -> str:
    """Load ``name.sql`` and expand its includes recursively. The query reads views named after the input tables."""
    return _INCLUDE_PATTERN.sub(
        lambda match: load_sql_definition(match[1]),
        _find_sql_files()[name].read_text(encoding="utf-8"),
    )


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
