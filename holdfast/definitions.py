"""Reference queries that define each job's expected result in plain DuckDB SQL over the input tables.

The queries live in the ``sql`` directories next to the jobs. They favor readability over scalability, and the tests
compare each job's output against its query. A ``-- uses: a, b`` directive exposes other queries as CTEs, and
an ``-- includes: a`` directive inlines another query's text.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INCLUDES = re.compile(r"-- includes: (\w+)")


def list_defined_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(path.stem for path in _PACKAGE.glob("*/sql/*.sql"))


def _read_sql(name: str) -> str:
    (path,) = _PACKAGE.glob(f"*/sql/**/{name}.sql")
    return _INCLUDES.sub(
        lambda match: _read_sql(match[1]), path.read_text(encoding="utf-8")
    )


def _resolve_dependencies(name: str, resolved: dict[str, str]) -> dict[str, str]:
    if name not in resolved:
        sql = _read_sql(name)
        for directive in _USES.findall(sql):
            for dependency in directive.split(", "):
                _resolve_dependencies(dependency, resolved)
        resolved[name] = sql
    return resolved


def build_query(name: str) -> str:
    """Build a self-contained reference query for a job, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
