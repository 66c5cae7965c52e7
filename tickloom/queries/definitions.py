"""Reference SQL definitions of the queries, in DuckDB's dialect.

They are written for clarity rather than speed, and the tests validate the Spark queries against them. A
statement can read another's result by declaring the dependency in a ``-- uses:`` line.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }


def has_sql_definition(name: str) -> bool:
    """Return whether the query has a reference SQL definition."""
    return name in _load_statements()


def sql_definition(name: str) -> str:
    """Build a self-contained SQL statement over the market tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_load_statements()[cte]})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, followed by ``name`` itself."""
    lines = re.findall(r"^-- uses: (.*)$", _load_statements()[name], re.MULTILINE)
    deps = [
        dep
        for line in lines
        for direct_dep in line.split(", ")
        for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*deps, name]))
