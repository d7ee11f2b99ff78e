"""Load the reference SQL definitions (DuckDB dialect) stored next to each report's Spark code.

They specify each report's expected output and aren't written to scale. The tests validate the Spark
plans against them. Each file declares its dependencies in a ``-- uses:`` line.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_statements()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    resolved
                    for dep in direct_deps
                    for resolved in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


def build_definition_sql(name: str) -> str:
    """Build a self-contained query that computes ``name`` from the source tables, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_statements()[cte]})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def list_definition_names() -> set[str]:
    """Return the names accepted by :func:`build_definition_sql`."""
    return set(_load_sql_statements())
