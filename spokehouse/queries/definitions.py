"""Reference SQL definitions that the queries are tested against.

Each file in ``sql/`` is one DuckDB ``SELECT``, written for clarity and correctness rather than scale.
A comment line ``-- uses: a, b`` declares its dependencies on other definitions.
"""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"

_USES_PREFIX = "-- uses:"


def read_definitions(*folders: Path) -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8")
        for folder in folders
        for file in sorted(folder.glob("*.sql"))
    }


def resolve_dependencies(name: str, definitions: Mapping[str, str]) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order."""
    dependencies: list[str] = []
    for line in definitions[name].splitlines():
        if line.startswith(_USES_PREFIX):
            for dependency in line.removeprefix(_USES_PREFIX).replace(",", " ").split():
                dependencies += [
                    *resolve_dependencies(dependency, definitions),
                    dependency,
                ]
    return list(dict.fromkeys(dependencies))


def build_standalone_sql(name: str, definitions: Mapping[str, str]) -> str:
    """Build a single SQL statement that computes ``name`` from the raw tables, with its dependencies as CTEs."""
    ctes = [
        f"{cte} AS MATERIALIZED (\n{definitions[cte]})"
        for cte in (*resolve_dependencies(name, definitions), name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
