"""Reference SQL for each job's expected output, in the DuckDB dialect.

Each package stores its statements in its ``sql`` folder. They implement the rules as literally as
possible, ignoring performance, so that the Spark plans can be tested against them. A file declares
its dependencies with a line such as ``-- uses: first, second``.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statement(name: str) -> str:
    """Load a job's self-contained statement, which queries views named after the source tables."""
    return with_dependencies(_read_sql(name))


def with_dependencies(sql: str) -> str:
    """Prepend the direct and transitive dependencies of ``sql`` as CTEs."""
    dependencies: dict[str, str] = {}
    _collect_dependencies(sql, dependencies)
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{query})" for name, query in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _collect_dependencies(sql: str, dependencies: dict[str, str]) -> None:
    for line in _USES_PATTERN.findall(sql):
        for name in line.split(", "):
            if name not in dependencies:
                query = _read_sql(name)
                _collect_dependencies(query, dependencies)
                dependencies[name] = query


def _read_sql(name: str) -> str:
    for path in Path(__file__).parent.glob(f"*/sql/{name}.sql"):
        return path.read_text(encoding="utf-8")
    raise KeyError(f"there is no SQL statement named {name!r}")
