"""Load the DuckDB reference implementations from the ``.sql`` files next to the queries.

They favour simplicity over scalability, and the tests compare Spark results against them. A file
may select from other files by declaring them as dependencies in lines like ``-- uses: a, b``.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def names() -> set[str]:
    """Return the names of all SQL definitions."""
    return set(_load_sql_files())


def statement(name: str) -> str:
    """Build a standalone query for ``name`` over the input tables, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_files()[cte]})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, then ``name`` itself."""
    declarations = re.findall(r"^-- uses: (.+)$", _load_sql_files()[name], re.MULTILINE)
    deps = [dep for declaration in declarations for dep in declaration.split(", ")]
    return list(
        dict.fromkeys(
            [cte for dep in deps for cte in _resolve_dependencies(dep)] + [name]
        )
    )
