"""Reference DuckDB SQL statements that the tests use to verify query results.

Each `.sql` file is stored next to the code it describes. It reads the source tables by name, and
may reference the result of another file by that file's name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _texts() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of statement `name` in topological order."""
    tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _texts()[name])
    direct_deps = [table for table in tables if table in _texts()]
    return list(
        dict.fromkeys(
            dep
            for table in direct_deps
            for dep in (*_resolve_dependencies(table), table)
        )
    )


def build_statement(name: str) -> str:
    """Build a self-contained query for `name`, with its dependencies included as CTEs."""
    ctes = (
        f"{cte_name} AS (\n{_texts()[cte_name]})"
        for cte_name in (*_resolve_dependencies(name), name)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
