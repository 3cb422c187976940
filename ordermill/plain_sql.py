"""Reference implementations of each query in DuckDB SQL, used to cross-check results.

The statements are stored in the ``sql`` directory next to each query's code. They are written for clarity
rather than scale, and may reference each other by file name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Load all SQL statements, keyed by file stem."""
    return {
        path.stem: path.read_text("utf-8").strip()
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def inline_dependencies(sql: str) -> str:
    """Prepend the statements that ``sql`` depends on as CTEs, so that it needs only the input tables."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
            if name in statements() and name not in dependencies:
                collect_dependencies(statements()[name])
                dependencies[name] = statements()[name]

    collect_dependencies(sql)
    ctes = ",\n".join(
        f"{name} AS (\n{query}\n)" for name, query in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)" if dependencies else sql


def plain_sql(name: str) -> str:
    """Return the standalone SQL statement for the named query."""
    return inline_dependencies(statements()[name])
