"""Reference implementations of the jobs in plain DuckDB SQL, used by tests to verify job output.

Each `sql/<name>.sql` file next to the jobs contains one query. It can reference other queries as
tables by declaring them in a `-- uses: first, second` directive. A `-- bars: other` directive
replaces `price_bars` with the result of `other`, both in the query and in its dependencies.
"""

import re
from collections.abc import Iterator
from functools import cache
from pathlib import Path


def names() -> set[str]:
    """Return the names of all queries, including shared helper queries."""
    return set(_load_queries())


def build_statement(name: str) -> str:
    """Build a self-contained statement over the input tables, with dependencies inlined as CTEs."""
    ctes = {
        "price_bars": build_statement(source_name)
        for source_name in _parse_directive(name, "bars")
    }
    ctes |= {
        dependency: _load_queries()[dependency]
        for dependency in _resolve_dependencies(name)
    }
    cte_sql = ",\n".join(
        f"{cte_name} AS (\n{query})" for cte_name, query in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


@cache
def _load_queries() -> dict[str, str]:
    sql_paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in sql_paths}


def _parse_directive(name: str, directive: str) -> list[str]:
    matches = re.findall(
        rf"^-- {directive}: (.+)$", _load_queries()[name], re.MULTILINE
    )
    return [dependency for match in matches for dependency in match.split(", ")]


def _resolve_dependencies(name: str) -> Iterator[str]:
    """Yield the names of a query's transitive dependencies, depth first, followed by its own."""
    for dependency in _parse_directive(name, "uses"):
        yield from _resolve_dependencies(dependency)
    yield name
