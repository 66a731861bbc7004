"""Reference SQL definitions of query results.

Each package has a ``sql`` folder with one DuckDB statement per result. The statements
are written for clarity, not scale: they document the business rules and provide the
expected results for testing the Spark jobs. A ``-- uses: a, b`` line declares dependencies
on other results; all other tables are source extracts. Three name prefixes run a definition
on different inputs: ``delivered_`` uses only the CSV delivery, ``merged_`` uses the cleaned
tables after that delivery has been merged into them, and ``reloaded_`` takes products and
categories from the delivery.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

from starmill.schemas import BRONZE

_USES_PREFIX = "-- uses:"

# For each prefix, maps table and result names to their replacements.
_TABLE_SUBSTITUTIONS = {
    "delivered": {table: f"bronze_{table}" for table in BRONZE},
    "reloaded": {
        table: f"bronze_{table}" for table in ("crm_prd_info", "erp_px_cat_g1v2")
    },
    "merged": {f"silver_{table}": f"{table}_after_merge" for table in BRONZE},
}


def build_sql_definition(name: str, given: Collection[str] = ()) -> str:
    """Build a DuckDB query for ``name`` that depends only on the extracts and ``given`` tables."""
    statements, pending = {}, [name]
    while pending:
        current = pending.pop()
        if current not in statements and current not in given:
            statements[current] = _load_statement(current)
            pending += _parse_dependencies(statements[current])
    sorter = TopologicalSorter(
        {cte: _parse_dependencies(sql) for cte, sql in statements.items()}
    )
    cte_names = [cte for cte in sorter.static_order() if cte in statements]
    ctes = ", ".join(
        f"{cte} AS (\n{_strip_dependency_comments(statements[cte])}\n)"
        for cte in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_find_sql_files())


@cache
def _find_sql_files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}


def _load_statement(name: str) -> str:
    prefix, _, base_name = name.partition("_")
    if prefix not in _TABLE_SUBSTITUTIONS:
        return _find_sql_files()[name].read_text(encoding="utf-8")
    substitutions = _TABLE_SUBSTITUTIONS[prefix]
    ctes = ", ".join(
        f"{table} AS (FROM {replacement})"
        for table, replacement in substitutions.items()
    )
    statement = f"WITH {ctes}\nSELECT * FROM ({build_sql_definition(base_name, given=substitutions)})"
    return f"{_USES_PREFIX} {', '.join(substitutions.values())}\n{statement}"


def _parse_dependencies(statement: str) -> list[str]:
    lines = (line for line in statement.splitlines() if line.startswith(_USES_PREFIX))
    return [
        name.strip()
        for line in lines
        for name in line.removeprefix(_USES_PREFIX).split(",")
    ]


def _strip_dependency_comments(statement: str) -> str:
    return "\n".join(
        line for line in statement.splitlines() if not line.startswith(_USES_PREFIX)
    )
