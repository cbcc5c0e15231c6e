"""Reference implementations of the jobs in DuckDB SQL over the raw tables.

Each package stores these SQL definitions in its `sql` directory, named after their output. They
favour readability over performance, and the tests validate the Spark jobs against them. A
definition can reference another by name.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_sql_statements() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def list_definition_names() -> list[str]:
    return list(_load_sql_statements())


def build_definition_sql(name: str) -> str:
    """Build a query over the raw tables with the named definition and its dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS (\n{_load_sql_statements()[cte_name]}\n)"
        for cte_name in _resolve_dependency_order(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependency_order(name: str) -> list[str]:
    table_refs = [
        ref
        for ref in _TABLE_REFERENCE_PATTERN.findall(_load_sql_statements()[name])
        if ref != name
    ]
    dependencies = [
        dep
        for ref in table_refs
        if ref in _load_sql_statements()
        for dep in _resolve_dependency_order(ref)
    ]
    return list(dict.fromkeys([*dependencies, name]))
