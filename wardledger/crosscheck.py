"""Reference SQL for cross-checking query results against a second engine.

Each package stores the statements for its queries in its ``sql`` directory. They run on DuckDB
against views named after the warehouse tables, and favor readability over scalability.
A statement declares its dependencies with a ``-- uses: first, second`` line.
"""

import re
from collections.abc import Mapping
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    """Return whether the query has reference SQL. Estimates, samples and models do not."""
    return name in _load_sql_files()


def build_statement(name: str, overrides: Mapping[str, str] | None = None) -> str:
    """Build a statement with its dependencies as CTEs. ``overrides`` replaces their SQL by name."""
    sql_by_name = {**_load_sql_files(), **(overrides or {})}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for line in _USES_PATTERN.findall(sql_by_name[cte_name]):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql_by_name[cte_name])

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}
