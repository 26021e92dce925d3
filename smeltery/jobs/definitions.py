"""Reference SQL definitions of the jobs, for validating results against an independent engine.

The files under `sql/` use the DuckDB dialect and read snapshot tables by name. They favour
readability and correctness over scalability, and may select from one another by file name. A
`{name}` placeholder is inlined as a subquery, so it reads tables redefined by the enclosing query.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_NAME_PATTERN = re.compile(r"\b(?:from|join)\s+(\w+)")
_PLACEHOLDER_PATTERN = re.compile(r"\{([a-z_]+)\}")


@cache
def _load_sql_statements() -> dict[str, str]:
    files = Path(__file__).with_name("sql").glob("*/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def has_sql_definition(name: str) -> bool:
    """Return whether the job has a SQL definition. Models and estimates cannot have one."""
    return name in _load_sql_statements()


def get_sql_definition(name: str) -> str:
    """Build a self-contained query for `name`, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in _TABLE_NAME_PATTERN.findall(_load_sql_statements()[cte_name]):
            if has_sql_definition(dependency) and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = _PLACEHOLDER_PATTERN.sub(
            lambda m: f"({get_sql_definition(m[1])})", _load_sql_statements()[cte_name]
        )

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} as (\n{statement})" for cte_name, statement in ctes.items()
    )
    return f"with {cte_sql}\nselect * from {name}"
