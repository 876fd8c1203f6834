"""Independent DuckDB SQL implementations of the queries, over views named after the raw tables.

A statement declares its dependencies in a line such as ``-- uses: feature_matrix``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statement(name: str) -> str:
    """Load the named statement as a self-contained query, with its dependencies as CTEs."""
    sql_by_name: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in sql_by_name:
            sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
            for dependency in " ".join(_USES_PATTERN.findall(sql)).split():
                add_cte(dependency)
            sql_by_name[cte_name] = sql

    add_cte(name)
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
