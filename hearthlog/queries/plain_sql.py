"""DuckDB SQL reference implementations of the queries, for independently validating results on small captures.

Each file in ``sql`` contains one SELECT, which can reference another file's result with a ``$name`` placeholder.
"""

import re
from pathlib import Path

_SQL_FOLDER = Path(__file__).parent / "sql"
_PLACEHOLDER_PATTERN = re.compile(r"\$([a-z_]+)")


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL reference implementation."""
    return sorted(path.stem for path in _SQL_FOLDER.glob("*.sql"))


def plain_sql(query_name: str) -> str:
    """Build the full SQL statement for a query, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = next(_SQL_FOLDER.rglob(f"{cte_name}.sql")).read_text()
            for dependency in _PLACEHOLDER_PATTERN.findall(sql):
                add_cte(dependency)
            ctes[cte_name] = _PLACEHOLDER_PATTERN.sub(r"\1", sql)

    add_cte(query_name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {query_name}"
