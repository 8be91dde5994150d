"""DuckDB reference queries that define each job's expected output independently of the Spark code.

Each query is a ``sql/<name>.sql`` file next to its job and reads the data directory's files through
views of the same name. A ``-- uses: a, b`` line includes other query files as CTEs.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def _collect_dependencies(sql: str, ctes: dict[str, str]) -> None:
    """Add the query's transitive dependencies to ``ctes`` in topological order."""
    for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
        for name in line.split(", "):
            if name not in ctes:
                _collect_dependencies(
                    cte_sql := _SQL_FILES[name].read_text(encoding="utf-8"), ctes
                )
                ctes[name] = cte_sql


def expand(sql: str) -> str:
    """Return a self-contained query with all dependencies included as materialized CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(sql, ctes)
    ctes["answer"] = sql
    cte_list = ",\n".join(
        f"{name} AS MATERIALIZED (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {cte_list}\nSELECT * FROM answer"


def statement(name: str) -> str:
    """Return the self-contained reference query for a job."""
    return expand(_SQL_FILES[name].read_text(encoding="utf-8"))
