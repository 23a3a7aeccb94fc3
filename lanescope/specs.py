"""Reference SQL queries, in DuckDB's dialect, that specify each job's output. The tests compare jobs against them.

Each query lives in the ``sql`` directory next to its job. A ``-- uses: a, b`` line declares its dependencies.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    """Return whether the job has a reference query. Models and sketches have no exact expected result, so have none."""
    return name in _SQL_FILES


def build_query(name: str) -> str:
    """Build a query that reads only the input tables, with the named query and all its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8").strip()
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{body}\n)" for cte_name, body in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
