"""Independent DuckDB SQL reference implementations of the jobs, over the same input tables.

The tests compare each job with the SQL file of the same name. A file may begin with
``-- uses: a, b`` to reference the results of other files as CTEs; the files in ``parts`` exist only
as such dependencies. ``${NAME}`` is replaced with the matching :mod:`fieldbrief.domain` constant.
"""

import re
from pathlib import Path

from fieldbrief import domain

_SQL_DIR = Path(__file__).parent


def sql_for(name: str, *extra_dirs: Path) -> str:
    """Build a self-contained statement for the named query, with its dependencies as CTEs."""
    search_dirs = [*extra_dirs, _SQL_DIR, _SQL_DIR / "parts"]
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        paths = [
            path
            for folder in search_dirs
            if (path := folder / f"{cte_name}.sql").exists()
        ]
        if not paths:
            raise FileNotFoundError(f"No SQL named {cte_name}")
        sql = paths[0].read_text(encoding="utf-8")
        sql = re.sub(r"\$\{(\w+)\}", lambda match: getattr(domain, match[1]), sql)
        uses_match = re.match(r"-- uses: (.*)", sql)
        for dependency in uses_match[1].split(", ") if uses_match else ():
            add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"
