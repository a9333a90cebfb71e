"""Independent reference implementations of the named queries in DuckDB SQL.

Each statement is stored in the `sql` folder of its query's package and references tables by name.
It can declare dependencies on other statements with a `-- uses: first, second` line.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    return name in _SQL_FILES


def build_sql(name: str, extra_sql_dir: Path | None = None) -> str:
    """Build the SQL for `name`, including its transitive dependencies as common table expressions.

    `extra_sql_dir` is a folder of custom statements, which may depend on the built-in ones.
    """
    files = _SQL_FILES | {
        path.stem: path
        for path in (extra_sql_dir.glob("*.sql") if extra_sql_dir else ())
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for dependency in (
            ", ".join(re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE))
            .replace(",", " ")
            .split()
        ):
            add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
