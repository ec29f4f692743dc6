"""Reference implementations of the queries in DuckDB SQL. The tests compare each query's output against them.

Each ``<name>.sql`` is a single SELECT over the feeds and any other files in this package listed in its ``-- uses:`` line.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def has_equivalent_sql(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_equivalent_sql(name: str) -> str:
    """Build a self-contained statement with the named file and its transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
            for line in re.findall(r"^-- uses: (.+)$", sql, flags=re.MULTILINE):
                for dependency in line.split(", "):
                    add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
