"""DuckDB SQL reference implementations used to test the snapshot queries.

Each ``<name>.sql`` is a single SELECT over the snapshot's tables. It can also select from other
files in this directory by declaring them as dependencies in a ``-- uses:`` line.
"""

import re
from importlib.resources import files


def has_statement(name: str) -> bool:
    """Check whether a SQL file with the given name exists."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build the SQL statement for the named query, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    for line in re.findall("^-- uses: (.*)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            _collect_dependencies(dependency, ctes)
    ctes.setdefault(name, sql)
