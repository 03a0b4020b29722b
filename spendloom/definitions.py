"""Reference implementations of the queries in plain DuckDB SQL.

Each package keeps these statements in its ``sql`` directory, one file per relation. They favour
readability over speed, document what a query returns, and serve as an independent test oracle.
A statement declares its dependencies on a line that starts with ``-- uses:``.
"""

from collections.abc import Iterable
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


def find_sql_files(extra_dirs: Iterable[Path] = ()) -> dict[str, Path]:
    """Map each relation name to its SQL file."""
    sql_dirs = [*Path(__file__).parent.glob("*/sql"), *extra_dirs]
    return {file.stem: file for sql_dir in sql_dirs for file in sql_dir.glob("*.sql")}


def build_relation_sql(name: str, extra_dirs: Iterable[Path] = ()) -> str:
    """Build a standalone query over the raw tables for a relation, with dependencies as CTEs."""
    files = find_sql_files(extra_dirs)
    statements: dict[str, str] = {}

    def add_relation(relation: str) -> None:
        sql = files[relation].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_DEPENDENCY_PREFIX):
                for dependency in line.removeprefix(_DEPENDENCY_PREFIX).split():
                    add_relation(dependency)
        statements.setdefault(relation, sql)

    add_relation(name)
    ctes = ",\n".join(
        f"{relation} AS (\n{sql})" for relation, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
