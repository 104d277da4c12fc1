"""Reference DuckDB SQL for validating query results on data that fits on a single machine.

Each ``sql/<name>.sql`` file defines one relation over the raw tables. It can reference other relations by file name,
declaring them as dependencies in leading ``-- uses:`` comments.
"""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_DEPENDENCY_PREFIX = "-- uses:"


def has_statement(name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def _resolve_definitions(name: str) -> dict[str, str]:
    """Return the SQL for a relation and its transitive dependencies, keyed by name in dependency order."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    definitions = {}
    while sql.startswith(_DEPENDENCY_PREFIX):
        dependencies, sql = sql.removeprefix(_DEPENDENCY_PREFIX).split("\n", 1)
        for dependency in dependencies.split(","):
            definitions |= _resolve_definitions(dependency.strip())
    return definitions | {name: sql}


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for the query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{relation} AS (\n{sql})"
        for relation, sql in _resolve_definitions(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
