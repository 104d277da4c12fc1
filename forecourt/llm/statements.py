"""Reference DuckDB SQL for validating some of the corpus queries on data that fits on one machine."""

from importlib.resources import files


def load_statement(name: str) -> str:
    """Load the statement in ``sql/<name>.sql``, which references the raw tables by name."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
