"""DuckDB SQL reference implementations of selected corpus jobs: exact, but not scalable."""

from importlib.resources import files


def get_statement(name: str) -> str:
    """Return the SQL statement for job ``name``, which queries views of the input tables."""
    return (files(__name__) / f"{name}.sql").read_text("utf-8")
