"""Reference DuckDB SQL that reproduces the jobs' exact results from views of the input tables.

The queries favour clarity over scalability and share no code with the jobs; the tests compare
their outputs. A ``$name`` placeholder expands to ``name.sql`` from this package or ``parts``.
"""

from importlib.resources import files
from string import Template

_FOLDER = files(__name__)


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(
        f.name.removesuffix(".sql")
        for f in _FOLDER.iterdir()
        if f.name.endswith(".sql")
    )


def render_statement(name: str) -> str:
    """Render the SQL template ``name``, recursively inlining its dependencies as subqueries."""
    sql_file = _FOLDER / f"{name}.sql"
    if not sql_file.is_file():
        sql_file = _FOLDER / "parts" / sql_file.name
    template = Template(sql_file.read_text("utf-8"))
    subqueries = {
        key: f"(\n{render_statement(key)})" for key in template.get_identifiers()
    }
    return template.substitute(subqueries)
