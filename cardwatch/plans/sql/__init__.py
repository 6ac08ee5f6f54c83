"""Readable DuckDB reference implementations, used to test the queries expressible in plain SQL.

Each input table must be registered as a view with the same name. A `$name` placeholder in a file
expands to the query in `name.sql`.
"""

from importlib.resources import files
from string import Template


def equivalent_sql(name: str) -> str | None:
    """Return the reference SQL for the named query, or None if it has none."""
    sql_file = files(__package__) / f"{name}.sql"
    if not sql_file.is_file():
        return None
    template = Template(sql_file.read_text())
    subqueries = {
        identifier: f"(\n{equivalent_sql(identifier)})"
        for identifier in template.get_identifiers()
    }
    return template.substitute(subqueries)
