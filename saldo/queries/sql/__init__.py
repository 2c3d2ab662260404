"""Reference implementations of the queries in DuckDB SQL, using the same table names.

The statements apply the business rules literally, day by day and row by row, and share no code
with the Spark jobs. The tests compare the results of the two. In a SQL file, the placeholder
``$name`` expands to the statement in ``name.sql``, in this directory or in ``parts``.
"""

from importlib.resources import files
from string import Template


def get_query_sql(name: str) -> str:
    """Return the SQL for the named query with all placeholders recursively expanded."""
    sql_dir = files(__name__)
    path = sql_dir / f"{name}.sql"
    if not path.is_file():
        path = sql_dir / "parts" / f"{name}.sql"
    template = Template(path.read_text(encoding="utf-8"))
    subqueries = {
        key: f"(\n{get_query_sql(key)})" for key in template.get_identifiers()
    }
    return template.substitute(subqueries)
