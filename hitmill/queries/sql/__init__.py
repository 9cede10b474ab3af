"""Reference implementations of the exact (non-approximate) queries in DuckDB SQL, over views named after the tables.

The statements favour clear correctness over performance and share no code with the Spark jobs.
They document what each query returns, and the tests compare the two implementations.
In a SQL file, `${name}` expands to the statement in `name.sql` as a subquery.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__name__)


def list_statement_names() -> list[str]:
    """Return the sorted names of the queries that have a SQL statement."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load a query's SQL, recursively expanding `${name}` placeholders into subqueries."""
    template = _SQL_DIR.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{([\w/]+)\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
