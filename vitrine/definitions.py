"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each is stored in the ``sql`` directory next to the query's code. They are written for clarity, not for scale,
and the tests validate the Spark jobs against them. ``{{name}}`` inlines another definition as a subquery.
"""

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def load_sql_definition(name: str) -> str:
    """Load the SQL definition called ``name``, which queries the tables of a dataset directory."""
    paths = list(PACKAGE_DIR.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise KeyError(f"expected one SQL definition of {name}, found {len(paths)}")
    return read_sql(paths[0])


def read_sql(path: Path) -> str:
    """Read a SQL file and expand its ``{{name}}`` placeholders into subqueries."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_sql_definition(match[1])})",
        path.read_text("utf-8"),
    )
