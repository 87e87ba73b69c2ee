"""Reference implementations of the queries in plain DuckDB SQL, used to test the Spark jobs.

Each definition lives at ``sql/QUERY.sql`` in its query's package. It references the input tables by name, along with
the common table expressions in ``trip_views.sql``. No job runs this SQL.
"""

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def has_sql_definition(query: Callable) -> bool:
    """Return whether the query has a SQL definition. Model outputs and random samples cannot be reproduced in SQL."""
    return _sql_file_path(query).is_file()


def load_sql_definition(query: Callable) -> str:
    """Load a self-contained SQL statement that returns the same rows as ``query``."""
    return inline_trip_views(_sql_file_path(query).read_text(encoding="utf-8"))


def inline_trip_views(statement: str) -> str:
    """Prepend the shared trip CTEs to make a statement self-contained."""
    views = files(__package__).joinpath("trip_views.sql").read_text(encoding="utf-8")
    return f"{views}SELECT * FROM (\n{statement}\n)"


def _sql_file_path(query: Callable) -> Traversable:
    return files(query.__module__.rpartition(".")[0]).joinpath(
        "sql", f"{query.__name__}.sql"
    )
