"""Reference implementations of the queries in plain DuckDB SQL, used to verify their results independently.

Each statement is stored in the ``sql`` folder of its query's package and expects the lake's tables as
views. The statements favor obvious correctness on small data over performance.
"""

from importlib.resources import files


def load_query_sql(package: str, name: str) -> str:
    """Return the complete SQL for the named query, e.g. ``load_query_sql("plans", "listing_job")``."""
    return with_shared_definitions(
        (files("bestiary") / package / "sql" / f"{name}.sql").read_text("utf-8")
    )


def with_shared_definitions(statement: str) -> str:
    """Prepend the definitions in ``shared_terms.sql`` to the statement."""
    definitions = (files(__name__) / "shared_terms.sql").read_text("utf-8")
    return f"{definitions}SELECT * FROM (\n{statement})"
