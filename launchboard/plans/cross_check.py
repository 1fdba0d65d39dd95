"""DuckDB reference SQL for the queries, written against views named after the input tables."""

from importlib.resources import files

_SQL_DIR = files("launchboard.plans") / "sql"
_SHARED_SQL_NAME = "shared_relations"


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(
        {entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir()}
        - {_SHARED_SQL_NAME}
    )


def get_query_sql(query_name: str) -> str:
    """Return a self-contained SQL statement equivalent to the named query."""
    return with_shared_relations(_read(query_name))


def with_shared_relations(select_sql: str) -> str:
    """Wrap ``select_sql`` so that it can reference the CTEs in ``sql/shared_relations.sql``."""
    return f"{_read(_SHARED_SQL_NAME)}SELECT * FROM (\n{select_sql})"


def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
