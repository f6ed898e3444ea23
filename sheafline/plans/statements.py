"""DuckDB reference queries that define a job's expected output independently of Spark."""

from collections.abc import Callable
from importlib import resources


def load_job_sql(job: Callable) -> str | None:
    """Return the job's ``.sql`` query with the shared views prepended, or None if it has none."""
    sql_file = (
        resources.files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    )
    return (
        with_record_views(sql_file.read_text("utf-8")) if sql_file.is_file() else None
    )


def with_record_views(query: str) -> str:
    """Build a complete statement by prepending the shared record views to a query."""
    views_file = resources.files(__package__) / "record_views.sql"
    return f"{views_file.read_text('utf-8')}SELECT * FROM (\n{query})"
