"""DuckDB reference queries that define each corpus job's expected output independently of Spark."""

from collections.abc import Callable
from importlib import resources


def load_job_sql(job: Callable) -> str:
    """Read the ``.sql`` file named after the job."""
    return (resources.files(__package__) / f"{job.__name__}.sql").read_text("utf-8")
