"""Reference SQL that defines each job's expected output independently of its Spark code."""

import inspect
from collections.abc import Callable
from pathlib import Path


def expected_sql(job: Callable) -> str | None:
    """Return the DuckDB query for a job's default arguments, or ``None`` if SQL cannot express it."""
    sql_path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
