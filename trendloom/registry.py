"""Job registry and reference SQL for job results.

A registered job is a function of (spark, data_dir) that reads the input tables in that directory and returns a
DataFrame. Where its result can be specified exactly, `sql/<job name>.sql` next to its module holds an equivalent
DuckDB query, built on the shared definitions in `sql/shared_definitions.sql`.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_ROOT = Path(__file__).parent
_JOB_PACKAGES = ("plans", "streaming", "analytics", "maintenance", "models")
_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a CLI job under its own name."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for package in _JOB_PACKAGES:
        for module in pkgutil.iter_modules([str(_ROOT / package)]):
            importlib.import_module(f"{__package__}.{package}.{module.name}")
    return dict(sorted(_JOBS.items()))


def get_reference_sql(function: Job) -> str | None:
    """Return a self-contained DuckDB query for the job's expected result, or None if the job has none."""
    sql_path = (
        Path(inspect.getfile(function)).parent / "sql" / f"{function.__name__}.sql"
    )
    return (
        with_shared_definitions(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )


def with_shared_definitions(query: str) -> str:
    """Prepend the shared CTEs, such as `readings` and `valid_videos`, to a DuckDB query."""
    shared_sql = (_ROOT / "sql" / "shared_definitions.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{query})"
