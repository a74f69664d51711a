"""DuckDB reference queries for the jobs, written against views named after the source tables.

Each file independently defines one job's expected result, which tests compare with the job output.
"""

from __future__ import annotations

from importlib.resources import files


def get_job_sql(job_name: str) -> str:
    """Return the reference SQL for the given job."""
    return files(__name__).joinpath(f"{job_name}.sql").read_text(encoding="utf-8")
