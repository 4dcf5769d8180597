"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file computes one job's result over tables registered as views under
their own names, with the jobs' default parameters. Tests run the job and
the SQL on the same tables and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of one job."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
