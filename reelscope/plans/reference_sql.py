"""Reference SQL for the jobs, one ``sql/<job>.sql`` file per job.

Each file is DuckDB SQL over the tables registered as views under their own
names and states the rows its job must return.  The test suite runs both and
compares them; jobs whose result is random, solver-dependent or open-ended
have no file.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL of job ``name``, or None when it has none."""
    path = resources.files("reelscope.plans").joinpath("sql", f"{name}.sql")
    return path.read_text(encoding="utf-8") if path.is_file() else None
