"""Ready-to-run jobs: each takes (spark, folder) and returns a DataFrame.

A job reads the tables it needs from ``folder``, fixes its parameters to
documented defaults (see :mod:`leadspark.plans.params`) and calls the
operators.  Where a job's result can be stated in plain SQL, the statement
lives beside it as ``<job>.sql``; it runs on DuckDB with the tables
registered as views under their own names and is used to test the job.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    """The SQL text stating the result of job ``name``."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
