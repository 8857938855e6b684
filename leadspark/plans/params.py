"""Default parameters of the ready-to-run jobs.

Dashboards and listings are per workspace.  The default workspace is the
busiest one of the table the job reads (most rows; ties by smallest id), so
the job exercises the largest share of the data; it is one small aggregate.
The default range is calendar year 2025, both ends inclusive.  Reference
times ("as of") are fixed so results are reproducible.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UTC = timezone.utc
RANGE_START = datetime(2025, 1, 1, 0, 0, 0, tzinfo=UTC)
RANGE_END = datetime(2025, 12, 31, 23, 59, 59, 999999, tzinfo=UTC)
AS_OF = datetime(2026, 1, 1, 0, 0, 0, tzinfo=UTC)


def busiest(df: DataFrame, key: str = "workspace_id") -> str | None:
    """The value of ``key`` with the most rows (ties: smallest value)."""
    row = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .orderBy(F.desc("count"), F.asc(key))
        .select(key)
        .first()
    )
    return None if row is None else row[0]

# Replay time of the dead-letter jobs: mid-year, so some pending rows are due
# and some are not yet.
REPLAY_AS_OF = datetime(2025, 7, 1, 0, 0, 0, tzinfo=UTC)
