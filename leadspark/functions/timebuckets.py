"""Time buckets for dashboards: hour, day, or week starting Sunday (UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRANULARITIES = ("hour", "day", "week")


def bucket(ts: Column, granularity: str) -> Column:
    """Start of the hour / day / Sunday-week holding ``ts``.

    Spark truncates weeks to Monday, so the timestamp is shifted one day
    forward, truncated, and shifted back.
    """
    if granularity not in GRANULARITIES:
        raise ValueError(f"granularity must be one of {GRANULARITIES}")
    if granularity == "week":
        shifted = ts + F.expr("INTERVAL 1 DAY")
        return F.date_trunc("week", shifted) - F.expr("INTERVAL 1 DAY")
    return F.date_trunc(granularity, ts)


# Preset dashboard ranges, back from "now".
PRESETS = {"24h": 1, "7d": 7, "30d": 30, "90d": 90}


def resolve_time_range(now, preset: str | None = None, start=None, end=None):
    """(start, end) of a dashboard query.

    A preset counts back from ``now``; a custom range needs start < end,
    and an end not after ``now``; with neither, the last
    30 days.  Raises ValueError for an invalid request.
    """
    from datetime import timedelta

    if preset is not None:
        if preset not in PRESETS:
            raise ValueError(f"preset must be one of {sorted(PRESETS)}")
        return now - timedelta(days=PRESETS[preset]), now
    if start is None and end is None:
        return now - timedelta(days=30), now
    if start is None or end is None:
        raise ValueError("a custom range needs start and end")
    if not start < end:
        raise ValueError("start must be before end")
    if end > now:
        raise ValueError("end must not be in the future")
    return start, end
