"""Paged listings of jobs, attempt rows and dead-letter rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadspark.operators.ordering import page_of


def enrichment_jobs_page(jobs: DataFrame, ws: str, page: int, page_size: int) -> DataFrame:
    """A page of a workspace's jobs, newest first, with positions and total."""
    j = jobs.where(F.col("workspace_id") == ws)
    p = page_of(j, [F.col("created_at").desc(), F.col("job_id").asc()], page, page_size)
    return p.select("job_id", "status", "requested_fields", "total_records", "created_at", "position", "total")


def job_records_page(records: DataFrame, job_id: str, ws: str, page: int, page_size: int) -> DataFrame:
    """A page of one job's distinct attempt rows in a workspace, oldest first."""
    r = records.where((F.col("job_id") == job_id) & (F.col("workspace_id") == ws)).distinct()
    p = page_of(r, [F.col("created_at").asc(), F.col("record_id").asc()], page, page_size)
    return p.select(
        "record_id", "record_index", "field_name", "provider_slug", "status", "credits_consumed", "created_at", "position", "total"
    )
