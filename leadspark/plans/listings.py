"""Listing jobs: pages of enrichment jobs, of a job's attempts, of the
dead-letter queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.operators import listings as LI
from leadspark.operators import replication as R
from leadspark.plans.params import busiest
from leadspark.session import configure
from leadspark.sources.tables import read_table


def enrichment_jobs_page(spark: SparkSession, folder: str) -> DataFrame:
    """Page 1 (10 per page) of the jobs of the workspace with most jobs."""
    configure(spark)
    jobs = read_table(spark, folder, "enrichment_jobs")
    return LI.enrichment_jobs_page(jobs, busiest(jobs), page=1, page_size=10)


def job_records_page(spark: SparkSession, folder: str) -> DataFrame:
    """Page 2 (10 per page) of the busiest job of the busiest workspace."""
    configure(spark)
    rec = read_table(spark, folder, "enrichment_records")
    ws = busiest(rec)
    job = busiest(rec.where(F.col("workspace_id") == ws), "job_id")
    return LI.job_records_page(rec, job, ws, page=2, page_size=10)


def dead_letter_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Page 1 (10 per page) of the pending dead-letter rows."""
    configure(spark)
    return R.dead_letter_listing(read_table(spark, folder, "dead_letter_queue"), "pending", page=1, page_size=10)
