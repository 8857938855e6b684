"""Scrape job jobs: roll-ups, progress, results, backlog order, notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadspark.operators import scrape as SC
from leadspark.session import configure
from leadspark.sources.tables import read_table


def _t(spark: SparkSession, folder: str):
    configure(spark)
    return read_table(spark, folder, "scrape_jobs"), read_table(spark, folder, "scrape_tasks")


def scrape_job_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Scrape jobs with completed and failed task counts and their status."""
    jobs, tasks = _t(spark, folder)
    return SC.scrape_job_rollup(jobs, tasks).drop("webhook_url")


def scrape_job_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Progress percentage of every scrape job."""
    jobs, tasks = _t(spark, folder)
    return SC.scrape_job_progress(jobs, tasks)


def scrape_job_results(spark: SparkSession, folder: str) -> DataFrame:
    """Stored results of all jobs' completed tasks."""
    _, tasks = _t(spark, folder)
    return SC.scrape_job_results(tasks)


def scrape_task_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Pending scrape tasks in queue order."""
    jobs, tasks = _t(spark, folder)
    return SC.scrape_task_priority(tasks, jobs)


def scrape_webhook_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Completion notifications of finished scrape jobs with a webhook."""
    jobs, tasks = _t(spark, folder)
    return SC.scrape_webhook_payload(jobs, tasks)
