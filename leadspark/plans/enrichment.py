"""Enrichment settlement jobs over all jobs and attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadspark.operators import enrichment as EN
from leadspark.session import configure, work_dir
from leadspark.sources.tables import read_table


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [read_table(spark, folder, n) for n in names]


def field_provider_map(spark: SparkSession, folder: str) -> DataFrame:
    """The ordered providers the waterfall tries for each job and requested field."""
    jobs, providers = _t(spark, folder, "enrichment_jobs", "providers")
    return EN.field_provider_map(jobs, providers).select("job_id", "field", "providers", "first_provider", "provider_count")


def job_input_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Input records that break the rules of a field's first provider."""
    records, jobs, providers = _t(spark, folder, "enrichment_records", "enrichment_jobs", "providers")
    return EN.job_input_validation(records, jobs, providers)


def job_credit_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Each job's credit estimate and whether its workspace balance covers it."""
    jobs, providers, workspaces = _t(spark, folder, "enrichment_jobs", "providers", "workspaces")
    return EN.job_credit_estimate(jobs, providers, workspaces)


def record_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The thousand-record processing batch of every processed input record."""
    (records,) = _t(spark, folder, "enrichment_records")
    return EN.record_batches(records)


def idempotent_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """The first stored attempt per idempotency key, its replays and completeness."""
    (records,) = _t(spark, folder, "enrichment_records")
    return EN.idempotent_attempts(records)


def waterfall_pick(spark: SparkSession, folder: str) -> DataFrame:
    """The winning provider per processed record and requested field."""
    records, jobs, providers = _t(spark, folder, "enrichment_records", "enrichment_jobs", "providers")
    return EN.waterfall_pick(records, jobs, providers).drop("credits_won")


def attempt_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Credits debited and refunded per attempt, against the stored charge."""
    records, providers = _t(spark, folder, "enrichment_records", "providers")
    return EN.attempt_accounting(records, providers)


def enrichment_job_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs rolled up from their attempts: record counts, status and credits."""
    records, jobs, providers = _t(spark, folder, "enrichment_records", "enrichment_jobs", "providers")
    return EN.enrichment_job_rollup(records, jobs, providers).drop("total_records")


def enrichment_job_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per workspace totals over its rolled-up jobs."""
    records, jobs, providers = _t(spark, folder, "enrichment_records", "enrichment_jobs", "providers")
    return EN.enrichment_job_summary(EN.enrichment_job_rollup(records, jobs, providers))


def enrichment_job_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Run the settlement pipeline, writing its tables under a fresh folder
    of the session's checkpoint folder, and return the job table."""
    records, jobs, providers, workspaces = _t(spark, folder, "enrichment_records", "enrichment_jobs", "providers", "workspaces")
    return EN.settle(spark, records, jobs, providers, workspaces, work_dir(spark, "settlement"))


def enriched_lead_list(spark: SparkSession, folder: str) -> DataFrame:
    """The finished lead list of every job."""
    records, jobs, providers = _t(spark, folder, "enrichment_records", "enrichment_jobs", "providers")
    return EN.enriched_lead_list(records, jobs, providers)
