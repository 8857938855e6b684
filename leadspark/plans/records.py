"""Attempt-row report jobs: hygiene, output-key completeness, quality
scores and the JSON-lines export."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leadspark.operators import records as RC
from leadspark.plans.params import AS_OF, UTC, busiest
from leadspark.session import configure
from leadspark.sources.tables import read_table


def _records(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_table(spark, folder, "enrichment_records")


def hygiene_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Attempt rows per workspace by recency of update, as of 2026-01-01."""
    return RC.hygiene_counts(_records(spark, folder), AS_OF)


def field_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each workspace's attempt rows whose output has each key."""
    return RC.field_completeness(_records(spark, folder))


def quality_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Confidence, freshness and per-key verdicts of every attempt's output, as of 2026-01-01."""
    return RC.quality_scores(_records(spark, folder), AS_OF)


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quality bands per workspace, as of 2026-01-01."""
    return RC.quality_summary(RC.quality_scores(_records(spark, folder), AS_OF))


def records_export(spark: SparkSession, folder: str) -> DataFrame:
    """Successful attempts of the busiest workspace created March-September 2025."""
    r = _records(spark, folder)
    return RC.records_export(
        r, busiest(r), status="success",
        date_from=datetime(2025, 3, 1, tzinfo=UTC), date_to=datetime(2025, 9, 30, 23, 59, 59, tzinfo=UTC),
    )
