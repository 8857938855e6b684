"""Page jobs over the archived HTML and target URLs of scrape tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadspark.operators import pages as P
from leadspark.session import configure
from leadspark.sources.tables import read_table


def _tasks(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_table(spark, folder, "scrape_tasks")


def page_text_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Plain text of every archived page."""
    return P.page_text_clean(_tasks(spark, folder))


def jsonld_entities(spark: SparkSession, folder: str) -> DataFrame:
    """The first wanted JSON-LD entity of every archived page."""
    return P.jsonld_entities(_tasks(spark, folder))


def company_page_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Company fields from archived company pages."""
    return P.company_page_extraction(_tasks(spark, folder))


def job_posting_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Job posting fields from archived posting pages."""
    return P.job_posting_extraction(_tasks(spark, folder))


def profile_page_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Profile fields from archived profile pages."""
    return P.profile_page_extraction(_tasks(spark, folder))


def scrape_result_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, normalised results of every archived page, by target type."""
    return P.scrape_result_extraction(_tasks(spark, folder))


def url_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised target URL and raw domain of every scrape task."""
    return P.url_normalization(_tasks(spark, folder))


def url_safety_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scheme and literal-private-address safety of every scrape target URL."""
    return P.url_safety_report(_tasks(spark, folder))
