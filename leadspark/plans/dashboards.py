"""Dashboard jobs: enrichment, scraping and credit breakdowns of the busiest
workspace over 2025, and the daily request-log metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadspark.operators import dashboards as D
from leadspark.operators import events as E
from leadspark.plans.params import RANGE_END, RANGE_START, busiest
from leadspark.session import configure, work_dir
from leadspark.sources.sinks import stored
from leadspark.sources.tables import read_table


def _enrichment(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    configure(spark)
    records = read_table(spark, folder, "enrichment_records")
    ws = busiest(records)
    return E.workspace_enrichment_events(records, read_table(spark, folder, "enrichment_jobs"), ws), ws


def _scraping(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    configure(spark)
    tasks = read_table(spark, folder, "scrape_tasks")
    events = E.scrape_events(tasks, read_table(spark, folder, "scrape_jobs"))
    return events, busiest(tasks)


def _credits(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    configure(spark)
    ledger = read_table(spark, folder, "credit_transactions")
    ws = busiest(ledger)
    return E.credit_events(ledger, ws), ws


def enrichment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Attempt outcome counts, success rate, credits and mean duration of the busiest workspace in 2025."""
    ev, ws = _enrichment(spark, folder)
    return D.enrichment_summary(ev, ws, RANGE_START, RANGE_END)


def enrichment_by_provider(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest workspace's 2025 attempts per provider, most attempts first."""
    ev, ws = _enrichment(spark, folder)
    return D.enrichment_by_provider(ev, ws, RANGE_START, RANGE_END)


def enrichment_by_field(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest workspace's 2025 attempts per enriched field."""
    ev, ws = _enrichment(spark, folder)
    return D.enrichment_by_field(ev, ws, RANGE_START, RANGE_END)


def enrichment_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest workspace's 2025 attempts per Sunday-started week."""
    ev, ws = _enrichment(spark, folder)
    return D.enrichment_over_time(ev, ws, RANGE_START, RANGE_END, "week")


def scraping_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Scrape task totals, outcomes, success rate and mean duration of the busiest workspace in 2025."""
    ev, ws = _scraping(spark, folder)
    return D.scraping_summary(ev, ws, RANGE_START, RANGE_END)


def scraping_by_domain(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest workspace's 2025 scrape tasks per domain."""
    ev, ws = _scraping(spark, folder)
    return D.scraping_by_domain(ev, ws, RANGE_START, RANGE_END)


def scraping_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest workspace's 2025 scrape tasks per target type."""
    ev, ws = _scraping(spark, folder)
    return D.scraping_by_type(ev, ws, RANGE_START, RANGE_END)


def scraping_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest workspace's 2025 scrape tasks per day."""
    ev, ws = _scraping(spark, folder)
    return D.scraping_over_time(ev, ws, RANGE_START, RANGE_END, "day")


def top_scrape_domains(spark: SparkSession, folder: str) -> DataFrame:
    """The ten domains with the most scrape tasks of the busiest workspace in 2025."""
    ev, ws = _scraping(spark, folder)
    return D.top_scrape_domains(ev, ws, RANGE_START, RANGE_END)


def credit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Debited, refunded and topped-up credits of the busiest ledger workspace in 2025."""
    ev, ws = _credits(spark, folder)
    return D.credit_summary(ev, ws, RANGE_START, RANGE_END)


def credit_by_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Debited credits per provider of the busiest ledger workspace in 2025, with shares."""
    ev, ws = _credits(spark, folder)
    return D.credit_by_provider(ev, ws, RANGE_START, RANGE_END)


def credit_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Credits per source over all types of the busiest ledger workspace in 2025, with shares."""
    ev, ws = _credits(spark, folder)
    return D.credit_by_source(ev, ws, RANGE_START, RANGE_END)


def credit_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Credit movements per hour of the busiest ledger workspace in 2025."""
    ev, ws = _credits(spark, folder)
    return D.credit_over_time(ev, ws, RANGE_START, RANGE_END, "hour")


def api_request_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, server errors, success percentage and mean latency per day."""
    configure(spark)
    return D.api_request_metrics(read_table(spark, folder, "api_requests"))


def events_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest workspace's 2025 enrichment events as CSV lines, header first."""
    ev, ws = _enrichment(spark, folder)
    return D.events_csv_export(ev, ws, RANGE_START, RANGE_END)


def event_csv_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every workspace's 2025 scraping and credit exports, which
    are also written as CSV files per workspace and kind."""
    configure(spark)
    scraping = E.scrape_events(read_table(spark, folder, "scrape_tasks"), read_table(spark, folder, "scrape_jobs"))
    credit = E.credit_events(read_table(spark, folder, "credit_transactions"))
    kinds = {"scraping": (scraping, D.SCRAPE_EXPORT_COLUMNS), "credits": (credit, D.CREDIT_EXPORT_COLUMNS)}
    lines = stored(D.event_csv_archive(kinds, RANGE_START, RANGE_END), "event-lines")
    D.write_csv_archive(lines, f"{work_dir(spark, 'event-archive')}/csv")
    return lines
