"""The platform's raw tables, one Parquet file or folder each.

A *folder* holds ``<table>.parquet`` per table.  Reading goes through
``spark.read.parquet`` so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "providers",
    "workspaces",
    "memberships",
    "enrichment_jobs",
    "enrichment_records",
    "credit_transactions",
    "scrape_jobs",
    "scrape_tasks",
    "contacts",
    "change_feed",
    "dead_letter_queue",
    "api_requests",
    "crawl_rules",
    "refresh_tokens",
    "webhook_log",
    "saved_documents",
)


def table_path(folder: str, name: str) -> str:
    """Path of a table's Parquet file in a folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder`` as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))


def table_schema(spark: SparkSession, folder: str, name: str):
    """The stored schema of a table (used to declare streaming sources)."""
    return spark.read.parquet(table_path(folder, name)).schema


def table_state(spark: SparkSession, folder: str, name: str) -> tuple[int, int]:
    """Size and last change of a table's file or folder: another pair means
    that the table has changed."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getContentSummary(path).getLength(), files.getFileStatus(path).getModificationTime()
