"""Deleting workspaces with everything that belongs to them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadspark.sources.sinks import write_table

#: Tables that hold rows of workspaces; users, logs and payment events stay.
PURGED_TABLES = (
    "workspaces", "memberships", "enrichment_jobs", "enrichment_records", "credit_transactions",
    "scrape_jobs", "scrape_tasks", "contacts", "saved_documents",
)
#: Tables whose rows also go with their job.
JOB_OF = {"enrichment_records": "enrichment_jobs", "scrape_tasks": "scrape_jobs"}


def without_workspaces(tables: dict[str, DataFrame], ids: DataFrame) -> dict[str, DataFrame]:
    """What remains of each table when the workspaces of ``ids``
    (workspace_id, may repeat) are deleted.  Ids that name no stored workspace
    delete nothing."""
    gone = tables["workspaces"].join(ids.select("workspace_id"), "workspace_id", "left_semi").select("workspace_id").distinct()
    kept = {}
    for name in PURGED_TABLES:
        rows = tables[name].join(gone, "workspace_id", "left_anti")
        if name in JOB_OF:
            jobs = tables[JOB_OF[name]].join(gone, "workspace_id", "left_semi").select("job_id").distinct()
            rows = rows.join(jobs, "job_id", "left_anti")
        kept[name] = rows.select(*tables[name].columns)
    return kept


def purge_workspaces(tables: dict[str, DataFrame], ids: DataFrame, out: str) -> DataFrame:
    """Write the remaining rows of every table as ``<out>/<table>.parquet`` and
    report, per table, how many stored rows were removed and kept.

    The stored tables are left as they are: the caller switches to the new
    folder once all of it is written.  Both counts come from the files' own
    row counts, so a task that runs twice counts once."""
    spark = ids.sparkSession
    counts = []
    for name, rows in without_workspaces(tables, ids).items():
        path = f"{out}/{name}.parquet"
        write_table(rows, path)
        kept = spark.read.schema(rows.schema).parquet(path).count()
        counts.append((name, tables[name].count() - kept, kept))
    return spark.createDataFrame(counts, "table_name string, removed long, kept long")
