"""Event tables: the deduplicated, denormalised rows the dashboards read.

* enrichment events: one row per attempt (exact copies once, and among rows
  sharing an idempotency key only the earliest by created_at then record_id),
  inner-joined to its job.
* scrape events: one row per scrape task, inner-joined to its job.
* credit events: one row per ledger transaction with the ledger types mapped
  to the dashboard's debit / refund / topup.

At scale these are materialised once (see ``write_event_table``) partitioned
by month and clustered by workspace, and every dashboard reads them with a
workspace + time predicate that reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadspark.functions.numbers import duration_ms


def first_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Keep the first row per ``key`` by ``order`` (ascending).

    Exact copies share the key and tie on the order, so this also removes
    them: one shuffle on ``key`` does both jobs.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def distinct_records(records: DataFrame, *columns: str) -> DataFrame:
    """Attempt rows with exact copies removed (rows equal in ``record_id`` are
    copies).  With ``columns``, only ``record_id`` and those are read."""
    return (records.select("record_id", *columns) if columns else records).distinct()


def first_attempts(records: DataFrame) -> DataFrame:
    """One attempt per idempotency key: the earliest created_at, then smallest record_id."""
    return first_per_key(records, "idempotency_key", ["created_at", "record_id"])


def enrichment_events(records: DataFrame, jobs: DataFrame, attempts: DataFrame | None = None) -> DataFrame:
    """Denormalised enrichment events (attempt joined to its job).  ``attempts``
    are the first attempts of ``records``, where a caller already has them."""
    attempts = attempts if attempts is not None else first_attempts(records)
    j = jobs.select("job_id", F.col("created_at").alias("job_created_at"))
    return attempts.join(j, "job_id", "inner").select(
        F.col("record_id").alias("event_id"),
        "workspace_id",
        "job_id",
        "record_id",
        "provider_slug",
        F.coalesce("field_name", F.lit("unknown")).alias("enrichment_field"),
        "status",
        F.col("credits_consumed").cast("int").alias("credits_consumed"),
        duration_ms(F.col("created_at"), F.col("updated_at")).alias("duration_ms"),
        F.col("error_reason").alias("error_category"),
        "created_at",
        "job_created_at",
    )


def workspace_enrichment_events(records: DataFrame, jobs: DataFrame, ws: str) -> DataFrame:
    """The enrichment events of workspace ``ws`` without deduplicating the
    whole attempt table.

    Rows competing for an idempotency key share its job (the key starts with
    the job id), so only the attempts of candidate jobs - the workspace's
    jobs and the jobs its attempt rows name - need the first-per-key
    window.  Both candidate sources are filtered scans; the shuffle for the
    window covers that subset only.  The result equals
    ``enrichment_events(records, jobs)`` restricted to ``workspace_id = ws``.
    """
    candidate_jobs = (
        jobs.where(F.col("workspace_id") == ws).select("job_id")
        .unionByName(records.where(F.col("workspace_id") == ws).select("job_id"))
        .distinct()
    )
    subset = records.join(candidate_jobs, "job_id", "left_semi")
    return enrichment_events(subset, jobs).where(F.col("workspace_id") == ws)


def scrape_events(tasks: DataFrame, jobs: DataFrame) -> DataFrame:
    """Denormalised scrape events (task joined to its job)."""
    j = jobs.select("job_id", F.col("created_at").alias("job_created_at"))
    return tasks.join(j, "job_id", "inner").select(
        F.col("task_id").alias("event_id"),
        "workspace_id",
        "job_id",
        "task_id",
        F.coalesce("target_domain", F.lit("unknown")).alias("target_domain"),
        F.coalesce("target_type", F.lit("unknown")).alias("target_type"),
        "status",
        F.coalesce("duration_ms", F.lit(0)).cast("int").alias("duration_ms"),
        "proxy_used",
        F.col("error_message").alias("error_category"),
        "created_at",
        "job_created_at",
    )


def credit_type(transaction_type, amount, description):
    """Ledger type -> dashboard type (debit / refund / topup)."""
    return (
        F.when(transaction_type == "usage", F.lit("debit"))
        .when(transaction_type == "refund", F.lit("refund"))
        .when((transaction_type == "purchase") & F.coalesce(description.startswith("Refund:"), F.lit(False)), F.lit("refund"))
        .when(transaction_type.isin("purchase", "bonus"), F.lit("topup"))
        .when(transaction_type == "adjustment", F.when(amount > 0, F.lit("topup")).otherwise(F.lit("debit")))
    )


def credit_events_of(transactions: DataFrame) -> DataFrame:
    """Credit events of ledger rows (no deduplication; see :func:`credit_events`)."""
    return transactions.select(
        F.col("transaction_id").alias("event_id"),
        "transaction_id",
        "workspace_id",
        credit_type(F.col("transaction_type"), F.col("amount"), F.col("description")).alias("transaction_type"),
        F.abs(F.col("amount")).cast("int").alias("amount"),
        F.coalesce("description", F.lit("manual")).alias("source"),
        "reference_id",
        F.lit(None).cast("string").alias("provider_slug"),
        "created_at",
    )


def credit_events(transactions: DataFrame, ws: str | None = None) -> DataFrame:
    """Credit events, one per distinct ledger transaction.

    Copies are identical rows, so a workspace filter is applied before the
    deduplication (it keeps or drops all copies alike) and reaches the scan.
    """
    t = transactions if ws is None else transactions.where(F.col("workspace_id") == ws)
    return credit_events_of(t.distinct())


def with_event_month(df: DataFrame, ts: str = "created_at") -> DataFrame:
    """Add the month partition column (yyyy-MM of the event time)."""
    return df.withColumn("event_month", F.date_format(F.col(ts), "yyyy-MM"))


def write_event_table(df: DataFrame, path: str, mode: str = "append", partitions: int | None = None) -> None:
    """Write events partitioned by month, each file holding a contiguous
    range of (workspace, time), so both partition pruning and row-group
    min/max skipping apply to the dashboards' workspace + range predicate.

    Range partitioning on (month, workspace, time) spreads a month - and a
    workspace holding a large share of it - over many writer tasks instead
    of one task per month.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        with_event_month(df)
        .repartitionByRange(n, "event_month", "workspace_id", "created_at")
        .sortWithinPartitions("event_month", "workspace_id", "created_at")
        .write.mode(mode)
        .partitionBy("event_month")
        .parquet(path)
    )
