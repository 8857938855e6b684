"""Dashboard aggregations over the event tables.

Every dashboard takes a workspace id and an inclusive time range
``start <= created_at <= end``; that predicate is applied first so it reaches
the Parquet scan (and the month partitions of a materialised event table).
The result of each aggregation is tiny (one row, or one row per provider,
field, domain or bucket), so the plan is scan -> filter -> partial hash
aggregate -> small shuffle -> final aggregate.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadspark.functions.numbers import pct_half_up, rate_half_even
from leadspark.functions.timebuckets import bucket


def in_range(df: DataFrame, ws: str, start: datetime, end: datetime, ts: str = "created_at") -> DataFrame:
    """Rows of workspace ``ws`` with start <= ts <= end (both ends inclusive).

    On a materialised event table (partitioned by ``event_month``) the
    matching month range is added as well: Spark does not derive a
    partition predicate from the timestamp range by itself.
    """
    cond = (F.col("workspace_id") == F.lit(ws)) & (F.col(ts) >= F.lit(start)) & (F.col(ts) <= F.lit(end))
    if "event_month" in df.columns:
        utc = timezone.utc
        lo = start.astimezone(utc).strftime("%Y-%m") if start.tzinfo else start.strftime("%Y-%m")
        hi = end.astimezone(utc).strftime("%Y-%m") if end.tzinfo else end.strftime("%Y-%m")
        cond = cond & F.col("event_month").between(lo, hi)
    return df.where(cond)


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def _one_row(df: DataFrame, aggs: list[Column]) -> DataFrame:
    """Global aggregate: exactly one row even for empty input."""
    return df.agg(*aggs)


# ---- enrichment -------------------------------------------------------------

def enrichment_summary(events: DataFrame, ws: str, start: datetime, end: datetime) -> DataFrame:
    """One row: attempt counts by outcome, success rate (half-even), credits and mean duration; zeros for an empty range."""
    e = in_range(events, ws, start, end)
    agg = _one_row(
        e,
        [
            F.count(F.lit(1)).alias("total_attempts"),
            _count_if(F.col("status") == "success").alias("success_count"),
            _count_if(F.col("status") == "failed").alias("failure_count"),
            _count_if(F.col("status") == "skipped").alias("skipped_count"),
            F.coalesce(F.sum("credits_consumed"), F.lit(0)).cast("long").alias("total_credits"),
            F.coalesce(F.avg("duration_ms"), F.lit(0.0)).alias("avg_duration_ms"),
        ],
    )
    return agg.select(
        "total_attempts",
        "success_count",
        "failure_count",
        "skipped_count",
        rate_half_even(F.col("success_count"), F.col("total_attempts")).alias("success_rate"),
        "total_credits",
        "avg_duration_ms",
    )


def enrichment_by_provider(events: DataFrame, ws: str, start: datetime, end: datetime) -> DataFrame:
    """Per provider: attempts, outcomes, success rate, credits and mean duration, most attempts first."""
    e = in_range(events, ws, start, end)
    g = e.groupBy("provider_slug").agg(
        F.count(F.lit(1)).alias("attempts"),
        _count_if(F.col("status") == "success").alias("success_count"),
        _count_if(F.col("status") == "failed").alias("failure_count"),
        F.sum("credits_consumed").cast("long").alias("total_credits"),
        F.avg("duration_ms").alias("avg_duration_ms"),
    )
    return g.select(
        "provider_slug",
        "attempts",
        "success_count",
        "failure_count",
        rate_half_even(F.col("success_count"), F.col("attempts")).alias("success_rate"),
        "total_credits",
        "avg_duration_ms",
    ).orderBy(F.desc("attempts"), F.asc("provider_slug"))


def enrichment_by_field(events: DataFrame, ws: str, start: datetime, end: datetime) -> DataFrame:
    """Per enriched field: attempts, outcomes and success rate, most attempts first."""
    e = in_range(events, ws, start, end)
    g = e.groupBy(F.col("enrichment_field").alias("field")).agg(
        F.count(F.lit(1)).alias("attempts"),
        _count_if(F.col("status") == "success").alias("success_count"),
        _count_if(F.col("status") == "failed").alias("failure_count"),
    )
    return g.select(
        "field",
        "attempts",
        "success_count",
        "failure_count",
        rate_half_even(F.col("success_count"), F.col("attempts")).alias("success_rate"),
    ).orderBy(F.desc("attempts"), F.asc("field"))


def enrichment_over_time(events: DataFrame, ws: str, start: datetime, end: datetime, granularity: str = "day") -> DataFrame:
    """Per hour, day or Sunday week with attempts: attempts, successes and failures (no gap filling)."""
    e = in_range(events, ws, start, end)
    return (
        e.groupBy(bucket(F.col("created_at"), granularity).alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            _count_if(F.col("status") == "success").alias("success_count"),
            _count_if(F.col("status") == "failed").alias("failure_count"),
        )
        .orderBy("bucket")
    )


# ---- scraping ---------------------------------------------------------------

def scraping_summary(events: DataFrame, ws: str, start: datetime, end: datetime) -> DataFrame:
    """One row: task totals, completed, failed, success rate and mean duration; zeros for an empty range."""
    e = in_range(events, ws, start, end)
    agg = _one_row(
        e,
        [
            F.count(F.lit(1)).alias("total_tasks"),
            _count_if(F.col("status") == "completed").alias("completed_count"),
            _count_if(F.col("status") == "failed").alias("failed_count"),
            F.coalesce(F.avg("duration_ms"), F.lit(0.0)).alias("avg_duration_ms"),
        ],
    )
    return agg.select(
        "total_tasks",
        "completed_count",
        "failed_count",
        rate_half_even(F.col("completed_count"), F.col("total_tasks")).alias("success_rate"),
        "avg_duration_ms",
    )


def scraping_by_domain(events: DataFrame, ws: str, start: datetime, end: datetime) -> DataFrame:
    """Per domain: tasks, outcomes, success rate and mean duration, most tasks first."""
    e = in_range(events, ws, start, end)
    g = e.groupBy(F.col("target_domain").alias("domain")).agg(
        F.count(F.lit(1)).alias("total_tasks"),
        _count_if(F.col("status") == "completed").alias("completed_count"),
        _count_if(F.col("status") == "failed").alias("failed_count"),
        F.avg("duration_ms").alias("avg_duration_ms"),
    )
    return g.select(
        "domain",
        "total_tasks",
        "completed_count",
        "failed_count",
        rate_half_even(F.col("completed_count"), F.col("total_tasks")).alias("success_rate"),
        "avg_duration_ms",
    ).orderBy(F.desc("total_tasks"), F.asc("domain"))


def scraping_by_type(events: DataFrame, ws: str, start: datetime, end: datetime) -> DataFrame:
    """Per target type: tasks, outcomes and success rate, most tasks first."""
    e = in_range(events, ws, start, end)
    g = e.groupBy("target_type").agg(
        F.count(F.lit(1)).alias("total_tasks"),
        _count_if(F.col("status") == "completed").alias("completed_count"),
        _count_if(F.col("status") == "failed").alias("failed_count"),
    )
    return g.select(
        "target_type",
        "total_tasks",
        "completed_count",
        "failed_count",
        rate_half_even(F.col("completed_count"), F.col("total_tasks")).alias("success_rate"),
    ).orderBy(F.desc("total_tasks"), F.asc("target_type"))


def scraping_over_time(events: DataFrame, ws: str, start: datetime, end: datetime, granularity: str = "day") -> DataFrame:
    """Per hour, day or Sunday week with tasks: totals, completed and failed (no gap filling)."""
    e = in_range(events, ws, start, end)
    return (
        e.groupBy(bucket(F.col("created_at"), granularity).alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("total_tasks"),
            _count_if(F.col("status") == "completed").alias("completed_count"),
            _count_if(F.col("status") == "failed").alias("failed_count"),
        )
        .orderBy("bucket")
    )


def top_scrape_domains(events: DataFrame, ws: str, start: datetime, end: datetime, n: int = 10) -> DataFrame:
    """The n domains with the most tasks (ties by domain); a top-k report."""
    e = in_range(events, ws, start, end)
    g = e.groupBy(F.col("target_domain").alias("domain")).agg(
        F.count(F.lit(1)).alias("total_tasks"),
        _count_if(F.col("status") == "completed").alias("completed_count"),
    )
    top = g.orderBy(F.desc("total_tasks"), F.asc("domain")).limit(n)
    w = Window.orderBy(F.desc("total_tasks"), F.asc("domain"))
    # ``top`` holds at most n rows, so the global window runs on a tiny frame.
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "domain", "total_tasks", "completed_count"
    )


# ---- credits ----------------------------------------------------------------

def credit_summary(events: DataFrame, ws: str, start: datetime, end: datetime) -> DataFrame:
    """One row: debited, refunded and topped-up credits and net consumption; zeros for an empty range."""
    e = in_range(events, ws, start, end)

    def total(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("transaction_type") == kind, F.col("amount"))), F.lit(0)).cast("long")

    agg = _one_row(e, [total("debit").alias("total_debited"), total("refund").alias("total_refunded"), total("topup").alias("total_topped_up")])
    return agg.select("*", (F.col("total_debited") - F.col("total_refunded")).alias("net_consumed"))


def _with_share(grouped: DataFrame, key: str) -> DataFrame:
    # The grouped frame has one row per provider / source: the global
    # window for the total runs on that small frame, not on the events.
    total = F.sum("credits").over(Window.partitionBy())
    return grouped.select(key, "credits", pct_half_up(F.col("credits"), total).alias("percentage"))


def credit_by_provider(events: DataFrame, ws: str, start: datetime, end: datetime) -> DataFrame:
    """Debited credits per provider with their share of the total (half-up percent)."""
    e = in_range(events, ws, start, end).where(F.col("transaction_type") == "debit")
    g = e.groupBy("provider_slug").agg(F.sum("amount").cast("long").alias("credits"))
    return _with_share(g, "provider_slug").orderBy(F.desc("credits"), F.asc_nulls_first("provider_slug"))


def credit_by_source(events: DataFrame, ws: str, start: datetime, end: datetime) -> DataFrame:
    """Credits of every type per source with their share of the total (half-up percent)."""
    e = in_range(events, ws, start, end)
    g = e.groupBy("source").agg(F.sum("amount").cast("long").alias("credits"))
    return _with_share(g, "source").orderBy(F.desc("credits"), F.asc("source"))


def credit_over_time(events: DataFrame, ws: str, start: datetime, end: datetime, granularity: str = "day") -> DataFrame:
    """Debited, refunded and topped-up credits per hour, day or Sunday week (no gap filling)."""
    e = in_range(events, ws, start, end)

    def total(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("transaction_type") == kind, F.col("amount"))), F.lit(0)).cast("long")

    return (
        e.groupBy(bucket(F.col("created_at"), granularity).alias("bucket"))
        .agg(total("debit").alias("debited"), total("refund").alias("refunded"), total("topup").alias("topped_up"))
        .orderBy("bucket")
    )


# ---- request log ------------------------------------------------------------

def api_request_metrics(requests: DataFrame) -> DataFrame:
    """Per UTC day: totals, server errors, success % (half-up) and mean latency."""
    g = requests.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("total"),
        _count_if(F.col("status_code") >= 500).alias("errors"),
        F.sum("response_ms").cast("long").alias("sum_ms"),
    )
    return g.select(
        "day",
        "total",
        "errors",
        F.when(F.col("total") == 0, F.lit(100.0))
        .otherwise(pct_half_up(F.col("total") - F.col("errors"), F.col("total")))
        .alias("success_rate"),
        F.floor(F.col("sum_ms") / F.col("total") + 0.5).cast("long").alias("avg_response_ms"),
    ).orderBy("day")


EVENT_EXPORT_COLUMNS = (
    "event_id", "workspace_id", "job_id", "record_id", "provider_slug", "enrichment_field", "status",
    "credits_consumed", "duration_ms", "error_category", "created_at", "job_created_at",
)


def events_csv_export(events: DataFrame, ws: str, start: datetime, end: datetime) -> DataFrame:
    """RFC 4180 lines of a workspace's events in a range, oldest first, with
    the fixed header as line 0.  Line numbers come from chunked positions
    (by hour), not from a single-task window."""
    from leadspark.functions.text import csv_line, ts_text
    from leadspark.operators.ordering import chunked_positions

    e = in_range(events, ws, start, end)
    cols = [ts_text(F.col(c)) if c in ("created_at", "job_created_at") else F.col(c).cast("string") for c in EVENT_EXPORT_COLUMNS]
    body = e.select("record_id", "created_at", csv_line(*cols).alias("line"))
    body = chunked_positions(
        body, [], [F.col("created_at").asc(), F.col("record_id").asc()], F.date_trunc("hour", F.col("created_at")), position="line_no"
    )
    header = events.sparkSession.createDataFrame([(0, ",".join(EVENT_EXPORT_COLUMNS))], "line_no long, line string")
    return header.unionByName(body.select(F.col("line_no").cast("long"), "line"))


SCRAPE_EXPORT_COLUMNS = (
    "event_id", "workspace_id", "job_id", "task_id", "target_domain", "target_type", "status",
    "duration_ms", "proxy_used", "error_category", "created_at", "job_created_at",
)
CREDIT_EXPORT_COLUMNS = (
    "event_id", "workspace_id", "transaction_type", "amount", "source", "reference_id", "provider_slug", "created_at",
)


def event_csv_archive(kinds: dict[str, tuple[DataFrame, tuple[str, ...]]], start: datetime, end: datetime) -> DataFrame:
    """RFC 4180 lines of all workspaces' events in a range (both ends
    inclusive), one export per workspace and kind with its header as line 0.

    ``kinds`` maps a kind to its events and their columns in file order.  Lines
    are numbered by day within an export, so a busy workspace's export is
    spread over as many tasks as it has days."""
    from leadspark.functions.text import csv_line, ts_text
    from leadspark.operators.ordering import chunked_positions

    lines = None
    for kind, (events, columns) in kinds.items():
        e = events.where(F.col("created_at").between(F.lit(start), F.lit(end)))
        cells = [ts_text(F.col(c)) if c in ("created_at", "job_created_at") else F.col(c).cast("string") for c in columns]
        body = e.select("workspace_id", "event_id", "created_at", csv_line(*cells).alias("line"))
        order = [F.col("created_at").asc(), F.col("event_id").asc()]
        body = chunked_positions(body, ["workspace_id"], order, F.to_date("created_at"), position="line_no")
        header = e.select("workspace_id").distinct().select("workspace_id", F.lit(0).cast("long").alias("line_no"), F.lit(",".join(columns)).alias("line"))
        part = header.unionByName(body.select("workspace_id", F.col("line_no").cast("long"), "line"))
        part = part.select("workspace_id", F.lit(kind).alias("kind"), "line_no", "line")
        lines = part if lines is None else lines.unionByName(part)
    return lines


def write_csv_archive(lines: DataFrame, path: str) -> None:
    """Write each export below ``workspace_id=.../kind=...`` as text part files
    in line order, header first."""
    n = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["workspace_id", "kind", "line_no"]
    ordered = lines.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ordered.select("workspace_id", "kind", "line").write.partitionBy("workspace_id", "kind").text(path)
