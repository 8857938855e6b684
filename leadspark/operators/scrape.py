"""Scrape job roll-ups: status from task outcomes, progress, stored results,
backlog priority and completion notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadspark.operators.ordering import chunked_positions

FINISHED = ("completed", "failed", "timeout")
WEBHOOK_RESULTS_LIMIT = 100


def scrape_job_rollup(jobs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per job: completed and failed task counts and the status they imply."""
    counts = tasks.groupBy("job_id").agg(
        F.count_if(F.col("status") == "completed").cast("long").alias("completed_tasks"),
        F.count_if(F.col("status") == "failed").cast("long").alias("failed_tasks"),
    )
    j = jobs.select("job_id", "total_tasks", "webhook_url").join(counts, "job_id", "left")
    comp = F.coalesce(F.col("completed_tasks"), F.lit(0)).cast("long")
    fail = F.coalesce(F.col("failed_tasks"), F.lit(0)).cast("long")
    done = comp + fail
    status = (
        F.when(done >= F.col("total_tasks"), F.when(fail == 0, F.lit("completed")).when(comp == 0, F.lit("failed")).otherwise(F.lit("partially_completed")))
        .when(done > 0, F.lit("running"))
        .otherwise(F.lit("queued"))
    )
    return j.select("job_id", "total_tasks", comp.alias("completed_tasks"), fail.alias("failed_tasks"), status.alias("status"), "webhook_url")


def scrape_job_progress(jobs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per job: finished tasks over planned tasks as a half-up percentage."""
    fin = tasks.where(F.col("status").isin(*FINISHED)).groupBy("job_id").agg(F.count(F.lit(1)).alias("finished_tasks"))
    j = jobs.select("job_id", "workspace_id", F.col("total_tasks").alias("planned")).join(fin, "job_id", "left")
    finished = F.coalesce(F.col("finished_tasks"), F.lit(0)).cast("long")
    pct = F.when(F.col("planned") == 0, F.lit(0)).otherwise(F.floor(F.lit(100.0) * finished / F.col("planned") + 0.5))
    return j.select("job_id", "workspace_id", F.col("planned").cast("int"), finished.alias("finished_tasks"), pct.cast("int").alias("progress_pct"))


def scrape_job_results(tasks: DataFrame, job_id: str | None = None) -> DataFrame:
    """Stored results of completed tasks, of one job or all."""
    t = tasks if job_id is None else tasks.where(F.col("job_id") == job_id)
    t = t.where((F.col("status") == "completed") & F.col("result").isNotNull())
    return t.select("task_id", "job_id", "target_url", "target_type", "result", "completed_at")


def scrape_task_priority(tasks: DataFrame, jobs: DataFrame) -> DataFrame:
    """Pending tasks in queue order: single-task (or unknown) jobs first, then
    smaller jobs, then oldest first.  Positions are chunked by (priority,
    hour), so no single task orders the whole backlog."""
    backlog = tasks.where(F.col("status") == "pending").select("task_id", "job_id", "created_at")
    j = backlog.join(jobs.select("job_id", "total_tasks"), "job_id", "left")
    priority = F.when(F.col("total_tasks").isNull() | (F.col("total_tasks") == 1), F.lit(0)).otherwise(F.col("total_tasks")).cast("int")
    j = j.withColumn("priority", priority)
    ranked = chunked_positions(
        j,
        [],
        [F.col("priority").asc(), F.col("created_at").asc(), F.col("task_id").asc()],
        F.struct(F.col("priority"), F.date_trunc("hour", F.col("created_at"))),
        position="queue_position",
    )
    return ranked.select("task_id", "job_id", "priority", F.col("queue_position").cast("long"))


def scrape_webhook_payload(jobs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Completion notification of each finished job with a webhook; task
    results are embedded only for jobs planned at <= 100 tasks, so the
    collected list per job is bounded."""
    roll = scrape_job_rollup(jobs, tasks).where(
        F.col("status").isin("completed", "failed", "partially_completed") & F.col("webhook_url").isNotNull()
    )
    small = roll.where(F.col("total_tasks") <= WEBHOOK_RESULTS_LIMIT).select("job_id")
    done = tasks.where((F.col("status") == "completed") & F.col("result").isNotNull()).join(small, "job_id", "left_semi")
    res = done.groupBy("job_id").agg(F.array_sort(F.collect_list(F.struct("task_id", "result"))).alias("_r"))
    res = res.select("job_id", F.transform("_r", lambda x: F.struct(x["task_id"].alias("task_id"), F.try_parse_json(x["result"]).alias("result"))).alias("results"))
    j = roll.join(res, "job_id", "left")
    results = F.when(F.col("total_tasks") <= WEBHOOK_RESULTS_LIMIT, F.coalesce(F.col("results"), F.array().cast(res.schema["results"].dataType)))
    payload = F.struct(
        "job_id", "status",
        F.struct(F.col("total_tasks"), F.col("completed_tasks"), F.col("failed_tasks")).alias("summary"),
        results.alias("results"),
    )
    return j.select("job_id", "webhook_url", F.to_json(payload, {"ignoreNullFields": "false"}).alias("payload"))
