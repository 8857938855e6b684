"""Dashboards over a materialised, month-partitioned event table equal the
dashboards computed from the raw tables, and the scan prunes months."""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

from leadspark.operators import dashboards as D
from leadspark.operators import enrichment as EN
from leadspark.operators import events as E
from tests.helpers import assert_same_rows, sf_dir

UTC = timezone.utc


def test_event_table_dashboards(spark):
    d = sf_dir("sf0.01")
    records = spark.read.parquet(f"{d}/enrichment_records.parquet")
    jobs = spark.read.parquet(f"{d}/enrichment_jobs.parquet")
    events = E.enrichment_events(records, jobs)
    path = tempfile.mkdtemp(prefix="events-") + "/enrichment_events"
    E.write_event_table(events, path, mode="overwrite")
    stored = spark.read.parquet(path)
    ws = records.groupBy("workspace_id").count().orderBy("count", ascending=False).first().workspace_id
    start, end = datetime(2025, 3, 1, tzinfo=UTC), datetime(2025, 6, 30, 23, 59, 59, tzinfo=UTC)
    for op in (D.enrichment_summary, D.enrichment_by_provider, D.enrichment_by_field):
        assert_same_rows(op(stored, ws, start, end).toPandas(), op(events, ws, start, end).toPandas())
    plan = D.enrichment_by_provider(stored, ws, start, end)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_month" in plan and "2025-03" in plan


def test_settlement_picks_first_attempts_once(spark, monkeypatch):
    d = sf_dir("sf0.001")
    records, jobs, providers, workspaces = (spark.read.parquet(f"{d}/{t}.parquet") for t in ("enrichment_records", "enrichment_jobs", "providers", "workspaces"))
    want = E.enrichment_events(records, jobs).toPandas()
    asked = []
    first = E.first_attempts
    for module in (E, EN):
        monkeypatch.setattr(module, "first_attempts", lambda rows: asked.append(1) or first(rows))
    out = tempfile.mkdtemp(prefix="settled-")
    EN.settle(spark, records, jobs, providers, workspaces, out)
    assert len(asked) == 1
    assert_same_rows(spark.read.parquet(f"{out}/events").drop("event_month").toPandas(), want)


def test_winners_group_attempts_once(spark):
    # Made-up attempts: two fields of a record, an unlisted provider, no index, no field, an unknown job.
    tries = spark.createDataFrame(
        [("j", 0, "email", "b", True, 2), ("j", 0, "email", "a", False, 1), ("j", 0, "phone", "x", True, 5), ("j", 1, None, "a", True, 1),
         ("j", None, "email", "a", True, 1), ("k", 0, "email", "a", True, 1), (None, 0, "email", "a", True, 1)],
        "job_id string, record_index int, field string, provider_slug string, complete boolean, credits_consumed int",
    )
    jobs = spark.createDataFrame(
        [("j", "w", 2, "done", None, ["email", "phone", None])],
        "job_id string, workspace_id string, total_records int, status string, waterfall_config string, requested_fields array<string>",
    )
    providers = spark.createDataFrame([("a", 1, True, ["email"]), ("b", 2, True, ["email", "phone"])], "provider_slug string, registry_order int, is_active boolean, supported_fields array<string>")
    picks = EN.waterfall_pick(None, jobs, providers, attempts=tries)
    got = {(r.record_index, r.field): (r.winner, r.winner_pos, r.attempts_used, r.credits_won) for r in picks.collect()}
    nothing = {(i, f): (None, None, 0, 0) for i in (0, 1, None) for f in ("email", "phone", None)}
    assert got == nothing | {(0, "email"): ("b", 2, 2, 2), (0, "phone"): (None, None, 1, 0)}
    plan = picks._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [job_id") == 1
