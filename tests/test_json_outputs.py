"""JSON outputs against plain-Python constructions: the attempt export,
quality verdicts per output key, and scrape completion payloads."""

from __future__ import annotations

import json
import math
from datetime import datetime, timezone

import pandas as pd

from leadspark.operators import records as RC
from leadspark.operators import scrape as SC
from tests.helpers import sf_dir

UTC = timezone.utc


def _maybe_json(text):
    if text is None:
        return None
    try:
        return json.loads(text)
    except ValueError:
        return text


def test_records_export_documents(spark):
    records = spark.read.parquet(f"{sf_dir('sf0.01')}/enrichment_records.parquet")
    ws = records.groupBy("workspace_id").count().orderBy("count", ascending=False).first().workspace_id
    got = RC.records_export(records, ws, status="success").toPandas().sort_values("position")
    src = records.toPandas().drop_duplicates()
    src = src[(src.workspace_id == ws) & (src.status == "success")].sort_values(["created_at", "record_id"], ascending=[False, True])
    assert list(got.record_id) == list(src.record_id) and list(got.position) == list(range(1, len(src) + 1))
    for doc, (_, r) in zip(got.json, src.iterrows()):
        d = json.loads(doc)
        want = {
            "record_id": r.record_id, "job_id": r.job_id, "provider_slug": r.provider_slug,
            "field_name": r.field_name if isinstance(r.field_name, str) else None, "status": r.status,
            "credits_consumed": int(r.credits_consumed), "error_reason": r.error_reason if isinstance(r.error_reason, str) else None,
            "created_at": pd.Timestamp(r.created_at).strftime("%Y-%m-%dT%H:%M:%S.") + f"{pd.Timestamp(r.created_at).microsecond // 1000:03d}Z",
            "input_data": _maybe_json(r.input_data), "output_data": _maybe_json(r.output_data),
        }
        assert d == want


def test_quality_field_verdicts(spark):
    records = spark.read.parquet(f"{sf_dir('sf0.01')}/enrichment_records.parquet")
    as_of = datetime(2026, 1, 1, tzinfo=UTC)
    got = {r.record_id: r for r in RC.quality_scores(records, as_of).collect()}
    for r in records.toPandas().drop_duplicates().itertuples():
        out = None
        try:
            out = json.loads(r.output_data) if r.output_data else None
        except ValueError:
            pass
        out = out if isinstance(out, dict) else {}
        fresh = math.floor((as_of.replace(tzinfo=None) - pd.Timestamp(r.updated_at).to_pydatetime()).total_seconds() / 86400)
        missing = {k for k, v in out.items() if v is None or v == ""}
        conf = 0 if not out else math.floor(100 * (len(out) - len(missing)) / len(out) + 0.5)
        verdict = {k: "missing" if k in missing else ("stale" if fresh > 90 else "good") for k in out}
        g = got[r.record_id]
        assert (g.confidence, g.freshness_days, dict(g.field_scores or {})) == (conf, fresh, verdict)


def test_scrape_payloads(spark):
    d = sf_dir("sf0.1")
    jobs = spark.read.parquet(f"{d}/scrape_jobs.parquet")
    tasks = spark.read.parquet(f"{d}/scrape_tasks.parquet")
    roll = {r.job_id: r for r in SC.scrape_job_rollup(jobs, tasks).collect()}
    t = tasks.toPandas()
    got = SC.scrape_webhook_payload(jobs, tasks).collect()
    assert got
    for r in got:
        p = json.loads(r.payload)
        j = roll[r.job_id]
        assert j.status in ("completed", "failed", "partially_completed") and r.webhook_url
        assert p["summary"] == {"total_tasks": j.total_tasks, "completed_tasks": j.completed_tasks, "failed_tasks": j.failed_tasks}
        done = t[(t.job_id == r.job_id) & (t.status == "completed") & t.result.notna()].sort_values("task_id")
        if j.total_tasks <= 100:
            assert p["results"] == [{"task_id": x.task_id, "result": _maybe_json(x.result)} for x in done.itertuples()]
        else:
            assert p["results"] is None
