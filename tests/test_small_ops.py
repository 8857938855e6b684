"""Time ranges, keyset pages, index status upserts, mapping replacement,
and typed-result validation."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadspark.functions.timebuckets import resolve_time_range
from leadspark.operators import mapping as M
from leadspark.operators import search as SE
from leadspark.operators.ordering import keyset_page
from tests.helpers import sf_dir

UTC = timezone.utc
NOW = datetime(2025, 6, 1, 12, 0, tzinfo=UTC)


@settings(max_examples=100, deadline=None)
@given(st.integers(1, 800), st.integers(1, 800))
def test_custom_ranges(offset, span):
    start = NOW - timedelta(days=offset)
    end = start + timedelta(days=span)
    if end > NOW:
        with pytest.raises(ValueError):
            resolve_time_range(NOW, start=start, end=end)
    else:
        assert resolve_time_range(NOW, start=start, end=end) == (start, end)


def test_presets_and_default():
    assert resolve_time_range(NOW, "7d") == (NOW - timedelta(days=7), NOW)
    assert resolve_time_range(NOW) == (NOW - timedelta(days=30), NOW)
    with pytest.raises(ValueError):
        resolve_time_range(NOW, "2w")
    with pytest.raises(ValueError):
        resolve_time_range(NOW, start=NOW, end=NOW)


def test_keyset_pages_cover_table(spark):
    tasks = spark.read.parquet(f"{sf_dir('sf0.01')}/scrape_tasks.parquet").select("task_id")
    seen, cursor = [], None
    while True:
        page, cursor = keyset_page(tasks, "task_id", cursor, 50)
        seen.extend(r.task_id for r in page.collect())
        if cursor is None:
            break
    assert seen == sorted(r.task_id for r in tasks.collect())


def test_index_status_upsert_keeps_old_values(spark):
    cur = spark.createDataFrame([("w1", "ready", 10), ("w2", "ready", 5)], "workspace_id string, status string, documents int")
    upd = spark.createDataFrame([("w1", None, 12), ("w3", "building", None)], "workspace_id string, status string, documents int")
    got = {r.workspace_id: (r.status, r.documents) for r in SE.upsert_index_status(cur, upd).collect()}
    assert got == {"w1": ("ready", 12), "w2": ("ready", 5), "w3": ("building", None)}


def test_replace_mappings(spark):
    old = spark.createDataFrame(
        [("w1", "crm", "email", "email"), ("w1", "crm", "phone", "phone"), ("w1", "other", "email", "mail"), ("w2", "crm", "email", "email")],
        "workspace_id string, integration string, contact_field string, crm_field string",
    )
    new = spark.createDataFrame([("company", "company")], "contact_field string, crm_field string")
    got = sorted(tuple(r) for r in M.replace_mappings(old, new, "w1", "crm").collect())
    assert got == sorted([("w1", "crm", "company", "company"), ("w1", "other", "email", "mail"), ("w2", "crm", "email", "email")])


def test_sync_history_runs_and_node_results(spark):
    from leadspark.operators import activity as AC

    t0 = datetime(2025, 5, 1, tzinfo=UTC)
    # Made-up sync runs and workflow runs.
    hist = spark.createDataFrame(
        [(f"s{i:02d}", "w1", "crm" if i % 3 else "other", t0 + timedelta(hours=i)) for i in range(40)],
        "sync_id string, workspace_id string, integration string, started_at timestamp",
    )
    got = [r.sync_id for r in AC.sync_history(hist, "w1", "crm").collect()]
    want = [f"s{i:02d}" for i in sorted((i for i in range(40) if i % 3), reverse=True)]
    assert got == want
    assert [r.sync_id for r in AC.sync_history(hist, "w1", "crm", limit=20).collect()] == want[:20]
    runs = spark.createDataFrame(
        [(f"r{i}", "wf", t0 + timedelta(days=i), {"n1": ("completed", "data_source"), "n2": ("completed" if i % 2 else "failed", "filter")})
         for i in range(5)],
        "run_id string, workflow_id string, started_at timestamp, node_results map<string,struct<status:string,type:string>>",
    )
    page = AC.workflow_runs(runs, "wf", 1, 2).collect()
    assert [r.run_id for r in page] == ["r4", "r3"] and page[0].total == 5
    roll = {(r.type, r.status): r["count"] for r in AC.node_results_rollup(runs).collect()}
    assert roll == {("data_source", "completed"): 5, ("filter", "completed"): 2, ("filter", "failed"): 3}
