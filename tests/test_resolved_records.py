"""Golden records, lead lists, plan histories, workflow runs, purges, CSV
archives and the refreshed index against plain Python over the same tables."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from leadspark.operators import purge as P
from leadspark.operators.contacts import CONTACT_FIELDS
from leadspark.plans import contacts, dashboards, enrichment, ledger, platform, search
from tests.helpers import odd_dir, sf_dir

FOLDERS = ["sf0.01", "odd"]


def _path(folder: str) -> str:
    return odd_dir() if folder == "odd" else sf_dir(folder)


def _rows(folder: str, sql: str) -> list[dict]:
    """Rows of a query over the tables of the folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(_path(folder)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{_path(folder)}/{name}')")
    cur = con.execute(sql)
    names = [c[0] for c in cur.description]
    return [dict(zip(names, r, strict=True)) for r in cur.fetchall()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_golden_records_match_union_find(spark, folder):
    rows = _rows(folder, "SELECT * FROM contacts")
    parent = {r["contact_id"]: r["contact_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    first = {}
    for r in rows:
        email = (r["email"] or "").strip(" ").lower()
        digits = "".join(c for c in r["phone"] or "" if c in "0123456789")
        for key in (("e", email) if email else None, ("p", digits) if len(digits) >= 7 else None):
            if key:
                a, b = find(r["contact_id"]), find(first.setdefault((r["workspace_id"], key), r["contact_id"]))
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for r in rows:
        groups[find(r["contact_id"])].append(r)
    want = {}
    for root, members in groups.items():
        members.sort(key=lambda r: (-r["updated_at"].timestamp(), r["contact_id"]))
        best = [next((m[f] for m in members if m[f] is not None and m[f].strip(" ")), None) for f in CONTACT_FIELDS]
        want[root] = (members[0]["workspace_id"], len(members), *best)
    got = {r.golden_id: (r.workspace_id, r.members, *[r[f] for f in CONTACT_FIELDS]) for r in contacts.contact_golden_records(spark, _path(folder)).collect()}
    assert got == want
    assert any(n > 2 for _, n, *_ in want.values())


def test_groups_over_long_chains(spark):
    from leadspark.operators.golden import linked_groups

    # A chain of 60 nodes, and a hub that 200 nodes share.
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]
    hub = [(f"h{i:03d}", "h100") for i in range(200)]
    got = dict(linked_groups(spark.createDataFrame(chain + hub, "a string, b string")).collect())
    assert got == {f"c{i:03d}": "c000" for i in range(1, 61)} | {f"h{i:03d}": "h000" for i in range(1, 200)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_lead_list(spark, folder):
    leads = enrichment.enriched_lead_list(spark, _path(folder)).toPandas()
    assert not leads.duplicated(["job_id", "record_index"]).any()
    picks = enrichment.waterfall_pick(spark, _path(folder)).toPandas()
    won = picks[picks.enriched & picks.field.isin(["email", "phone", "company_info", "job_title", "social_profiles"])]
    found = leads.groupby("job_id").fields_found.sum()
    assert found[found > 0].to_dict() == won.groupby("job_id").size().to_dict()
    stored = defaultdict(list)
    for r in _rows(folder, "SELECT * FROM enrichment_records"):
        stored[r["job_id"], r["record_index"]].append(r)
    winner = {(r.job_id, r.record_index, r.field): r.winner for r in won.itertuples()}
    for lead in leads.itertuples():
        rows = stored[lead.job_id, lead.record_index]
        first = min(rows, key=lambda r: (r["created_at"], r["record_id"]))
        given = json.loads(first["input_data"])
        value = given.get("email")
        assert lead.input_email == (value if isinstance(value, str) else None)
        for field in ("email", "company_info"):
            w = winner.get((lead.job_id, lead.record_index, field))
            value = getattr(lead, field)
            assert (value is None) == (w is None)
            if w is not None:
                outputs = [json.loads(r["output_data"])[field] for r in rows
                           if r["provider_slug"] == w and r["status"] == "success" and r["idempotency_key"].split(":")[2] == field
                           and r["output_data"].endswith("}")]
                assert (value if field == "email" else json.loads(value)) in outputs


def _history(events: list[dict]) -> list[tuple]:
    """The plan periods of one workspace's events, by a loop over them."""
    plan, credits, sub = "free", 0, None
    periods = [["free", None, None, 0, 0]]
    for e in sorted(events, key=lambda e: (e["created_at"], e["event_id"])):
        before, grant, pack, kind = plan, 0, 0, e["event_type"]
        named = e["plan_slug"] is not None and e["plan_credits"] is not None
        if kind == "checkout.session.completed":
            if (e["pack_credits"] or 0) > 0:
                pack = e["pack_credits"]
            elif e["subscription_id"] is not None and named:
                plan, credits, sub = e["plan_slug"], e["plan_credits"], e["subscription_id"]
                grant = credits
        elif sub is not None and e["subscription_id"] == sub:
            if kind == "invoice.payment_succeeded" and e["billing_reason"] != "subscription_create":
                grant = credits
            elif kind == "customer.subscription.updated" and named:
                plan, credits = e["plan_slug"], e["plan_credits"]
            elif kind == "customer.subscription.deleted":
                plan, credits, sub = "free", 0, None
        if plan != before:
            periods[-1][2] = e["created_at"]
            periods.append([plan, e["created_at"], None, 0, 0])
        periods[-1][3] += grant
        periods[-1][4] += pack
    return [(i + 1, *p) for i, p in enumerate(periods)]


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_plan_history_matches_a_loop(spark, folder):
    events = defaultdict(dict)
    for r in _rows(folder, "SELECT * FROM webhook_log ORDER BY received_at, delivery_id"):
        events[r["workspace_id"]].setdefault(r["event_id"], r)
    want = {(ws, *p) for ws, es in events.items() for p in _history(list(es.values()))}
    df = ledger.subscription_history(spark, _path(folder))
    got = df.toPandas()

    def utc(t):
        return None if pd.isna(t) else t.tz_localize("UTC").to_pydatetime()

    rows = {(r.workspace_id, r.period_no, r.plan, utc(r.started_at), utc(r.ended_at), r.plan_credits, r.pack_credits) for r in got.itertuples()}
    assert len(got) == len(want) and rows == want


OPERATIONS = {
    "equals": lambda a, b: a == b, "contains": lambda a, b: b in a, "starts_with": str.startswith, "ends_with": str.endswith,
    "gt": lambda a, b: a > b, "lt": lambda a, b: a < b, "gte": lambda a, b: a >= b, "lte": lambda a, b: a <= b,
}


@pytest.mark.parametrize("folder", FOLDERS)
def test_workflow_runs(spark, folder):
    people = defaultdict(list)
    for c in _rows(folder, "SELECT * FROM contacts"):
        people[c["workspace_id"]].append(c)
    flows = defaultdict(dict)
    for d in _rows(folder, "SELECT * FROM saved_documents ORDER BY version, version_id"):
        flows[d["document_id"]][d["version"]] = d
    want = {}
    for flow, versions in flows.items():
        last = graph = versions[max(versions)]
        while graph is not None and graph["restored_version"] is not None:
            graph = versions.get(graph["restored_version"])
        nodes = {}
        for n in (graph or {}).get("nodes") or []:
            nodes.setdefault(n["node_id"], n)
        bad = any(n["type"] == "filter" and (n["field"] not in CONTACT_FIELDS or n["operator"] not in OPERATIONS) for n in nodes.values())
        counts = dict.fromkeys(nodes, 0)
        for c in [] if bad else people[last["workspace_id"]]:
            seen, todo = set(), [i for i, n in nodes.items() if n["type"] == "data_source"]
            while todo:
                i = todo.pop()
                n = nodes.get(i)
                if n is None or i in seen:
                    continue
                if n["type"] == "filter" and (c[n["field"]] is None or not OPERATIONS[n["operator"]](c[n["field"]], n["value"])):
                    continue
                seen.add(i)
                todo += [e["target"] for e in graph["edges"] if e["source"] == i]
            for i in seen:
                counts[i] += 1
        for i, n in nodes.items():
            want[flow, i] = (last["version"], n["type"], "failed" if bad else "completed", None if bad else counts[i])
    got = {(r.workflow_id, r.node_id): (r.version, r.type, r.status, r.contacts) for r in platform.workflow_run(spark, _path(folder)).collect()}
    assert got == want


def test_purge_removes_only_the_listed_workspaces(spark, tmp_path):
    tables = {t: spark.read.parquet(f"{sf_dir('sf0.01')}/{t}.parquet") for t in P.PURGED_TABLES}
    busy = tables["contacts"].groupBy("workspace_id").count().orderBy(F.desc("count")).first()[0]
    ids = spark.createDataFrame([(busy,), (busy,), ("no such workspace",)], "workspace_id string")
    report = {r.table_name: (r.removed, r.kept) for r in P.purge_workspaces(tables, ids, str(tmp_path / "once")).collect()}
    after = {t: spark.read.parquet(f"{tmp_path}/once/{t}.parquet") for t in P.PURGED_TABLES}
    assert report["workspaces"][0] == 1 and report["contacts"][0] > 0
    for t, df in after.items():
        assert sum(report[t]) == tables[t].count() and df.columns == tables[t].columns
        assert df.where(F.col("workspace_id") == busy).isEmpty()
    jobs = tables["enrichment_jobs"].where(F.col("workspace_id") == busy)
    assert after["enrichment_records"].join(jobs, "job_id", "left_semi").isEmpty()
    assert all(r.removed == 0 for r in P.purge_workspaces(after, ids, str(tmp_path / "twice")).collect())


def test_csv_archive_counts_and_order(spark):
    lines = dashboards.event_csv_archive(spark, sf_dir("sf0.01")).toPandas()
    want = _rows("sf0.01", """
        SELECT workspace_id, 'credits' AS kind, count(DISTINCT transaction_id) AS n FROM credit_transactions WHERE year(created_at) = 2025 GROUP BY ALL
        UNION ALL SELECT t.workspace_id, 'scraping', count(*) FROM scrape_tasks t JOIN scrape_jobs j USING (job_id) WHERE year(t.created_at) = 2025 GROUP BY ALL""")
    assert {(r["workspace_id"], r["kind"]): r["n"] for r in want} == (lines.groupby(["workspace_id", "kind"]).size() - 1).to_dict()
    for (ws, kind), part in lines.sort_values("line_no").groupby(["workspace_id", "kind"]):
        assert list(part.line_no) == list(range(len(part)))
        assert part.line.iloc[0].startswith("event_id,workspace_id,")
        assert all(line.split(",")[1] == ws for line in part.line.iloc[1:])
