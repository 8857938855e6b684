"""Webhook audits, billing, crawl policies, header suggestions and
plain-language filters against plain Python or hand-made cases."""

from __future__ import annotations

import hashlib
import hmac
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from leadspark.operators import activity as AC
from leadspark.operators import crawl as CR
from leadspark.operators import mapping as M
from leadspark.plans import platform
from tests.helpers import odd_dir, sf_dir

START = datetime(2025, 3, 1, 9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_webhook_audit_matches_python(spark, folder):
    path = odd_dir() if folder == "odd" else sf_dir(folder)
    log = spark.read.parquet(f"{path}/webhook_log.parquet").where("body IS NOT NULL").withColumn("at", F.unix_seconds("received_at"))

    def reason(r):
        if r.secret_key is None:
            return "unknown webhook"
        if not (r.sent_timestamp or "").isdigit():
            return "invalid timestamp"
        if abs(r.at - int(r.sent_timestamp)) > 300:
            return "stale timestamp"
        digest = hmac.new(r.secret_key.encode(), f"{r.sent_timestamp}.{r.body}".encode(), hashlib.sha256).hexdigest()
        return None if r.signature == f"sha256={digest}" else "signature mismatch"

    want = sorted((r.delivery_id, str(reason(r))) for r in log.collect())
    got = platform.webhook_signature_audit(spark, path).collect()
    assert sorted((r.delivery_id, str(r.reason)) for r in got) == want
    assert all(r.valid == (r.reason is None) for r in got) and len({w for _, w in want}) >= 4


def test_billing_balances_add_up(spark):
    ws = spark.read.parquet(f"{sf_dir('sf0.01')}/workspaces.parquet")
    stored = {r.workspace_id: r.credit_balance for r in ws.collect()}
    limit = max(r.credit_limit for r in ws.collect() if r.plan_type == "free")
    seen = defaultdict(int)
    rows = platform.billing_event_apply(spark, sf_dir("sf0.01")).collect()
    assert len({r.event_id for r in rows}) == len(rows)
    for r in rows:
        seen[r.workspace_id] += r.ledger_amount
        if r.subscription_status == "cancelled" and r.ledger_type == "adjustment":
            assert r.balance_after == limit and r.ledger_amount < 0 and r.plan_type == "free"
    last = {ws for ws in seen if any(r.workspace_id == ws and r.balance_after == stored[ws] + seen[ws] for r in rows)}
    assert last == set(seen)


def test_crawl_rules_of_their_time(spark):
    days = [START + timedelta(days=d) for d in range(4)]
    policy, robots = (2, 10, 0, 0, None, None, True), (None,) * 7
    rules = [
        ("r1", "default", days[0], *policy, None, None),
        ("r2", "a.example", days[1], 5, 10, 0, 0, 22, 6, True, None, None),
        ("r3", "a.example", days[2], 0, 10, 0, 0, None, None, True, None, None),
        ("r4", "a.example", days[0], *robots, 200, [(False, "/in/"), (True, "/in/open"), (False, "/in/open"), (False, "")]),
        ("r5", "a.example", days[2], *robots, 503, None),
        ("r6", "a.example", days[3], *robots, 404, None),
    ]
    rules = spark.createDataFrame(rules, "rule_id string, domain string, valid_from timestamp, tokens_per_interval int, interval_seconds int, min_delay_ms int, max_delay_ms int, "
                                  "hours_start int, hours_end int, respect_robots boolean, http_status int, rules array<struct<allow:boolean,path:string>>")
    tasks = [("t1", days[0], "/in/x"), ("t2", days[0], "/in/open/x"), ("t3", days[0], "/"), ("t4", days[1], "/"), ("t5", days[2], "/"), ("t6", days[3], "/in/x")]
    tasks = spark.createDataFrame([(i, "a.example", f"https://a.example{p}", None, at) for i, at, p in tasks],
                                  "task_id string, target_domain string, target_url string, started_at timestamp, created_at timestamp")
    got = {r.task_id: (r.robots_allowed, r.within_hours, r.tokens_per_interval) for r in CR.crawl_policy_check(tasks, rules).collect()}
    assert got == {"t1": (False, True, 2), "t2": (True, True, 2), "t3": (True, True, 2), "t4": (True, False, 5), "t5": (False, False, 5), "t6": (True, False, 5)}


def test_refreshes_are_not_reuse(spark):
    hours = [START + timedelta(hours=h) for h in range(5)]
    week = START + timedelta(days=7)
    # The first token is refreshed into the second, then used again.
    rows = [("t1", "u", hours[0], week, None, [hours[1], hours[3]]), ("t2", "u", hours[1], week, None, []), ("t3", "u", hours[4], week, hours[4] + timedelta(hours=1), [])]
    tokens = spark.createDataFrame(rows, "token_id string, user_id string, created_at timestamp, expires_at timestamp, logged_out_at timestamp, used_at array<timestamp>")
    out = {r.token_id: r.reason for r in AC.session_token_cap(*AC.token_sessions(tokens)).collect()}
    assert out == {"t1": "revoked", "t2": "reuse", "t3": "revoked"}


def test_headers_and_queries_use_the_stored_catalogue(spark):
    known = [("email", "inbox"), ("company", "firm"), ("job_title", "job"), ("location", "site"), ("domain", "site")]
    uploads = spark.createDataFrame([("d", ["Firm ", "In-Box", "", "zzzzzz", "SITE"], known)], "document_id string, headers array<string>, known_headers array<struct<field:string,alias:string>>")
    got = [(r.position, r.rank, r.field, r.confidence) for r in M.suggest_field_mappings(uploads).orderBy("position", "rank").collect()]
    assert got == [(1, 1, "company", 100), (2, 1, "email", 83), (5, 1, "location", 100), (5, 2, "domain", 100)]
    # Made-up plain-language queries.
    texts = ["failed job analyst", "firm job Acme firm other", "site oslo success failed", "job", ""]
    queries = spark.createDataFrame([(str(i), "w", t) for i, t in enumerate(texts)], "query_id string, workspace_id string, text string")
    parsed = {(r.query_id, r.field, r.value) for r in M.parse_queries(queries, M.field_names(uploads)).collect()}
    assert parsed == {("0", "status", "failed"), ("0", "job_title", "analyst"), ("1", "job_title", "acme"), ("1", "company", "other"),
                      ("2", "location", "oslo"), ("2", "status", "success")}
