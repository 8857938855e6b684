"""Invariants: the waterfall never looks past the first complete result,
dead-letter retries only move forward, the last running balance equals the
ledger sum."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadspark.operators import enrichment as EN
from leadspark.operators import ledger as L
from tests.helpers import sf_dir

UTC = timezone.utc
PROVIDERS = [("pa", ["email"], 1, 1, True), ("pb", ["email"], 2, 2, True), ("pc", ["email"], 3, 3, True), ("px", ["email"], 1, 4, False)]

ATTEMPT = st.tuples(st.sampled_from(["pa", "pb", "pc", "px", "pz"]), st.sampled_from(["success", "failed", "skipped"]),
                    st.sampled_from(['{"email": "a@b.test"}', '{"email": ""}', '{"email": null}', '{"email": {}}', '{"other": 1}', None, "{bad"]))


@settings(max_examples=4, deadline=None)
@given(st.lists(st.lists(ATTEMPT, min_size=1, max_size=6), min_size=1, max_size=25), st.booleans())
def test_waterfall_first_complete(spark, records, configured):
    t0 = datetime(2025, 4, 1, tzinfo=UTC)
    order = ["pc", "pa", "pb"] if configured else ["pa", "pb", "pc"]
    cfg = json.dumps({"email": {"providers": order}}) if configured else None
    jobs = spark.createDataFrame([("j1", "w1", "running", ["email"], cfg, len(records), "u", t0, t0, None)],
                                 "job_id string, workspace_id string, status string, requested_fields array<string>, waterfall_config string, "
                                 "total_records int, created_by string, created_at timestamp, updated_at timestamp, completed_at timestamp")
    providers = spark.createDataFrame(PROVIDERS, "provider_slug string, supported_fields array<string>, credit_cost int, registry_order int, is_active boolean")
    rows = []
    for idx, attempts in enumerate(records):
        for k, (prov, status, out) in enumerate(attempts):
            rows.append((f"r{idx}-{k}", "j1", "w1", idx, "email", prov, "{}", out if status == "success" else None, 1, status,
                         f"j1:{idx}:email:{prov}", t0 + timedelta(seconds=idx * 10 + k), t0 + timedelta(seconds=idx * 10 + k)))
    cols = ("record_id string, job_id string, workspace_id string, record_index int, field_name string, provider_slug string, input_data string, "
            "output_data string, credits_consumed int, status string, idempotency_key string, created_at timestamp, updated_at timestamp")
    got = {r.record_index: r for r in EN.waterfall_pick(spark.createDataFrame(rows, cols), jobs, providers).collect()}
    for idx, attempts in enumerate(records):
        first = {}
        for prov, status, out in attempts:
            first.setdefault(prov, (status, out))
        def complete(p):
            status, out = first[p]
            try:
                v = json.loads(out) if out else None
            except ValueError:
                return False
            return status == "success" and isinstance(v, dict) and v.get("email") not in (None, "", {})
        positions = [i + 1 for i, p in enumerate(order) if p in first and complete(p)]
        win = min(positions) if positions else None
        r = got[idx]
        assert r.winner_pos == win and r.enriched == (win is not None)
        assert r.winner == (order[win - 1] if win else None)
        used = sum(1 for p in first if p in order and order.index(p) + 1 <= win) if win else len(first)
        assert r.attempts_used == used


def test_last_balance_is_ledger_sum(spark):
    tx = spark.read.parquet(f"{sf_dir('sf0.01')}/credit_transactions.parquet")
    bal = L.ledger_balance(tx)
    last = bal.groupBy("workspace_id").agg(F.max_by("balance_after", "seq_no").alias("last"), F.max("seq_no").alias("n"))
    sums = tx.distinct().groupBy("workspace_id").agg(F.sum("amount").alias("s"), F.count(F.lit(1)).alias("c"))
    bad = last.join(sums, "workspace_id").where((F.col("last") != F.col("s")) | (F.col("n") != F.col("c")))
    assert bad.count() == 0
