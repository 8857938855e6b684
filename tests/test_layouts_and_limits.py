"""Tables stored in other layouts, and rules without hidden limits."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from leadspark.functions.jsonfields import is_json_object
from leadspark.operators import activity as A
from leadspark.operators import records as R
from leadspark.operators import sanitize as S
from leadspark.operators import workflows
from leadspark.operators.workflows import run_workflows, workflow_versions

START = datetime(2025, 1, 1)


def test_text_after_an_object_is_not_an_object(spark):
    cases = {'{"a":1}': True, ' {"a":{"b":[1,2]}} ': True, "{}": True, '{"a":1} x': False, '{"a":1},{"b":2}': False,
             '{"a":1},"w":2': False, '{"a":1}]': False, "[1]": False, "1": False, "": False, '{"a":': False}
    df = spark.createDataFrame([(k, v) for k, v in cases.items()], "text string, want boolean")
    assert df.where(is_json_object(F.col("text")) != F.col("want")).count() == 0
    redacted = S.payload_redaction(df.select(F.col("text").alias("contact_id"), F.lit("w").alias("workspace_id"), F.col("text").alias("custom_fields")))
    assert redacted.count() == 3


def test_contacts_without_a_known_workspace_keep_their_row(spark):
    contacts = spark.createDataFrame([("c1", "w1", "a@b.example", "1"), ("c2", None, "c@d.example", "2")], "contact_id string, workspace_id string, email string, phone string")
    out = S.encrypt_columns(contacts, S.workspace_keys(contacts, "made-up-master-secret-for-tests")).toPandas().set_index("contact_id")
    assert len(out) == 2 and out.email_enc["c1"] and out.email_enc["c2"] is None


def test_normal_use_of_sessions_is_not_reuse(spark):
    made = [(f"t{i:02}", "u", START + timedelta(days=30 * i), None) for i in range(11)]
    tokens = spark.createDataFrame(made, "token_id string, user_id string, created_at timestamp, revoked_at timestamp")
    uses = tokens.select("token_id", (F.col("created_at") + F.expr("INTERVAL 12 HOURS")).alias("used_at"))
    out = {r.token_id: r.reason for r in A.session_token_cap(tokens, uses).collect()}
    assert out == {"t00": "cap"} | {f"t{i:02}": None for i in range(1, 11)}


def test_ended_sessions_leave_room(spark):
    # A long session, ten that end after an hour each, then ten that stay.
    made = [("long", "u", START, None)]
    made += [(f"short{i}", "u", START + timedelta(days=i + 1), START + timedelta(days=i + 1, hours=1)) for i in range(10)]
    made += [(f"stay{i}", "u", START + timedelta(days=20 + i), None) for i in range(10)]
    tokens = spark.createDataFrame(made, "token_id string, user_id string, created_at timestamp, revoked_at timestamp")
    nobody = spark.createDataFrame([], "token_id string, used_at timestamp")

    def reasons(df):
        return {r.token_id: r.reason for r in A.session_token_cap(df, nobody).collect()}

    assert reasons(tokens.where("token_id <> 'stay9'"))["long"] is None
    assert {t: r for t, r in reasons(tokens).items() if r != "revoked" and r} == {"long": "cap"}


def test_reuse_ends_the_sessions_open_at_that_moment(spark):
    made = [("old", "u", START, START + timedelta(days=1)), ("open", "u", START, None), ("later", "u", START + timedelta(days=9), None), ("other", "v", START, None)]
    tokens = spark.createDataFrame(made, "token_id string, user_id string, created_at timestamp, revoked_at timestamp")
    uses = spark.createDataFrame([("old", START + timedelta(days=5))], "token_id string, used_at timestamp")
    out = {r.token_id: r.reason for r in A.session_token_cap(tokens, uses).collect()}
    assert out == {"old": "revoked", "open": "reuse", "later": None, "other": None}


def test_audit_export_has_all_rows(spark):
    rows = spark.range(10_050).select(
        F.col("id").cast("string").alias("id"), F.lit("w").alias("workspace_id"), F.lit("edit").alias("action"), F.lit("a").alias("actor_id"), F.lit("t").alias("resource_type"),
        F.lit("r").alias("resource_id"), (F.lit(START) + F.make_dt_interval(secs=F.col("id"))).alias("created_at"), F.lit("").alias("details"),
    )
    lines = A.audit_export(rows, "w").orderBy("line_no").collect()
    assert [r.line_no for r in lines] == list(range(10_051)) and "10049" in lines[1].line


def test_unknown_filters_are_reported(spark):
    node = "struct<node_id:string,type:string,field:string,operator:string,value:string>"
    start, end = ("n1", "data_source", None, None, None), ("n3", "output", None, None, None)
    rows = [(f"w{i}", "ws", f"v{i}", 1, None, [start, ("n2", "filter", field, op, "A"), end], [("n1", "n2"), ("n2", "n3")])
            for i, (field, op) in enumerate([("name", "contains"), ("missing", "contains"), ("name", "resembles"), (None, None)])]
    documents = spark.createDataFrame(rows, f"document_id string, workspace_id string, version_id string, version int, restored_version int, nodes array<{node}>, edges array<struct<source:string,target:string>>")
    text = ("name", "email", "phone", "company", "job_title", "location", "domain")
    contacts = spark.range(3).select(F.lit("ws").alias("workspace_id"), F.col("id").cast("string").alias("contact_id"), *[F.lit("A").alias(f) for f in text],
                                     F.lit(START).alias("created_at"), F.lit(START).alias("updated_at"))
    report, outputs = run_workflows(workflow_versions(documents), contacts)
    got = {(r.workflow_id, r.status, r.contacts) for r in report.collect()}
    assert got == {("w0", "completed", 3)} | {(f"w{i}", "failed", None) for i in (1, 2, 3)}
    assert outputs.count() == 3


def test_workflows_share_the_tests_of_their_contacts(spark, monkeypatch):
    node = "struct<node_id:string,type:string,field:string,operator:string,value:string>"
    start, only_a, end = ("n1", "data_source", None, None, None), ("n2", "filter", "name", "equals", "A"), ("n3", "output", None, None, None)
    rows = [(f"w{i}", "ws", f"v{i}", 1, None, [start, only_a, end], [("n1", "n2"), ("n2", "n3")]) for i in range(20)]
    rows.append(("open", "other", "v", 1, None, [start, end], [("n1", "n3")]))
    documents = spark.createDataFrame(rows, f"document_id string, workspace_id string, version_id string, version int, restored_version int, nodes array<{node}>, edges array<struct<source:string,target:string>>")
    text = ("email", "phone", "company", "job_title", "location", "domain")
    contacts = spark.range(60).select(
        F.when(F.col("id") < 50, "ws").otherwise("other").alias("workspace_id"), F.col("id").cast("string").alias("contact_id"), F.when(F.col("id") % 5 == 0, "A").alias("name"),
        *[F.lit("x").alias(f) for f in text], F.lit(START).alias("created_at"), F.lit(START).alias("updated_at"),
    )
    sizes, store = {}, workflows.stored

    def counted(df, name):
        out = store(df, name)
        sizes[name] = out.count()
        return out

    monkeypatch.setattr(workflows, "stored", counted)
    report, outputs = run_workflows(workflow_versions(documents), contacts)
    assert {(r.workflow_id, r.contacts) for r in report.where("node_id = 'n3'").collect()} == {(f"w{i}", 10) for i in range(20)} | {("open", 10)}
    want = {(f"w{i}", "n3", str(c)) for i in range(20) for c in range(0, 50, 5)} | {("open", "n3", str(c)) for c in range(50, 60)}
    got = [tuple(r) for r in outputs.collect()]
    assert set(got) == want and len(got) == len(want)
    # A row for each contact, not for each contact in each workflow.
    assert max(sizes.values()) == 60


def test_counts_read_no_payloads(spark, tmp_path):
    records = spark.createDataFrame([("r", "w", START, "{}", "{}")], "record_id string, workspace_id string, updated_at timestamp, input_data string, output_data string")
    records.write.parquet(str(tmp_path / "records"))
    plan = R.hygiene_counts(spark.read.parquet(str(tmp_path / "records")), START)._jdf.queryExecution().executedPlan().toString()
    assert "output_data" not in plan and "input_data" not in plan
