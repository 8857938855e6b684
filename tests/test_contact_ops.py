"""Contact operations without a SQL statement: CSV round trip and naive
preview, redaction, encryption round trip, CRM mapping law, header
suggestions, edits, status updates and filter validation."""

from __future__ import annotations

import re
import json
import os
import tempfile
from datetime import datetime, timezone

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from leadspark.operators import contacts as C
from leadspark.operators import mapping as M
from leadspark.operators import sanitize as S
from tests.helpers import sf_dir

UTC = timezone.utc
IMPORT_COLUMNS = ("contact_id", "name", "email", "company", "job_title")


def _export(spark, contacts):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "contacts.csv")
    C.write_lines(C.contacts_csv_lines(contacts, IMPORT_COLUMNS), path, partitions=3)
    return path


def test_csv_round_trip_law(spark):
    contacts = spark.read.parquet(f"{sf_dir('sf0.01')}/contacts.parquet")
    path = _export(spark, contacts)
    got = C.contacts_csv_import(spark, path).toPandas()
    src = contacts.orderBy("created_at", "contact_id").toPandas()
    assert list(got.line_no) == list(range(1, len(src) + 1))
    mapped = ["contact_id", "name", "email", "company", "job_title"]
    complete = src[src[mapped].apply(lambda r: all(isinstance(v, str) and v != "" for v in r), axis=1)]
    imported = got[got.status == "imported"]
    assert sorted(imported.external_id) == sorted(complete.contact_id)
    by_id = complete.set_index("contact_id")
    for r in imported.itertuples():
        assert (r.name, r.email, r.company, r.title) == tuple(by_id.loc[r.external_id, ["name", "email", "company", "job_title"]])
    skipped = got[got.status == "skipped"]
    assert skipped.reason.str.startswith("empty field: ").all()


def test_csv_preview_matches_naive_split(spark):
    contacts = spark.read.parquet(f"{sf_dir('sf0.01')}/contacts.parquet")
    path = _export(spark, contacts)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in sorted(os.listdir(path)) if f.startswith("part-"))
    import re

    lines = re.split(r"\r\n|\r|\n", text)
    if lines and lines[-1] == "":
        lines = lines[:-1]
    width = len(lines[0].split(","))
    want = {i + 1: len(l.split(",")) for i, l in enumerate(lines) if i > 0 and l != ""}
    got = {r.line_no: (r.pieces, r.valid, r.error) for r in C.csv_import_preview(spark, path).collect()}
    assert set(got) == set(want)
    for n, pieces in want.items():
        assert got[n][0] == pieces and got[n][1] == (pieces == width)
        assert (got[n][2] is None) == (pieces == width)


def py_redact(obj):
    keys = {"password", "secret", "token", "apikey", "refreshtoken", "accesstoken", "creditcard"}
    n = 0

    def walk(v):
        nonlocal n
        if isinstance(v, dict):
            out = {}
            for k, x in v.items():
                if k.lower() in keys:
                    out[k] = "[REDACTED]"
                    n += 1
                else:
                    out[k] = walk(x)
            return out
        if isinstance(v, list):
            return [walk(x) for x in v]
        return v

    return walk(obj), n


def test_redaction_matches_walk(spark):
    contacts = spark.read.parquet(f"{sf_dir('sf0.01')}/contacts.parquet")
    # Made-up credential-like values for the test.
    extra = spark.createDataFrame(
        [("x1", '{"Password":"p","nested":{"accessToken":"t","list":[{"TOKEN":1},2]},"keep":"v"}'), ("x2", "[1,2]"), ("x3", "{bad")],
        "contact_id string, custom_fields string",
    )
    src = contacts.select("contact_id", "custom_fields").unionByName(extra)
    got = {r.contact_id: (json.loads(r.redacted), r.redacted_count) for r in S.payload_redaction(src).collect()}
    want = {}
    for r in src.collect():
        try:
            obj = json.loads(r.custom_fields) if r.custom_fields else None
        except ValueError:
            obj = None
        if isinstance(obj, dict):
            want[r.contact_id] = py_redact(obj)
    assert got == want
    assert got["x1"][1] == 3


def test_encryption_round_trip(spark):
    contacts = spark.read.parquet(f"{sf_dir('sf0.01')}/contacts.parquet")
    ws = spark.read.parquet(f"{sf_dir('sf0.01')}/workspaces.parquet")
    keys = S.workspace_keys(ws, "made-up-master-secret-for-tests")
    enc = S.encrypt_columns(contacts, keys).join(contacts.select("contact_id", "email"), "contact_id")
    assert enc.where(F.col("email").isNotNull() & F.col("email_enc").isNull()).count() == 0
    dec = S.decrypt_columns(enc).alias("d").join(contacts.alias("c"), "contact_id")
    bad = dec.where(~F.col("d.email").eqNullSafe(F.col("c.email")) | ~F.col("d.phone").eqNullSafe(F.col("c.phone"))).count()
    assert bad == 0
    other = S.workspace_keys(ws, "another-made-up-secret")
    wrong = S.decrypt_columns(enc.drop("_key", "email").join(other, "workspace_id")).where(F.col("email").isNotNull() & (F.col("email") != ""))
    assert wrong.count() == 0


def test_crm_pull_of_push_returns_fields(spark):
    contacts = spark.read.parquet(f"{sf_dir('sf0.01')}/contacts.parquet")
    pushed = M.crm_push(contacts)
    pulled = {r.contact_id: r.fields for r in M.crm_pull(pushed).collect()}
    for r in contacts.collect():
        assert pulled[r.contact_id] == {"email": r.email, "company": r.company, "job_title": r.job_title, "phone": r.phone}
    partial = spark.createDataFrame([("z", {"email": "a@b.test", "other": "x"})], "contact_id string, crm_record map<string,string>")
    assert M.crm_pull(partial).collect()[0].fields == {"email": "a@b.test"}
    summary = M.crm_sync_summary(pushed).collect()[0]
    assert summary.total == contacts.count() and summary.status in ("completed", "partially_completed")


def test_header_suggestions_match_python(spark):
    # Made-up headers and catalogue; "mail" belongs to two fields.
    known = [("email", "email"), ("email", "mail"), ("job_title", "job title"), ("job_title", "position"), ("company", "company name"), ("phone", "phone"), ("alias", "mail")]
    headers = ["E-mail", "Company_Name", "First", "phone #", "JOB  TITLE", "zzz", "", "mails", "E-mail"]

    def words(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    def lev(a, b):
        prev = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            cur = [i]
            for j, cb in enumerate(b, 1):
                cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
            prev = cur
        return prev[-1]

    want = {}
    for position, header in enumerate(headers, 1):
        best = {}
        for field, alias in known:
            likeness = 1 - lev(words(header), alias) / max(len(words(header)), len(alias))
            best[field] = max(best.get(field, 0), likeness)
        likely = sorted((-x, n, field) for n, (field, x) in enumerate(best.items()) if x >= 0.5 and words(header))[:3]
        want |= {(position, rank): (header, field, int(-x * 100 + 0.5)) for rank, (x, _, field) in enumerate(likely, 1)}
    df = spark.createDataFrame([("d", headers, known), ("none", None, known)], "document_id string, headers array<string>, known_headers array<struct<field: string, alias: string>>")
    assert {(r.position, r["rank"]): (r.header, r.field, r.confidence) for r in M.suggest_field_mappings(df).collect()} == want


def test_header_auto_map(spark):
    df = spark.createDataFrame([(1, "EMAIL"), (2, "Job_Title"), (3, " name"), (4, "zip")], "position int, header string")
    got = {r.position: r.field for r in C.header_auto_map(df).collect()}
    assert got == {1: "email", 2: "job_title", 3: None, 4: None}


def test_cell_edits_and_status_updates(spark):
    t = datetime(2025, 1, 1, tzinfo=UTC)
    contacts = spark.createDataFrame(
        [("a", "Ann", "a@x.test", None, "Co", "Dev", None, None), ("b", "Bob", None, None, "", "Ops", None, None)],
        "contact_id string, name string, email string, phone string, company string, job_title string, location string, domain string",
    )
    edits = spark.createDataFrame(
        [("a", "job_title", "Lead", t, 1), ("a", "job_title", "Chief", t, 2), ("b", "name", "Bo", t, 1), ("zz", "name", "N", t, 1)],
        "contact_id string, field string, new_value string, ts timestamp, log_seq int",
    )
    deleted = spark.createDataFrame([("b",)], "contact_id string")
    added = spark.createDataFrame([("c", "Cy", None, None, "", None, None, None)], contacts.schema)
    out = {r.contact_id: r for r in C.apply_cell_edits(contacts, edits, deleted, added).collect()}
    assert set(out) == {"a", "c"} and out["a"].job_title == "Chief" and out["a"].changed and out["c"].changed
    updates = spark.createDataFrame(
        [("a", "email", "enriched", None, t, 1), ("a", "email", "failed", "new@x.test", t, 2), ("zz", "email", "pending", None, t, 1)],
        "contact_id string, field string, status string, value string, ts timestamp, list_seq int",
    )
    u = C.bulk_status_update(contacts, updates).collect()
    assert [(r.contact_id, r.field, r.status, r.value) for r in u] == [("a", "email", "failed", "new@x.test")]


def test_filter_conditions_reject_unknown(spark):
    contacts = spark.read.parquet(f"{sf_dir('sf0.01')}/contacts.parquet")
    ws = contacts.first().workspace_id
    assert C.record_filter(contacts, ws, [("password", "equals", "x")]).count() == 0
    assert C.record_filter(contacts, ws, [("name", "regex", "x")]).count() == 0
    n_all = contacts.where(F.col("workspace_id") == ws).count()
    assert C.record_filter(contacts, ws, []).count() == n_all
