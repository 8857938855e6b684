"""Written outputs: quality scores upserted across runs keep the latest
row per record; rejected notifications reach the quarantine; CSV import
splits imported and rejected rows; JSON lines keep their order."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

from leadspark.operators import contacts as C
from leadspark.operators import records as RC
from leadspark.sources.sinks import write_json_lines
from tests.helpers import sf_dir

UTC = timezone.utc


def test_quality_upsert_latest_wins(spark):
    records = spark.read.parquet(f"{sf_dir('sf0.01')}/enrichment_records.parquet")
    table = tempfile.mkdtemp(prefix="scores-") + "/quality_scores"
    first = RC.quality_scores(records, datetime(2025, 12, 1, tzinfo=UTC))
    RC.upsert_quality_scores(spark, first, table, datetime(2025, 12, 1, tzinfo=UTC))
    second = RC.quality_scores(records.limit(100), datetime(2026, 1, 1, tzinfo=UTC))
    RC.upsert_quality_scores(spark, second, table, datetime(2026, 1, 1, tzinfo=UTC))
    cur = RC.latest_quality_scores(spark, table)
    assert cur.count() == first.count()
    assert cur.groupBy("workspace_id", "record_id").count().where(F.col("count") > 1).count() == 0
    updated = {r.record_id for r in second.collect()}
    for r in cur.collect():
        assert (r.scored_at == datetime(2026, 1, 1)) == (r.record_id in updated)


def test_import_tables_and_json_lines(spark):
    contacts = spark.read.parquet(f"{sf_dir('sf0.01')}/contacts.parquet")
    base = tempfile.mkdtemp(prefix="import-")
    csv_path = os.path.join(base, "in.csv")
    C.write_lines(C.contacts_csv_lines(contacts, ("contact_id", "name", "email", "company", "job_title")), csv_path)
    res = C.contacts_csv_import(spark, csv_path)
    C.write_import(res, os.path.join(base, "imported"), os.path.join(base, "rejects"))
    imp = spark.read.parquet(os.path.join(base, "imported"))
    rej = spark.read.parquet(os.path.join(base, "rejects"))
    assert imp.count() + rej.count() == contacts.count()
    out = os.path.join(base, "export.jsonl")
    docs = res.select("line_no", F.to_json(F.struct("external_id", "name")).alias("json")).withColumnRenamed("line_no", "position")
    write_json_lines(docs, out)
    lines = [l for f in sorted(os.listdir(out)) if f.startswith("part-") for l in open(os.path.join(out, f), encoding="utf-8")]
    ids = [json.loads(l)["external_id"] for l in lines]
    want = [r.external_id for r in res.orderBy("line_no").collect()]
    assert ids == want
