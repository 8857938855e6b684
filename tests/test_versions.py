"""Tables changed row by row: only files with changed rows are written anew,
and repeating a change does nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leadspark.operators import contacts as C
from leadspark.session import work_dir
from leadspark.sources.versions import Change, VersionedTable
from tests.helpers import sf_dir


@pytest.fixture
def table(spark):
    """1,000 rows in ten files, a hundred ids each."""
    home = work_dir(spark, "test-versions")
    spark.range(0, 1_000, 1, 10).select(F.col("id").cast("string").alias("k"), F.lit("old").alias("v")).write.parquet(f"{home}/source")
    return VersionedTable(spark.read.parquet(f"{home}/source"), f"{home}/table")


def test_only_files_with_changed_rows_are_written(spark, table):
    gone = spark.createDataFrame([("5",), ("5",), ("7",), ("unknown",), (None,)], "k string")
    rows = spark.createDataFrame([("105", "new"), ("106", "old"), ("added", "new")], "k string, v string")
    before = set(table._files())
    assert table.change("k", gone, rows) == Change(removed=3, written=2, files=2)
    assert len(before & set(table._files())) == 8
    now = {r.k: r.v for r in table.current().collect()}
    assert len(now) == 999 and now["105"] == now["added"] == "new" and now["106"] == "old" and not {"5", "7"} & now.keys()
    assert table.change("k", gone, rows) == Change(0, 0, 0)
    assert VersionedTable(table.current(), table.home).current().count() == 999


def test_all_rows_can_go_and_come_back(spark, table):
    old = table.current()
    assert table.change("k", gone=old).removed == 1_000 and table.current().count() == 0
    assert table.change("k", rows=old).written == 1_000 and table.current().count() == 1_000


def test_merge_delete_and_edits_reach_the_contacts_table(spark):
    contacts, home = spark.read.parquet(f"{sf_dir('sf0.001')}/contacts.parquet"), work_dir(spark, "test-contacts")
    table = VersionedTable(contacts, f"{home}/contacts")
    activity = VersionedTable(spark.createDataFrame([], "record_id string, action string, merged_ids array<string>"), f"{home}/activity")
    merged = C.merge_contacts(table, activity, ("company",), "keep_newest").where("action = 'merged'").count()
    assert merged > 0 and table.current().count() == contacts.count() - merged
    assert activity.current().agg(F.sum(F.size("merged_ids"))).first()[0] == merged
    assert C.merge_contacts(table, activity, ("company",), "keep_newest").where("action = 'merged'").count() == 0

    one, other = table.current().orderBy("contact_id").limit(2).collect()
    assert C.delete_contacts(table, activity, one.workspace_id, spark.createDataFrame([(one.contact_id,)] * 2, "contact_id string")) == 1
    assert activity.current().where(F.col("record_id") == one.contact_id).first().action == "bulk_delete"

    edits = spark.createDataFrame([(other.contact_id, "name", "Made-up name", 1, 1)], "contact_id string, field string, new_value string, ts long, log_seq long")
    nobody = contacts.limit(0)
    C.write_cell_edits(table, edits, nobody.select("contact_id"), nobody)
    stored = table.current().where(F.col("contact_id") == other.contact_id).first()
    assert stored.name == "Made-up name" and stored.tags == other.tags and stored.updated_at == other.updated_at
