"""Contact jobs: duplicates, merges, deletes, views, filters, CSV round
trip, safety scans, location cleaning."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.operators import contacts as C
from leadspark.operators import golden as G
from leadspark.operators import pages as P
from leadspark.operators import sanitize as S
from leadspark.plans.params import busiest
from leadspark.session import configure, work_dir
from leadspark.sources.sinks import stored
from leadspark.sources.tables import read_table
from leadspark.sources.versions import VersionedTable

DEDUP_FIELDS = ("name", "email")
IMPORT_COLUMNS = ("contact_id", "name", "email", "company", "job_title")


def _contacts(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_table(spark, folder, "contacts")


def dedup_scan_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Groups by (name, email) in every workspace."""
    return C.dedup_scan_exact(_contacts(spark, folder), DEDUP_FIELDS)


ACTIVITY = "record_id string, action string, merged_ids array<string>"


def _changeable(spark: SparkSession, folder: str) -> tuple[VersionedTable, VersionedTable]:
    """The contacts as a table that can be changed, and an activity table.
    The files of ``folder`` are its first version and stay as they are."""
    home = work_dir(spark, "contacts-versions")
    return VersionedTable(_contacts(spark, folder), f"{home}/contacts"), VersionedTable(spark.createDataFrame([], ACTIVITY), f"{home}/activity")


def dedup_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge (name, email) groups in the contacts table, keeping the most
    complete contact."""
    return C.merge_contacts(*_changeable(spark, folder), DEDUP_FIELDS, "keep_most_complete")


def bulk_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Delete from the contacts table, in the busiest workspace, the ids that a
    keep-newest merge of (name, email) duplicates would remove in any workspace
    (ids of other workspaces must delete nothing)."""
    table, activity = _changeable(spark, folder)
    c = table.current()
    ids = C.dedup_merge(c, DEDUP_FIELDS, "keep_newest").where(F.col("action") == "merged").select("contact_id")
    C.delete_contacts(table, activity, busiest(c), ids)
    return table.current().select("contact_id", "workspace_id")


def contacts_grid_view(spark: SparkSession, folder: str) -> DataFrame:
    """Busiest workspace, emails containing 'example', by name ascending, page 2 of 20."""
    c = _contacts(spark, folder)
    return C.contacts_grid_view(c, busiest(c), [("email", "example")], "name", "asc", page=2, page_size=20)


def record_filter_operators(spark: SparkSession, folder: str) -> DataFrame:
    """Busiest workspace: company contains 'a', name starts with a letter
    after 'L', created on or after 2025-03-01."""
    c = _contacts(spark, folder)
    conds = [("company", "contains", "a"), ("name", "gt", "L"), ("created_at", "gte", "2025-03-01 00:00:00")]
    return C.record_filter(c, busiest(c), conds)


def contacts_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """All contacts as quoted CSV lines, header first, oldest first."""
    return C.contacts_csv_lines(_contacts(spark, folder))


def _export_for_import(spark: SparkSession, folder: str) -> str:
    path = os.path.join(work_dir(spark, "contacts-export"), "contacts.csv")
    C.write_lines(C.contacts_csv_lines(_contacts(spark, folder), IMPORT_COLUMNS), path)
    return path


def contacts_csv_import(spark: SparkSession, folder: str) -> DataFrame:
    """Round trip: export all contacts to CSV, import it through the mapping."""
    return C.contacts_csv_import(spark, _export_for_import(spark, folder))


def csv_import_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Naive width check of every line of an exported contacts CSV."""
    return C.csv_import_preview(spark, _export_for_import(spark, folder))


def formula_injection_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Contact cells that a spreadsheet would run as a formula."""
    return S.formula_injection_scan(_contacts(spark, folder))


def contact_html_escape(spark: SparkSession, folder: str) -> DataFrame:
    """Contact text escaped for HTML display."""
    return S.contact_html_escape(_contacts(spark, folder))


def payload_redaction(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts' custom fields with credential-like keys redacted at any depth."""
    return S.payload_redaction(_contacts(spark, folder))


def config_value_masking(spark: SparkSession, folder: str) -> DataFrame:
    """Secret-looking top-level custom-field values masked to their last four characters."""
    return S.config_value_masking(_contacts(spark, folder))


def location_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Contact locations split into city, region and country."""
    return P.location_normalization(_contacts(spark, folder))


def workspace_slugs(spark: SparkSession, folder: str) -> DataFrame:
    """A deterministic URL slug for every workspace."""
    configure(spark)
    return S.workspace_slugs(read_table(spark, folder, "workspaces"))


def id_format_report(spark: SparkSession, folder: str) -> DataFrame:
    """Version-4 UUID validity counts for the platform's identifier columns."""
    configure(spark)
    c = read_table(spark, folder, "contacts")
    r = read_table(spark, folder, "enrichment_records")
    t = read_table(spark, folder, "scrape_tasks")
    a = read_table(spark, folder, "api_requests")
    return S.uuid_report(
        {
            "contacts.contact_id": c.select("contact_id"),
            "contacts.workspace_id": c.select("workspace_id"),
            "enrichment_records.record_id": r.select("record_id"),
            "enrichment_records.job_id": r.select("job_id"),
            "scrape_tasks.task_id": t.select("task_id"),
            "api_requests.user_id": a.select("user_id"),
            "api_requests.path_workspace": a.select(S.path_workspace(F.col("path"))),
        }
    )


def column_encryption(spark: SparkSession, folder: str) -> DataFrame:
    """Encrypt email and phone per workspace, decrypt back, and report per
    workspace how many values round-tripped unchanged."""
    configure(spark)
    c = read_table(spark, folder, "contacts")
    keys = S.workspace_keys(_contacts(spark, folder), master_secret="leadspark-demo-master-secret")
    enc = S.encrypt_columns(c, keys)
    dec = S.decrypt_columns(enc)
    j = dec.alias("d").join(c.alias("c"), "contact_id")

    def same(col: str):
        return F.col(f"d.{col}").eqNullSafe(F.col(f"c.{col}"))

    return j.groupBy(F.col("c.workspace_id").alias("workspace_id")).agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_if(same("email") & same("phone")).cast("long").alias("round_trips"),
    )


def dedup_fuzzy(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate contacts on (name, email) at similarity >= 0.8, all workspaces."""
    return C.dedup_fuzzy(_contacts(spark, folder), DEDUP_FIELDS, 0.8)


def dedup_merge_activity(spark: SparkSession, folder: str) -> DataFrame:
    """One activity row per survivor of the most-complete merge."""
    return C.merge_activity(C.dedup_merge(_contacts(spark, folder), DEDUP_FIELDS, "keep_most_complete"))


def contact_golden_records(spark: SparkSession, folder: str) -> DataFrame:
    """One best record per person or company; the mapping of every contact to
    its record is stored on the way."""
    c = _contacts(spark, folder)
    return G.golden_records(c, stored(G.golden_ids(c), "golden-ids"))
