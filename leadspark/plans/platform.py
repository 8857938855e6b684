"""CRM mapping and invitation jobs over the platform's own tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.operators import activity as AC
from leadspark.operators import billing as BI
from leadspark.operators import crawl as CR
from leadspark.operators import mapping as M
from leadspark.operators import webhooks as WH
from leadspark.operators import workflows as WF
from leadspark.session import configure
from leadspark.sources.sinks import stored
from leadspark.sources.tables import read_table


def crm_field_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Push every contact through the default CRM mappings."""
    configure(spark)
    return M.crm_push(read_table(spark, folder, "contacts"))


def crm_sync_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Totals and status of pushing every contact through the default CRM mappings."""
    configure(spark)
    return M.crm_sync_summary(M.crm_push(read_table(spark, folder, "contacts")))


def pending_invitations(spark: SparkSession, folder: str) -> DataFrame:
    """Unaccepted memberships still inside their 7-day invitation window,
    as of one day after the latest invitation."""
    configure(spark)
    m = read_table(spark, folder, "memberships")
    latest = m.agg(F.max("invited_at")).first()[0]
    return AC.pending_invitations(m, latest + timedelta(days=1))


def workflow_run(spark: SparkSession, folder: str) -> DataFrame:
    """What reaches each node of every workflow's latest version; the contacts
    that reach output nodes are stored."""
    configure(spark)
    versions = WF.workflow_versions(read_table(spark, folder, "saved_documents"))
    report, outputs = WF.run_workflows(versions, read_table(spark, folder, "contacts"))
    stored(outputs, "workflow-outputs")
    return report


def workflow_graph_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes, edges and loose edges of every stored workflow version."""
    configure(spark)
    return WF.graph_report(WF.workflow_versions(read_table(spark, folder, "saved_documents")))


def header_mapping_suggest(spark: SparkSession, folder: str) -> DataFrame:
    """Likely contact fields for the headers of every uploaded file."""
    configure(spark)
    return M.suggest_field_mappings(read_table(spark, folder, "saved_documents"))


def webhook_signature_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each job notification arrived in time and unaltered."""
    configure(spark)
    return WH.webhook_signature_audit(read_table(spark, folder, "webhook_log"))


def billing_event_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Plan, status, ledger row and balance after every payment event."""
    configure(spark)
    return BI.apply_billing_events(read_table(spark, folder, "workspaces"), read_table(spark, folder, "webhook_log"))


def session_token_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Which session tokens ended, and whether by the cap, a reuse or their user."""
    configure(spark)
    return AC.session_token_cap(*AC.token_sessions(read_table(spark, folder, "refresh_tokens")))


def crawl_policy_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every scrape task against the robots file and policy of its time."""
    configure(spark)
    return CR.crawl_policy_check(read_table(spark, folder, "scrape_tasks"), read_table(spark, folder, "crawl_rules"))
