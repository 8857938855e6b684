"""Membership and access jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.operators import access as A
from leadspark.operators import purge as P
from leadspark.session import configure, work_dir
from leadspark.sources.tables import read_table


def user_workspaces(spark: SparkSession, folder: str) -> DataFrame:
    """Every membership with its workspace's name and whether it was accepted."""
    configure(spark)
    return A.user_workspaces(read_table(spark, folder, "memberships"), read_table(spark, folder, "workspaces"))


def workspace_owner_check(spark: SparkSession, folder: str) -> DataFrame:
    """Members, accepted members and owners per workspace, flagging single-owner and ownerless ones."""
    configure(spark)
    return A.workspace_owner_check(read_table(spark, folder, "memberships"), read_table(spark, folder, "workspaces"))


def effective_access(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each workspace request's caller role allows it, with the denial reason."""
    configure(spark)
    return A.effective_access(read_table(spark, folder, "api_requests"), read_table(spark, folder, "memberships"))


def workspace_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the workspaces on the free plan with everything they own, into a
    new table folder, and count what was removed."""
    configure(spark)
    tables = {name: read_table(spark, folder, name) for name in P.PURGED_TABLES}
    ids = tables["workspaces"].where(F.col("plan_type") == "free").select("workspace_id")
    return P.purge_workspaces(tables, ids, work_dir(spark, "purge"))
