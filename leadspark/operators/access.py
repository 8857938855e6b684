"""Membership and access reports: user workspaces, owners, effective access
per request, session caps and invitations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank of each membership role; a higher rank may do what a lower one may.
ROLE_RANK = {"viewer": 0, "billing_admin": 1, "member": 1, "admin": 2, "owner": 3}
BILLING_SEGMENTS = ("billing", "invoices", "checkout", "portal", "credits")


def _rank(role):
    expr = F.lit(None).cast("int")
    for r, n in ROLE_RANK.items():
        expr = F.when(role == r, F.lit(n)).otherwise(expr)
    return expr


def user_workspaces(memberships: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Memberships joined to their workspace names (memberships of unknown workspaces dropped)."""
    w = workspaces.select("workspace_id", F.col("name").alias("workspace_name"))
    j = memberships.join(w, "workspace_id", "inner")
    return j.select(
        "membership_id", "user_id", "workspace_id", "workspace_name", "role", "user_email", "invited_at",
        F.col("accepted_at").isNotNull().alias("accepted"),
    )


def workspace_owner_check(memberships: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Per workspace: members, accepted members, owners; single-owner and ownerless flags."""
    m = memberships.groupBy("workspace_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.count("accepted_at").alias("accepted_members"),
        F.count_if(F.col("role") == "owner").cast("long").alias("owners"),
    )
    j = workspaces.select("workspace_id").join(m, "workspace_id", "left")
    owners = F.coalesce(F.col("owners"), F.lit(0)).cast("long")
    return j.select(
        "workspace_id",
        F.coalesce(F.col("members"), F.lit(0)).cast("long").alias("members"),
        F.coalesce(F.col("accepted_members"), F.lit(0)).cast("long").alias("accepted_members"),
        owners.alias("owners"),
        (owners == 1).alias("single_owner"),
        (owners == 0).alias("ownerless"),
    )


def _segments(path):
    return F.split(F.regexp_replace(path, r"\?.*$", ""), "/")


def effective_access(requests: DataFrame, memberships: DataFrame) -> DataFrame:
    """Allowed / denied (with reason) for every workspace request."""
    r = requests.where(F.col("user_id").isNotNull() & F.col("workspace_id").isNotNull())
    best = memberships.groupBy("user_id", "workspace_id").agg(
        F.max(F.struct(_rank(F.col("role")).alias("rank"), F.col("role"))).alias("m")
    )
    j = r.join(best, ["user_id", "workspace_id"], "left")
    segs = _segments(F.col("path"))
    owner_only = ((F.col("method") == "DELETE") & F.col("path").endswith("/records/bulk")) | F.array_contains(segs, "billing")
    required = F.when(owner_only, F.lit("owner")).otherwise(F.lit("member"))
    role = F.col("m.role")
    rank = F.col("m.rank")
    billing_path = F.arrays_overlap(segs, F.array(*[F.lit(s) for s in BILLING_SEGMENTS]))
    reason = (
        F.when(role.isNull(), F.lit("not_member"))
        .when((role == "billing_admin") & ~billing_path, F.lit("billing_only"))
        .when(F.coalesce(rank, F.lit(-1)) < _rank(required), F.lit("insufficient_role"))
    )
    return j.select("request_id", role.alias("role"), required.alias("required_role"), reason.isNull().alias("allowed"), reason.alias("reason"))
