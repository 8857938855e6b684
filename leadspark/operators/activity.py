"""Activity, audit and session reports: record activity, workspace feed,
audit log with filters and CSV export, pending invitations, session caps
and token-reuse revocation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadspark.functions.text import csv_line, ts_text
from leadspark.operators.ordering import chunked_positions, page_of
from leadspark.operators.replays import keyed_fold

INVITATION_DAYS = 7
SESSION_CAP = 10
AUDIT_COLUMNS = ("id", "action", "actor_id", "resource_type", "resource_id", "created_at", "details")


def record_activity(activity: DataFrame, record_id: str, page: int, page_size: int) -> DataFrame:
    """A page of one record's activity, newest first."""
    a = activity.where(F.col("record_id") == record_id)
    return page_of(a, [F.col("created_at").desc(), F.col("id").asc()], page, page_size)


def activity_feed(activity: DataFrame, ws: str, page: int, page_size: int) -> DataFrame:
    """A page of a workspace's activity feed, newest first."""
    a = activity.where(F.col("workspace_id") == ws)
    return page_of(a, [F.col("created_at").desc(), F.col("id").asc()], page, page_size)


def audit_log(audit: DataFrame, ws: str, action=None, actor=None, start=None, end=None, page: int = 1, page_size: int = 50) -> DataFrame:
    """A page of a workspace's audit log with optional filters, newest first."""
    a = filtered_audit(audit, ws, action, actor, start, end)
    return page_of(a, [F.col("created_at").desc(), F.col("id").asc()], page, page_size)


def filtered_audit(audit: DataFrame, ws: str, action=None, actor=None, start=None, end=None) -> DataFrame:
    """Audit rows of a workspace with optional action, actor and inclusive date filters."""
    a = audit.where(F.col("workspace_id") == ws)
    if action is not None:
        a = a.where(F.col("action") == action)
    if actor is not None:
        a = a.where(F.col("actor_id") == actor)
    if start is not None:
        a = a.where(F.col("created_at") >= F.lit(start))
    if end is not None:
        a = a.where(F.col("created_at") <= F.lit(end))
    return a


def audit_export(audit: DataFrame, ws: str, **filters) -> DataFrame:
    """All matching audit rows, newest first, as quoted CSV lines (header 0)."""
    a = filtered_audit(audit, ws, **filters)
    order = [F.col("created_at").desc(), F.col("id").asc()]
    top = chunked_positions(a, ["workspace_id"], order, F.date_trunc("hour", "created_at"), chunk_descending=True)
    cols = [ts_text(F.col(c)) if c == "created_at" else F.col(c) for c in AUDIT_COLUMNS]
    body = top.select(F.col("position").alias("line_no"), csv_line(*cols).alias("line"))
    header = audit.sparkSession.createDataFrame([(0, ",".join(AUDIT_COLUMNS))], "line_no long, line string")
    return header.unionByName(body)


def pending_invitations(memberships: DataFrame, as_of: datetime, ws: str | None = None) -> DataFrame:
    """Memberships not yet accepted whose invitation (valid 7 days from
    invited_at) has not expired at ``as_of``; newest first."""
    m = memberships if ws is None else memberships.where(F.col("workspace_id") == ws)
    expires = F.col("invited_at") + F.expr(f"INTERVAL {INVITATION_DAYS} DAYS")
    p = m.where(F.col("accepted_at").isNull() & (expires > F.lit(as_of)))
    return p.select("membership_id", "workspace_id", "user_email", "role", "invited_at", expires.alias("expires_at"))


def token_sessions(refresh_tokens: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tokens and their uses as :func:`session_token_cap` takes them.

    A use at which the user got a new token replaced the used one: it ends the
    token and isn't a reuse.  A logout and the expiry end a token too; uses
    after the expiry are refused anyway and left out."""
    t = refresh_tokens.select("token_id", "user_id", "created_at", "expires_at", "logged_out_at", "used_at")
    uses = t.select("token_id", "user_id", "expires_at", F.explode(F.array_distinct("used_at")).alias("used_at"))
    uses = uses.where(F.col("used_at") < F.col("expires_at")).drop("expires_at")
    issued = t.select("user_id", F.col("created_at").alias("used_at")).distinct()
    replaced = uses.join(issued, ["user_id", "used_at"]).groupBy("token_id").agg(F.min("used_at").alias("replaced_at"))
    ended = t.join(replaced, "token_id", "left").select(
        "token_id", "user_id", "created_at", "replaced_at", F.least("logged_out_at", "replaced_at", "expires_at").alias("revoked_at")
    )
    later = uses.join(ended.select("token_id", "replaced_at"), "token_id").where(~F.col("used_at").eqNullSafe(F.col("replaced_at")))
    return ended.drop("replaced_at"), later.select("token_id", "used_at")


class ActiveSessions:
    """A user's active sessions, oldest first, as they start one by one."""

    def __init__(self):
        self.active: list[tuple[int | None, str]] = []

    def step(self, row):
        """The session that has to end for this one (null while there is
        room), and when."""
        self.active = [s for s in self.active if s[0] is None or s[0] > row.t]
        ended = self.active.pop(0)[1] if len(self.active) == SESSION_CAP else None
        self.active.append((None if row.ends < 0 else row.ends, row.token_id))
        return ended, row.t


def session_token_cap(tokens: DataFrame, uses: DataFrame) -> DataFrame:
    """Which sessions are revoked, and why.

    A user has at most ten active sessions: one more ends the oldest of them
    ('cap').  Sessions that have ended by ``revoked_at`` don't count.  A use
    of a session that has ended, by the cap or by ``revoked_at``, ends all
    sessions of its user that are open at that moment ('reuse'); later ones
    stay."""
    t = tokens.select("token_id", "user_id", "created_at", "revoked_at")
    starts = t.select("token_id", "user_id", F.unix_micros("created_at").alias("t"), F.coalesce(F.unix_micros("revoked_at"), F.lit(-1)).alias("ends"))
    capped = keyed_fold(starts, "user_id", ["t", "token_id"], ActiveSessions, T.StructType().add("token_id", "string").add("t", "long"))
    t = t.join(capped.where(F.col("token_id").isNotNull()).select("token_id", F.timestamp_micros("t").alias("capped_at")), "token_id", "left")
    t = t.withColumn("ended_at", F.least("revoked_at", "capped_at"))
    reuse = uses.join(t.select("token_id", "user_id", "ended_at"), "token_id").where(F.col("used_at") >= F.col("ended_at"))
    moments = reuse.select("user_id", F.col("used_at").alias("at"), F.col("used_at").alias("reuse_at"))
    # The first reuse at or after a session's start ends it, unless it had ended before.
    following = Window.partitionBy("user_id").orderBy("at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    both = t.withColumn("at", F.col("created_at")).unionByName(moments, allowMissingColumns=True)
    t = both.withColumn("reuse_at", F.min("reuse_at").over(following)).where(F.col("token_id").isNotNull())
    by_reuse = F.col("reuse_at").isNotNull() & (F.col("ended_at").isNull() | (F.col("reuse_at") < F.col("ended_at")))
    by_cap = F.col("capped_at").isNotNull() & (F.col("revoked_at").isNull() | (F.col("capped_at") < F.col("revoked_at")))
    reason = F.when(by_reuse, F.lit("reuse")).when(by_cap, F.lit("cap")).when(F.col("revoked_at").isNotNull(), F.lit("revoked"))
    return t.select("token_id", "user_id", "created_at", reason.isNotNull().alias("revoked"), reason.alias("reason"))


def sync_history(history: DataFrame, ws: str, integration: str, limit: int | None = None) -> DataFrame:
    """The sync runs of one integration of a workspace, newest first: all of
    them, or the ``limit`` newest."""
    h = history.where((F.col("workspace_id") == ws) & (F.col("integration") == integration))
    ordered = h.orderBy(F.col("started_at").desc(), F.col("sync_id").asc())
    return ordered if limit is None else ordered.limit(limit)


def workflow_runs(runs: DataFrame, workflow_id: str, page: int, page_size: int) -> DataFrame:
    """A page of a workflow's runs, newest first, with the total."""
    r = runs.where(F.col("workflow_id") == workflow_id)
    return page_of(r, [F.col("started_at").desc(), F.col("run_id").asc()], page, page_size)


def node_results_rollup(runs: DataFrame) -> DataFrame:
    """Per node type and status, how many node results the runs recorded
    (``node_results`` maps node id to a struct of status and type)."""
    e = runs.select(F.explode("node_results").alias("node_id", "r"))
    return e.groupBy(F.col("r.type").alias("type"), F.col("r.status").alias("status")).count()
