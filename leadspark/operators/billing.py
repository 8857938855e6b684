"""Payment events applied to workspace balances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadspark.operators.replays import keyed_fold
from leadspark.operators.subscriptions import DELETED, START_PLAN, UNPAID, plan_events


class BillingFold:
    """One workspace's balance and subscription status over its events."""

    def __init__(self):
        self.balance, self.status = None, "active"

    def step(self, row):
        if self.balance is None:
            self.balance = int(row.credit_balance)
        amount = int(row.plan_credits + row.pack_credits)
        kind = "purchase" if amount else None
        if row.applies:
            self.status = {UNPAID: "past_due", DELETED: "cancelled"}.get(row.event_type, "active")
            if row.event_type == DELETED and self.balance > row.free_limit:
                amount, kind = int(row.free_limit) - self.balance, "adjustment"
        self.balance += amount
        return (row.event_id, row.workspace_id, row.event_type, row.plan, self.status, kind, amount, self.balance)


def apply_billing_events(workspaces: DataFrame, log: DataFrame) -> DataFrame:
    """Each payment event once, in order per workspace: the plan and status
    after it, the ledger row it adds (type and amount) and the balance.

    Plans and renewals grant the credits that the events name.  A cancelled
    subscription caps the balance at the credit limit of the free plan, which
    is the largest one that ``workspaces`` holds for that plan."""
    free = workspaces.where(F.col("plan_type") == START_PLAN).agg(F.coalesce(F.max("credit_limit"), F.lit(0)).alias("free_limit"))
    e = plan_events(log).join(workspaces.select("workspace_id", "credit_balance"), "workspace_id").crossJoin(free)
    e = e.withColumn("t", F.unix_micros("created_at")).drop("created_at")
    schema = T.StructType(
        [T.StructField("event_id", T.StringType()), T.StructField("workspace_id", T.StringType()), T.StructField("event_type", T.StringType()),
         T.StructField("plan_type", T.StringType()), T.StructField("subscription_status", T.StringType()),
         T.StructField("ledger_type", T.StringType()), T.StructField("ledger_amount", T.LongType()), T.StructField("balance_after", T.LongType())]
    )
    return keyed_fold(e, "workspace_id", ["t", "event_id"], BillingFold, schema)
