"""Plan history of workspaces, rebuilt from the payment provider's events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHECKOUT = "checkout.session.completed"
PAID = "invoice.payment_succeeded"
UPDATED = "customer.subscription.updated"
DELETED = "customer.subscription.deleted"
UNPAID = "invoice.payment_failed"
START_PLAN = "free"


def plan_events(log: DataFrame) -> DataFrame:
    """Each payment event once, with the plan its workspace has after it
    (``plan``), the credits it grants (``plan_credits``, ``pack_credits``) and
    whether it concerns the subscription in force (``applies``).

    A checkout of a plan starts a subscription; later events count while their
    subscription is the one in force.  So a workspace's events fall into
    stretches from one such checkout to the next, and within a stretch the
    plan is the last one set, or the free plan once the subscription ended:
    running windows, without a loop over events."""
    e = log.where(F.col("event_type").isin(CHECKOUT, PAID, UPDATED, DELETED, UNPAID)).select(
        "event_id", "event_type", "workspace_id", "created_at", "subscription_id", "plan_slug", "pack_credits",
        F.col("plan_credits").alias("offered"), "billing_reason", "received_at", "delivery_id",
    )
    # Copies should be equal; where they aren't, the first one received counts.
    first = F.min(F.struct("received_at", "delivery_id", F.struct(*[c for c in e.columns if c not in ("event_id", "received_at", "delivery_id")]).alias("e")))
    e = e.groupBy("event_id").agg(first.alias("first")).select("event_id", "first.e.*")
    kind, named = F.col("event_type"), F.col("plan_slug").isNotNull() & F.col("offered").isNotNull()
    pack = (kind == CHECKOUT) & F.coalesce(F.col("pack_credits") > 0, F.lit(False))
    e = e.withColumn("_pack", pack).withColumn("_start", (kind == CHECKOUT) & ~pack & F.col("subscription_id").isNotNull() & named)
    order = [F.col("created_at"), F.col("event_id")]
    so_far = Window.partitionBy("workspace_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    e = e.withColumn("_stretch", F.count_if("_start").over(so_far))
    inside = Window.partitionBy("workspace_id", "_stretch").orderBy(*order)
    upto, before = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow), inside.rowsBetween(Window.unboundedPreceding, -1)
    ours = (F.col("_stretch") > 0) & (kind != CHECKOUT) & (F.col("subscription_id") == F.first("subscription_id").over(upto))
    e = e.withColumn("_ours", F.coalesce(ours, F.lit(False)))
    e = e.withColumn("_end", F.col("_ours") & (kind == DELETED))
    e = e.withColumn("_ended", F.coalesce(F.max("_end").over(before), F.lit(False)))
    e = e.withColumn("_counts", F.col("_ours") & ~F.col("_ended"))
    sets = F.when(F.col("_start") | (F.col("_counts") & (kind == UPDATED) & named), F.struct("plan_slug", "offered"))
    e = e.withColumn("_plan", F.last(sets, ignorenulls=True).over(upto))
    free = (F.col("_stretch") == 0) | F.col("_ended") | F.col("_end")
    renewed = F.col("_counts") & (kind == PAID) & ~F.col("billing_reason").eqNullSafe(F.lit("subscription_create"))
    return e.select(
        "workspace_id", "event_id", "event_type", "created_at", (F.col("_start") | F.col("_counts")).alias("applies"),
        F.when(free, F.lit(START_PLAN)).otherwise(F.col("_plan.plan_slug")).alias("plan"),
        F.when(F.col("_start") | renewed, F.col("_plan.offered")).otherwise(0).cast("long").alias("plan_credits"),
        F.when(F.col("_pack"), F.col("pack_credits")).otherwise(0).cast("long").alias("pack_credits"),
    )


def subscription_history(log: DataFrame) -> DataFrame:
    """One row per workspace of the log and period between plan changes: the
    plan, when it started and ended (null at the open ends) and the credits
    granted in it by the plan and by credit packs."""
    ordered = Window.partitionBy("workspace_id").orderBy("created_at", "event_id")
    e = plan_events(log)
    e = e.withColumn("_change", F.col("plan") != F.lag("plan", 1, START_PLAN).over(ordered))
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    e = e.withColumn("period_no", (F.count_if("_change").over(running) + 1).cast("int"))
    e = e.select("workspace_id", "period_no", "plan", F.when(F.col("_change"), F.col("created_at")).alias("started_at"), "plan_credits", "pack_credits")
    none = F.lit(0).cast("long")
    opening = log.select("workspace_id").distinct().select(
        "workspace_id", F.lit(1).alias("period_no"), F.lit(START_PLAN).alias("plan"), F.lit(None).cast("timestamp").alias("started_at"),
        none.alias("plan_credits"), none.alias("pack_credits"),
    )
    periods = opening.unionByName(e).groupBy("workspace_id", "period_no").agg(
        F.min("plan").alias("plan"), F.min("started_at").alias("started_at"),
        F.sum("plan_credits").alias("plan_credits"), F.sum("pack_credits").alias("pack_credits"),
    )
    following = Window.partitionBy("workspace_id").orderBy("period_no")
    return periods.select(
        "workspace_id", "period_no", "plan", "started_at", F.lead("started_at").over(following).alias("ended_at"), "plan_credits", "pack_credits"
    )
