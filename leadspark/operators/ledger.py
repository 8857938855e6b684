"""Credit ledger: running balances, reconciliation and paging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadspark.operators.ordering import chunked_positions, page_of


def distinct_ledger(transactions: DataFrame) -> DataFrame:
    """Ledger rows with exact copies removed (copies are identical rows)."""
    return transactions.distinct()


def ledger_balance(transactions: DataFrame) -> DataFrame:
    """Balance of each workspace after every transaction, in ledger order
    (created_at, then transaction_id), starting from 0."""
    t = distinct_ledger(transactions)
    out = chunked_positions(
        t,
        ["workspace_id"],
        [F.col("created_at").asc(), F.col("transaction_id").asc()],
        F.date_trunc("day", F.col("created_at")),
        running_sum_of="amount",
        position="seq_no",
        running="balance_after",
    )
    return out.select(
        "transaction_id",
        "workspace_id",
        "created_at",
        "amount",
        F.col("seq_no").cast("long"),
        F.col("balance_after").cast("long"),
    )


def ledger_reconcile(transactions: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Stored balance vs the sum of the ledger, per workspace."""
    sums = distinct_ledger(transactions).groupBy("workspace_id").agg(F.sum("amount").cast("long").alias("ledger_sum"))
    w = workspaces.select("workspace_id", F.col("credit_balance").alias("stored_balance"))
    j = w.join(sums, "workspace_id", "full_outer")
    ledger = F.coalesce(F.col("ledger_sum"), F.lit(0)).cast("long")
    diff = (F.col("stored_balance") - ledger).cast("long")
    return j.select(
        "workspace_id",
        ledger.alias("ledger_balance"),
        "stored_balance",
        diff.alias("difference"),
        F.coalesce(diff == 0, F.lit(False)).alias("matches"),
    )


def transactions_page(transactions: DataFrame, ws: str, page: int, page_size: int) -> DataFrame:
    """A page of a workspace's distinct transactions, newest first, with positions and total."""
    t = distinct_ledger(transactions.where(F.col("workspace_id") == ws))
    p = page_of(t, [F.col("created_at").desc(), F.col("transaction_id").asc()], page, page_size)
    return p.select("transaction_id", "amount", "transaction_type", "description", "reference_id", "created_at", "position", "total")
