"""Ledger jobs: running balances, reconciliation, a page of transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadspark.operators import ledger as L
from leadspark.operators import subscriptions as SU
from leadspark.plans.params import busiest
from leadspark.session import configure
from leadspark.sources.tables import read_table


def ledger_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Each workspace's running balance after every distinct transaction."""
    configure(spark)
    return L.ledger_balance(read_table(spark, folder, "credit_transactions"))


def ledger_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Stored balance against ledger sum per workspace."""
    configure(spark)
    return L.ledger_reconcile(read_table(spark, folder, "credit_transactions"), read_table(spark, folder, "workspaces"))


def transactions_page(spark: SparkSession, folder: str) -> DataFrame:
    """Page 2 (20 per page) of the busiest ledger workspace."""
    configure(spark)
    tx = read_table(spark, folder, "credit_transactions")
    return L.transactions_page(tx, busiest(tx), page=2, page_size=20)


def subscription_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every workspace's plans over time and the credits granted in each period."""
    configure(spark)
    return SU.subscription_history(read_table(spark, folder, "webhook_log"))
