"""Reports on single addresses: their balances and their owners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import balances, owners
from ledgerflow.plans.ingest_jobs import lookup_dimension
from ledgerflow.session import use_job_settings
from ledgerflow.sources import read_transactions, table_path
from ledgerflow.sources.tables import HISTORY

DEPOSIT_LABEL = "exchange_deposit"
MOST_PAYERS = 10


def address_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every address's value received and sent, fees and balance change, day by day."""
    use_job_settings(spark)
    return balances.daily_balances(read_transactions(spark, table_path(tables_dir, HISTORY)))


def wallet_owners(
    spark: SparkSession, tables_dir: str, deposit_label: str = DEPOSIT_LABEL, most_payers: int = MOST_PAYERS
) -> DataFrame:
    """Unlabelled wallets grouped by owner, who is told by the deposit addresses they pay into."""
    history = read_transactions(spark, table_path(tables_dir, HISTORY))
    return owners.wallet_owners(history, lookup_dimension(spark, tables_dir), deposit_label, most_payers)
