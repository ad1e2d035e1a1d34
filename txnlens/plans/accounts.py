"""Jobs about accounts, devices and banks: who belongs together, what is unusual for whom, and where money went."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnlens.operators import history, linked, money_trail, outages, segments, versions
from txnlens.operators.current import current_transactions
from txnlens.plans.common import transactions
from txnlens.session import checkpoint_root
from txnlens.sources.tables import read_table


def _current_and_devices(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    checkpoint_root(spark)
    return current_transactions(read_table(spark, data_dir, "txn_raw")), read_table(spark, data_dir, "txn_devices")


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group paying accounts that are connected through shared devices."""
    return linked.linked_accounts(*_current_and_devices(spark, data_dir))


def fraud_money_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone whom the money of fraudulent payments may have reached, and when."""
    checkpoint_root(spark)
    return money_trail.fraud_money_trail(current_transactions(read_table(spark, data_dir, "txn_raw")))


def bank_failure_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of failed payments at each sending bank."""
    checkpoint_root(spark)
    return outages.bank_failure_runs(current_transactions(read_table(spark, data_dir, "txn_raw")))


def merchant_device_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud cases and rate of every merchant and device."""
    return linked.merchant_device_risk(*_current_and_devices(spark, data_dir))


def payer_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each transaction with its payer's own past."""
    return history.payer_history_features(*_current_and_devices(spark, data_dir))


def payer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every paying customer by recency, frequency and value."""
    checkpoint_root(spark)
    return segments.payer_segments(transactions(spark, data_dir))


def transaction_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered state of each payment with its time span."""
    return versions.transaction_versions(read_table(spark, data_dir, "txn_raw"))
