"""Jobs evaluating deployed fraud models from their stored scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnlens.operators import curves
from txnlens.operators.current import current_transactions
from txnlens.sources.tables import read_table


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fraud_scores")


def threshold_value_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each score threshold stops in fraud and holds up in honest money."""
    return curves.threshold_value_tradeoff(_scores(spark, data_dir), current_transactions(read_table(spark, data_dir, "txn_raw")))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.roc_curve(_scores(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.pr_curve(_scores(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.average_precision(_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.roc_auc(_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    return curves.confusion_matrix(_scores(spark, data_dir), threshold)


def classification_report(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    return curves.classification_report(_scores(spark, data_dir), threshold)


def model_version_comparison(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    return curves.model_version_comparison(_scores(spark, data_dir), threshold)
