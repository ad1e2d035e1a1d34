"""Jobs answering the platform's business questions from the landed transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnlens.operators import questions as q
from txnlens.operators import snapshots, velocity
from txnlens.plans.common import transactions
from txnlens.sources.tables import read_table


def kpi_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.kpi_platform(transactions(spark, data_dir))


def daily_kpi_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The platform KPIs as they stood after each day of arrivals."""
    return snapshots.daily_kpi_snapshot(read_table(spark, data_dir, "txn_raw"))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.monthly_trend(transactions(spark, data_dir))


def weekday_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.weekday_activity(transactions(spark, data_dir))


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.hourly_activity(transactions(spark, data_dir))


def daytype_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.daytype_split(transactions(spark, data_dir))


def type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.type_share(transactions(spark, data_dir))


def merchant_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.merchant_value(transactions(spark, data_dir))


def age_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.age_spend(transactions(spark, data_dir))


def age_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.age_category_counts(transactions(spark, data_dir))


def state_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.state_value(transactions(spark, data_dir))


def bank_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.bank_market_share(transactions(spark, data_dir))


def top_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.top_corridors(transactions(spark, data_dir))


def bank_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.bank_failure(transactions(spark, data_dir))


def device_network_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.device_network_failure(transactions(spark, data_dir))


def state_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.state_fraud(transactions(spark, data_dir))


def device_network_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.device_network_fraud(transactions(spark, data_dir))


def value_segment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.value_segment_risk(transactions(spark, data_dir))


def hot_fraud_combos(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.hot_fraud_combos(transactions(spark, data_dir))


def amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.amount_percentiles(transactions(spark, data_dir))


def bank_dependence_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.bank_dependence_top10(transactions(spark, data_dir))


def bank_corridor_failure_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.bank_corridor_failure_matrix(transactions(spark, data_dir))


def payer_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity.payer_velocity(transactions(spark, data_dir))
