"""Jobs producing the chart and dashboard frames from the landed transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnlens.operators import charts
from txnlens.plans.common import transactions


def trend_monthly_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.trend_monthly_dense(transactions(spark, data_dir))


def weekday_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.weekday_ordered(transactions(spark, data_dir))


def state_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.state_scorecard(transactions(spark, data_dir))


def bank_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.bank_scorecard(transactions(spark, data_dir))


def age_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.age_scorecard(transactions(spark, data_dir))


def category_value_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.category_value_tiers(transactions(spark, data_dir))


def state_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.state_category_rollup(transactions(spark, data_dir))


def bank_device_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.bank_device_mix(transactions(spark, data_dir))


def fraud_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.fraud_by_state(transactions(spark, data_dir))


def fraud_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.fraud_by_hour(transactions(spark, data_dir))


def fraud_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.fraud_by_category(transactions(spark, data_dir))


def bucket_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.bucket_funnel(transactions(spark, data_dir))


def network_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.network_profile(transactions(spark, data_dir))


def mean_bank_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.mean_bank_failure_rate(transactions(spark, data_dir))


def pivot_day_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.pivot_day_hour(transactions(spark, data_dir))


def pivot_device_network_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.pivot_device_network_fraud(transactions(spark, data_dir))


def pivot_age_category_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.pivot_age_category_amount(transactions(spark, data_dir))


def amount_histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.amount_histogram_by_class(transactions(spark, data_dir))


def fraud_rate_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.fraud_rate_by_age(transactions(spark, data_dir))


def corridor_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.corridor_graph(transactions(spark, data_dir))


def dashboard_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.dashboard_filter_options(transactions(spark, data_dir))
