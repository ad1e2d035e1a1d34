"""Jobs for derived findings: fraud headline, lifts, spreads, concentration, peaks, skew and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnlens.operators import derived
from txnlens.plans.common import transactions


def kpi_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived.kpi_fraud(transactions(spark, data_dir))


def class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived.class_means(transactions(spark, data_dir))


def type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived.type_counts(transactions(spark, data_dir))


def payee_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived.payee_concentration(transactions(spark, data_dir))


def peaks_and_troughs(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived.peaks_and_troughs(transactions(spark, data_dir))


def value_segment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived.value_segment_lift(transactions(spark, data_dir))


def state_fraud_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived.state_fraud_lift(transactions(spark, data_dir))


def failure_rate_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived.failure_rate_spread(transactions(spark, data_dir))


def cumulative_bank_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived.cumulative_bank_share(transactions(spark, data_dir))


def monthly_volume_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived.monthly_volume_deviation(transactions(spark, data_dir))


def category_ratio_to_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived.category_ratio_to_platform(transactions(spark, data_dir))


def age_category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived.age_category_affinity(transactions(spark, data_dir))


def leading_age_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived.leading_age_per_category(transactions(spark, data_dir))


def intra_bank_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived.intra_bank_share(transactions(spark, data_dir))


def mean_vs_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived.mean_vs_median(transactions(spark, data_dir))


def approx_platform_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived.approx_platform_kpis(transactions(spark, data_dir))


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived.approx_amount_percentiles(transactions(spark, data_dir))
