"""Business questions over the analysis table: platform KPIs, trends, segments, reliability, fraud.

Every operator takes the cleaned frame (see :mod:`txnlens.operators.clean`) and groups by
a few low-cardinality keys, so Spark's partial aggregation collapses each map task's rows
to a handful of groups before the shuffle; the shuffle moves kilobytes whatever the input
size.  Groups keep null keys (SQL semantics).  Ratios and money are rounded half up with
exact integer arithmetic (:mod:`txnlens.functions.rounding`); sorts on the small aggregate
break ties by the group keys so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlens.functions import calendar, flags
from txnlens.functions.rounding import mean_half_up, pct_half_up, scaled_half_up
from txnlens.operators.ranking import exact_percentiles

LAKH = 100_000
CRORE = 10_000_000


def _amount():
    return F.col("amount_inr")


def _count():
    return F.count(F.lit(1))


def _avg0(alias: str = "avg_transaction_value"):
    """Mean of non-null amounts, half up to a whole rupee (null when there is none)."""
    return mean_half_up(F.sum(_amount()), F.count(_amount()), 0).alias(alias)


def _lakhs(alias: str = "total_value_lakhs"):
    return scaled_half_up(F.sum(_amount()), LAKH, 2).alias(alias)


def kpi_cards(sums: DataFrame) -> DataFrame:
    """Headline figures from their sums; ``sums`` may have further columns, which come first."""
    parts = {"total_transactions", "_value", "_amounts", "_ok", "_fraud", "states_covered", "banks_active"}
    return sums.select(
        *[c for c in sums.columns if c not in parts],
        "total_transactions",
        scaled_half_up(F.col("_value"), CRORE, 2).alias("total_value_crore"),
        mean_half_up(F.col("_value"), F.col("_amounts"), 0).alias("avg_transaction_value"),
        pct_half_up(F.col("_ok"), F.col("total_transactions"), 2).alias("success_rate"),
        pct_half_up(F.col("_fraud"), F.col("total_transactions"), 3).alias("fraud_rate"),
        "states_covered",
        "banks_active",
    )


def kpi_platform(tx: DataFrame) -> DataFrame:
    """Headline figures in one row: volume, value in crore, average ticket, success and fraud rate,
    states and banks covered (distinct delivered values)."""
    agg = tx.agg(
        _count().alias("total_transactions"),
        F.sum(_amount()).alias("_value"),
        F.count(_amount()).alias("_amounts"),
        F.sum("is_success").alias("_ok"),
        F.sum("fraud_flag").alias("_fraud"),
        F.count_distinct("sender_state").alias("states_covered"),
        F.count_distinct("sender_bank").alias("banks_active"),
    )
    return kpi_cards(agg)


def monthly_trend(tx: DataFrame) -> DataFrame:
    """Per event month: volume, value in lakh, average ticket and fraud cases; rows without
    a valid event time form one group with null month."""
    return (
        tx.groupBy("month", "month_num")
        .agg(_count().alias("total_transactions"), _lakhs(), _avg0(), F.sum("fraud_flag").cast("long").alias("fraud_cases"))
        .orderBy(F.col("month_num").asc_nulls_last())
    )


def weekday_activity(tx: DataFrame) -> DataFrame:
    """Count and average ticket per delivered day_of_week."""
    return (
        tx.groupBy("day_of_week")
        .agg(_count().alias("transaction_count"), _avg0())
        .orderBy(F.col("transaction_count").desc(), F.col("day_of_week").asc_nulls_last())
    )


def hourly_activity(tx: DataFrame) -> DataFrame:
    """Count and average ticket per delivered hour_of_day."""
    return (
        tx.groupBy("hour_of_day")
        .agg(_count().alias("transaction_count"), _avg0())
        .orderBy(F.col("hour_of_day").asc_nulls_last())
    )


def daytype_split(tx: DataFrame) -> DataFrame:
    """Weekday versus weekend, grouped by the delivered flag (a null flag is its own Weekday row)."""
    return (
        tx.groupBy("is_weekend")
        .agg(
            _count().alias("transaction_count"),
            _avg0(),
            F.sum("fraud_flag").alias("_fraud"),
        )
        .select(
            "is_weekend",
            calendar.day_type(F.col("is_weekend")).alias("day_type"),
            "transaction_count",
            "avg_transaction_value",
            pct_half_up(F.col("_fraud"), F.col("transaction_count"), 3).alias("fraud_rate"),
        )
        .orderBy(F.col("is_weekend").asc_nulls_last())
    )


def _with_share(grouped: DataFrame, count_col: str, share_col: str, digits: int = 2) -> DataFrame:
    """Add ``100 * count / total`` where total is the sum of the (small) aggregate's counts."""
    total = F.sum(count_col).over(Window.partitionBy())
    return grouped.withColumn(share_col, pct_half_up(F.col(count_col), total, digits))


def type_share(tx: DataFrame) -> DataFrame:
    """Mix of transaction types with share of all rows and average ticket."""
    grouped = tx.groupBy("transaction_type").agg(_count().alias("transaction_count"), _avg0())
    return (
        _with_share(grouped, "transaction_count", "share_percentage")
        .select("transaction_type", "transaction_count", "share_percentage", "avg_transaction_value")
        .orderBy(F.col("transaction_count").desc(), F.col("transaction_type").asc_nulls_last())
    )


def merchant_value(tx: DataFrame) -> DataFrame:
    """Value in lakh, count and average ticket per merchant category."""
    return (
        tx.groupBy("merchant_category")
        .agg(_count().alias("transaction_count"), _lakhs(), _avg0())
        .orderBy(F.col("total_value_lakhs").desc_nulls_first(), F.col("merchant_category").asc_nulls_last())
    )


def age_spend(tx: DataFrame) -> DataFrame:
    """Count and average spend per delivered sender age group."""
    return (
        tx.groupBy("sender_age_group")
        .agg(_count().alias("transaction_count"), _avg0("avg_spend"))
        .orderBy(F.col("avg_spend").desc_nulls_first(), F.col("sender_age_group").asc_nulls_last())
    )


def age_category_counts(tx: DataFrame) -> DataFrame:
    """Counts per (sender age group, merchant category) pair present."""
    return (
        tx.groupBy("sender_age_group", "merchant_category")
        .agg(_count().alias("transaction_count"))
        .orderBy(
            F.col("transaction_count").desc(),
            F.col("sender_age_group").asc_nulls_last(),
            F.col("merchant_category").asc_nulls_last(),
        )
    )


def state_value(tx: DataFrame) -> DataFrame:
    """Volume and value in lakh per delivered sender state."""
    return (
        tx.groupBy("sender_state")
        .agg(_count().alias("transaction_count"), _lakhs())
        .orderBy(F.col("total_value_lakhs").desc_nulls_first(), F.col("sender_state").asc_nulls_last())
    )


def bank_market_share(tx: DataFrame) -> DataFrame:
    """Count and share of all rows per sending bank."""
    grouped = tx.groupBy("sender_bank").agg(_count().alias("transaction_count"))
    return _with_share(grouped, "transaction_count", "market_share").orderBy(
        F.col("transaction_count").desc(), F.col("sender_bank").asc_nulls_last()
    )


def top_corridors(tx: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest sender-bank to receiver-bank routes with count and value in lakh."""
    return (
        tx.groupBy("sender_bank", "receiver_bank")
        .agg(_count().alias("transaction_count"), _lakhs())
        .orderBy(
            F.col("transaction_count").desc(),
            F.col("sender_bank").asc_nulls_last(),
            F.col("receiver_bank").asc_nulls_last(),
        )
        .limit(k)
        .select(
            "sender_bank",
            "receiver_bank",
            flags.corridor_label(F.col("sender_bank"), F.col("receiver_bank")).alias("bank_flow"),
            "transaction_count",
            "total_value_lakhs",
        )
    )


def bank_failure(tx: DataFrame) -> DataFrame:
    """Failures (status exactly FAILED) and failure rate per sending bank."""
    return (
        tx.groupBy("sender_bank")
        .agg(
            _count().alias("total_transactions"),
            F.sum(flags.is_failed(F.col("transaction_status"))).cast("long").alias("failed_transactions"),
        )
        .withColumn("failure_rate", pct_half_up(F.col("failed_transactions"), F.col("total_transactions"), 2))
        .orderBy(F.col("failure_rate").desc_nulls_first(), F.col("sender_bank").asc_nulls_last())
    )


def bank_corridor_failure_matrix(tx: DataFrame) -> DataFrame:
    """Failures and failure rate for every pair of sending and receiving bank, in that direction."""
    return (
        tx.groupBy("sender_bank", "receiver_bank")
        .agg(
            _count().alias("transaction_count"),
            F.sum(flags.is_failed(F.col("transaction_status"))).cast("long").alias("failed_transactions"),
        )
        .withColumn("failure_rate", pct_half_up(F.col("failed_transactions"), F.col("transaction_count"), 2))
        .orderBy(F.col("sender_bank").asc_nulls_last(), F.col("receiver_bank").asc_nulls_last())
    )


def device_network_failure(tx: DataFrame) -> DataFrame:
    """Failure rate (3 decimals) for every device and network combination present."""
    return (
        tx.groupBy("device_type", "network_type")
        .agg(_count().alias("transaction_count"), F.sum(flags.is_failed(F.col("transaction_status"))).alias("_failed"))
        .select(
            "device_type",
            "network_type",
            "transaction_count",
            pct_half_up(F.col("_failed"), F.col("transaction_count"), 3).alias("failure_rate"),
        )
        .orderBy(
            F.col("failure_rate").desc_nulls_first(),
            F.col("device_type").asc_nulls_last(),
            F.col("network_type").asc_nulls_last(),
        )
    )


def state_fraud(tx: DataFrame) -> DataFrame:
    """Fraud cases and fraud rate per sender state."""
    return (
        tx.groupBy("sender_state")
        .agg(_count().alias("total_transactions"), F.sum("fraud_flag").cast("long").alias("fraud_cases"))
        .withColumn("fraud_rate", pct_half_up(F.col("fraud_cases"), F.col("total_transactions"), 3))
        .orderBy(F.col("fraud_cases").desc_nulls_first(), F.col("sender_state").asc_nulls_last())
    )


def device_network_fraud(tx: DataFrame) -> DataFrame:
    """Fraud rate for every device and network combination present."""
    return (
        tx.groupBy("device_type", "network_type")
        .agg(_count().alias("transactions"), F.sum("fraud_flag").cast("long").alias("fraud_cases"))
        .withColumn("fraud_rate", pct_half_up(F.col("fraud_cases"), F.col("transactions"), 3))
        .orderBy(
            F.col("fraud_rate").desc_nulls_first(),
            F.col("device_type").asc_nulls_last(),
            F.col("network_type").asc_nulls_last(),
        )
    )


def value_segment_risk(tx: DataFrame) -> DataFrame:
    """Fraud rate of high-value (> 10,000) against normal transactions, with each segment's row share."""
    grouped = tx.groupBy(flags.value_segment(_amount()).alias("transaction_segment")).agg(
        _count().alias("transaction_count"), F.sum("fraud_flag").alias("_fraud")
    )
    return (
        _with_share(grouped, "transaction_count", "row_share")
        .select(
            "transaction_segment",
            "transaction_count",
            pct_half_up(F.col("_fraud"), F.col("transaction_count"), 3).alias("fraud_rate"),
            "row_share",
        )
        .orderBy("transaction_segment")
    )


def hot_fraud_combos(tx: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (state, type, category) combinations with the most fraud cases."""
    keys = ["sender_state", "transaction_type", "merchant_category"]
    return (
        tx.groupBy(*keys)
        .agg(_count().alias("total_transactions"), F.sum("fraud_flag").cast("long").alias("fraud_cases"))
        .orderBy(F.col("fraud_cases").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in keys])
        .limit(k)
    )


PERCENTILES = [(0.25, "p25_value"), (0.5, "median_transaction"), (0.75, "p75_value"), (0.9, "p90_value"), (0.99, "p99_value")]


def amount_percentiles(tx: DataFrame) -> DataFrame:
    """Exact continuous percentiles (linear interpolation) of non-null amounts."""
    values = exact_percentiles(tx, "amount_inr", [level for level, _ in PERCENTILES])
    return tx.sparkSession.createDataFrame([values], ", ".join(f"{name} double" for _, name in PERCENTILES))


def bank_dependence_top10(tx: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sending banks with the largest share of transactions."""
    grouped = tx.groupBy("sender_bank").agg(_count().alias("_n"))
    return (
        _with_share(grouped, "_n", "contribution_percentage")
        .orderBy(F.col("_n").desc(), F.col("sender_bank").asc_nulls_last())
        .limit(k)
        .select("sender_bank", "contribution_percentage")
    )
