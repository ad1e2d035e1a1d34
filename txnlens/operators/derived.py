"""Derived findings: lifts, spreads, concentration, peaks, deviations and skew checks.

Each is a small step on top of a grouped aggregate; windows and scalar subqueries run on
the aggregate (a few dozen rows), never on the transaction rows.  Where a total over all
rows is needed next to per-group figures, it is an uncorrelated scalar subquery
(``DataFrame.scalar``), which Spark evaluates once and inlines as a literal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlens.operators.ranking import exact_percentiles
from txnlens.functions import flags
from txnlens.functions.rounding import pct_half_up
from txnlens.schema import HIGH_VALUE_THRESHOLD


def _count() -> Column:
    return F.count(F.lit(1))


def _amount() -> Column:
    return F.col("amount_inr")


def kpi_fraud(tx: DataFrame) -> DataFrame:
    """Fraud count, fraud % of all rows guarded against empty input, average fraud amount and
    the number of distinct states with fraud."""
    is_fraud = F.col("fraud_flag") == 1
    agg = tx.agg(
        F.count_if(is_fraud).alias("fraud_count"),
        _count().alias("_rows"),
        F.avg(F.when(is_fraud, _amount())).alias("avg_fraud_amount"),
        F.count_distinct(F.when(is_fraud, F.col("sender_state"))).alias("states_affected"),
    )
    return agg.select(
        "fraud_count",
        flags.safe_ratio_pct(F.col("fraud_count"), F.col("_rows")).alias("fraud_pct"),
        "avg_fraud_amount",
        "states_affected",
    )


def class_means(tx: DataFrame) -> DataFrame:
    """Rows and mean amount per fraud class."""
    return (
        tx.groupBy("fraud_flag")
        .agg(_count().alias("rows"), F.avg(_amount()).alias("mean_amount"))
        .orderBy("fraud_flag")
    )


def type_counts(tx: DataFrame) -> DataFrame:
    """Counts per non-null transaction type with share of the typed total, half up to 1 decimal."""
    grouped = tx.where(F.col("transaction_type").isNotNull()).groupBy("transaction_type").agg(_count().alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return grouped.withColumn("share_pct", pct_half_up(F.col("count"), total, 1)).orderBy(
        F.col("count").desc(), "transaction_type"
    )


def payee_concentration(tx: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` payees receiving the most successful value, with share of all successful value
    and running share.

    The per-payee aggregate is as large as the payee population, so the top ``k`` is a
    ``TakeOrderedAndProject`` (per-task top-k, then a merge of k rows per task) and the
    total is a scalar subquery over the same aggregate; no single task sees all payees.
    A payee holding a large share of rows is harmless: partial aggregation folds its rows
    per map task before the shuffle.
    """
    paid = tx.where((F.col("transaction_status") == "SUCCESS") & _amount().isNotNull())
    per_payee = paid.groupBy("payee_id").agg(_count().alias("rows"), F.sum(_amount()).alias("value"))
    total_value = per_payee.agg(F.sum("value")).scalar()
    top = per_payee.orderBy(F.col("value").desc(), F.col("payee_id").asc()).limit(k)
    rank_order = Window.orderBy(F.col("value").desc(), F.col("payee_id").asc())
    ranked = top.withColumn("rank", F.row_number().over(rank_order).cast("int")).withColumn(
        "share_pct", F.lit(100.0) * F.col("value") / total_value
    )
    running = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranked.select(
        "payee_id", "rank", "rows", "value", "share_pct", F.sum("share_pct").over(running).alias("cumulative_pct")
    ).orderBy("rank")


def peaks_and_troughs(tx: DataFrame) -> DataFrame:
    """Busiest and quietest month, weekday and hour, plus the hour with the most fraud rows.

    Ties go to the smallest value. One pass counts the values of all three dimensions.
    """
    dimensions = ("month", "day_of_week", "hour_of_day")
    value = [F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"), (F.col(d) if d == "hour_of_day" else F.lit(None)).cast("int").alias("number"))
             for d in dimensions]
    counts = (
        tx.select("fraud_flag", F.explode(F.array(*value)).alias("v")).where(F.col("v.value").isNotNull())
        .groupBy("v.dimension", "v.value", "v.number").agg(_count().alias("n"), F.count_if(F.col("fraud_flag") == 1).alias("fraud_n"))
    )
    by_dimension = Window.partitionBy("dimension")
    kinds = [("peak", F.col("n"), F.col("n").desc()), ("trough", F.col("n"), F.col("n").asc()), ("fraud_peak", F.col("fraud_n"), F.col("fraud_n").desc())]
    placed = counts.select("*", *[F.row_number().over(by_dimension.orderBy(order, "number", "value")).alias(kind) for kind, _, order in kinds])
    found = F.explode(F.array(*[F.when(F.col(kind) == 1, F.struct(F.lit(kind).alias("kind"), shown.alias("row_count"))) for kind, shown, _ in kinds]))
    return (
        placed.select("dimension", "value", found.alias("f")).where("f is not null and (f.kind <> 'fraud_peak' or dimension = 'hour_of_day')")
        .select("dimension", "f.kind", "value", "f.row_count").orderBy("dimension", "kind")
    )


def value_segment_lift(tx: DataFrame) -> DataFrame:
    """Fraud rates of high-value (> 10,000) and all other rows and the relative lift in percent."""
    high = _amount() > HIGH_VALUE_THRESHOLD
    agg = tx.agg(
        F.count_if(high).alias("high_rows"),
        F.sum(F.when(high, F.col("fraud_flag"))).alias("_high_fraud"),
        F.count_if(~high | _amount().isNull()).alias("normal_rows"),
        F.sum(F.when(~high | _amount().isNull(), F.col("fraud_flag"))).alias("_normal_fraud"),
    )
    high_rate = flags.rate_pct(F.col("_high_fraud"), F.col("high_rows"))
    normal_rate = flags.rate_pct(F.col("_normal_fraud"), F.col("normal_rows"))
    return agg.select(
        "high_rows",
        high_rate.alias("high_rate"),
        "normal_rows",
        normal_rate.alias("normal_rate"),
        F.when(normal_rate != 0, F.lit(100.0) * (high_rate / normal_rate - 1)).alias("lift_pct"),
    )


def state_fraud_lift(tx: DataFrame) -> DataFrame:
    """Each state's fraud rate and its lift over the lowest state fraud rate."""
    rates = (
        tx.where(F.col("sender_state").isNotNull())
        .groupBy("sender_state")
        .agg((F.lit(100.0) * F.sum("fraud_flag") / _count()).alias("fraud_rate"))
    )
    lowest = F.min("fraud_rate").over(Window.partitionBy())
    return rates.select(
        "sender_state",
        "fraud_rate",
        F.when(lowest != 0, F.lit(100.0) * (F.col("fraud_rate") / lowest - 1)).alias("lift_vs_lowest_pct"),
    ).orderBy("sender_state")


def failure_rate_spread(tx: DataFrame) -> DataFrame:
    """Worst and best bank by FAILED rate (ties to the smaller name) and the gap in points and bps."""
    rates = (
        tx.where(F.col("sender_bank").isNotNull())
        .groupBy("sender_bank")
        .agg((F.lit(100.0) * F.sum(flags.is_failed(F.col("transaction_status"))) / _count()).alias("rate"))
    )
    agg = rates.agg(
        F.min_by("sender_bank", F.struct(-F.col("rate"), F.col("sender_bank"))).alias("worst_bank"),
        F.max("rate").alias("worst_rate"),
        F.min_by("sender_bank", F.struct(F.col("rate"), F.col("sender_bank"))).alias("best_bank"),
        F.min("rate").alias("best_rate"),
    )
    spread = F.col("worst_rate") - F.col("best_rate")
    return agg.select(
        "worst_bank", "worst_rate", "best_bank", "best_rate", spread.alias("spread_pts"), (spread * 100).alias("spread_bps")
    )


def cumulative_bank_share(tx: DataFrame) -> DataFrame:
    """Sending banks ranked by rows with share and running share of all rows (null bank included)."""
    grouped = tx.groupBy("sender_bank").agg(_count().alias("n"))
    everything = Window.partitionBy()
    ranked = grouped.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("sender_bank").asc_nulls_last())).cast("int")
    ).withColumn("share_pct", F.lit(100.0) * F.col("n") / F.sum("n").over(everything))
    running = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranked.select(
        "sender_bank", "rank", "share_pct", F.sum("share_pct").over(running).alias("cumulative_pct")
    ).orderBy("rank")


def monthly_volume_deviation(tx: DataFrame) -> DataFrame:
    """Rows per event month against the mean over the months present, in percent."""
    grouped = tx.where(F.col("month_num").isNotNull()).groupBy("month_num", "month").agg(_count().alias("count"))
    mean = F.avg("count").over(Window.partitionBy())
    return grouped.withColumn("deviation_pct", F.lit(100.0) * (F.col("count") / mean - 1)).orderBy("month_num")


def category_ratio_to_platform(tx: DataFrame) -> DataFrame:
    """Average ticket per category (null category included) as a multiple of the platform average."""
    totals = tx.groupBy("merchant_category").agg(F.sum(_amount()).alias("_value"), F.count(_amount()).alias("_n"))
    everything = Window.partitionBy()  # over a handful of categories

    def mean(value: Column, n: Column) -> Column:
        return F.when(n > 0, value / n)
    return (
        totals.withColumn("avg_amount", mean(F.col("_value"), F.col("_n")))
        .withColumn("platform_avg", mean(F.sum("_value").over(everything), F.sum("_n").over(everything)))
        .select("merchant_category", "avg_amount", "platform_avg", F.when(F.col("platform_avg") != 0, F.col("avg_amount") / F.col("platform_avg")).alias("ratio"))
        .orderBy(F.col("merchant_category").asc_nulls_last())
    )


def age_category_affinity(tx: DataFrame) -> DataFrame:
    """Which categories lead in each age group, and which it uses more than customers do on the whole.

    ``affinity`` is the category's share of the age group's payments over its share of all.
    """
    pairs = tx.where(F.col("merchant_category").isNotNull() & F.col("sender_age_group").isNotNull()).groupBy("sender_age_group", "merchant_category").agg(
        _count().alias("count"))
    of_age, of_category = Window.partitionBy("sender_age_group"), Window.partitionBy("merchant_category")
    everything = Window.partitionBy(F.lit(0))  # as few rows as there are pairs of groups
    shares = pairs.select("*", (F.lit(100.0) * F.col("count") / F.sum("count").over(of_age)).alias("age_share_pct"),
                          (F.lit(100.0) * F.sum("count").over(of_category) / F.sum("count").over(everything)).alias("platform_share_pct"))
    rank = F.row_number().over(of_age.orderBy(F.col("count").desc(), "merchant_category"))
    return shares.select("*", (F.col("age_share_pct") / F.col("platform_share_pct")).alias("affinity"), rank.alias("rank"))


def leading_age_per_category(tx: DataFrame) -> DataFrame:
    """Per category, the age group with the most rows (ties: smaller label) and its share of the category."""
    pairs = (
        tx.where(F.col("merchant_category").isNotNull() & F.col("sender_age_group").isNotNull())
        .groupBy("merchant_category", "sender_age_group")
        .agg(_count().alias("count"))
    )
    per_cat = Window.partitionBy("merchant_category")
    ranked = pairs.withColumn(
        "_r", F.row_number().over(per_cat.orderBy(F.col("count").desc(), F.col("sender_age_group")))
    ).withColumn("_total", F.sum("count").over(per_cat))
    return (
        ranked.where(F.col("_r") == 1)
        .select("merchant_category", "sender_age_group", "count", (F.lit(100.0) * F.col("count") / F.col("_total")).alias("share_pct"))
        .orderBy("merchant_category")
    )


def intra_bank_share(tx: DataFrame) -> DataFrame:
    """Share of each sending bank's rows whose receiving bank is exactly the same."""
    return (
        tx.where(F.col("sender_bank").isNotNull())
        .groupBy("sender_bank")
        .agg(_count().alias("total"), F.sum("is_same_bank").cast("long").alias("same_bank"))
        .withColumn("share_pct", F.lit(100.0) * F.col("same_bank") / F.col("total"))
        .orderBy("sender_bank")
    )


def mean_vs_median(tx: DataFrame) -> DataFrame:
    """Mean and continuous median of non-null amounts and their ratio."""
    median, = exact_percentiles(tx, "amount_inr", [0.5])
    return tx.agg(F.avg(_amount()).alias("mean_amount")).withColumn("median_amount", F.lit(median).cast("double")).select(
        "mean_amount",
        "median_amount",
        F.when(F.col("median_amount") != 0, F.col("mean_amount") / F.col("median_amount")).alias("mean_to_median"),
    )


def approx_platform_kpis(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact volume, value and fraud cases with HyperLogLog++ estimates of distinct states, banks,
    payers and payees.  Each sketch has a fixed size, so the aggregation needs no shuffle of
    distinct values however many there are."""
    return tx.agg(
        _count().alias("total_transactions"),
        F.sum(_amount()).alias("total_value"),
        F.sum("fraud_flag").cast("long").alias("fraud_cases"),
        F.approx_count_distinct("sender_state", rsd).alias("approx_states"),
        F.approx_count_distinct("sender_bank", rsd).alias("approx_banks"),
        F.approx_count_distinct("payer_id", rsd).alias("approx_payers"),
        F.approx_count_distinct("payee_id", rsd).alias("approx_payees"),
    )


APPROX_LEVELS = [0.25, 0.5, 0.75, 0.9, 0.99]


def approx_amount_percentiles(tx: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Amount percentiles from a mergeable quantile sketch (relative rank error about 1/accuracy),
    one row per level; each value is an actual amount."""
    agg = tx.agg(F.percentile_approx(_amount(), APPROX_LEVELS, accuracy).alias("_v"))
    levels = F.array(*[F.lit(p) for p in APPROX_LEVELS])
    return agg.select(F.posexplode(levels).alias("_i", "p"), "_v").select(
        "p", F.when(F.size("_v") > 0, F.col("_v")[F.col("_i")]).cast("long").alias("value")
    ).orderBy("p")
