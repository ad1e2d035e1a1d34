"""Chart and dashboard frames over the analysis table.

These follow the dashboard's conventions: rows with a null grouping key are dropped,
measures are unrounded doubles, and fixed domains (months, weekdays, age groups) are
laid out densely in their natural order by joining the aggregate to a small literal
dimension, so a domain value without rows still gets its row (with null measures).

All grouping happens on bounded domains, so partial aggregation shrinks every map task to
a few rows before the shuffle; every window and dimension join runs on those aggregates,
never on the transaction rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlens.functions import calendar, flags
from txnlens.schema import AGE_GROUPS, MONTHS, NETWORKS, WEEKDAYS


def _count() -> Column:
    return F.count(F.lit(1))


def _amount() -> Column:
    return F.col("amount_inr")


def _ordered_domain(spark: SparkSession, values: list[str], order_col: str, value_col: str) -> DataFrame:
    """A small literal dimension ``(order, value)`` with order 1..n."""
    rows = [(i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"{order_col} int, {value_col} string")


def trend_monthly_dense(tx: DataFrame) -> DataFrame:
    """All twelve months in calendar order with count, value, fraud and value in lakh; rows
    without a valid event time are left out and empty months keep null measures."""
    agg = (
        tx.where(F.col("month_num").isNotNull())
        .groupBy("month_num")
        .agg(
            _count().alias("count"),
            F.sum(_amount()).alias("value"),
            F.sum("fraud_flag").cast("long").alias("fraud"),
        )
    )
    months = _ordered_domain(tx.sparkSession, MONTHS, "month_num", "month")
    return (
        months.join(agg, "month_num", "left")
        .select(
            "month_num",
            "month",
            calendar.month_short(F.col("month")).alias("month_short"),
            "count",
            "value",
            "fraud",
            (F.col("value") / F.lit(100000.0)).alias("value_lakhs"),
        )
        .orderBy("month_num")
    )


def weekday_ordered(tx: DataFrame) -> DataFrame:
    """Monday..Sunday counts of the delivered day_of_week; other values are ignored."""
    agg = tx.groupBy("day_of_week").agg(_count().alias("count"))
    days = _ordered_domain(tx.sparkSession, WEEKDAYS, "day_order", "day_of_week")
    return days.join(agg, "day_of_week", "left").select("day_order", "day_of_week", "count").orderBy("day_order")


def _flag_extremes(df: DataFrame, rate_col: str) -> DataFrame:
    """``extreme`` = 'max' on every row at the highest rate, 'min' at the lowest, else null."""
    everything = Window.partitionBy()
    hi = F.max(rate_col).over(everything)
    lo = F.min(rate_col).over(everything)
    return df.withColumn(
        "extreme",
        F.when(F.col(rate_col) == hi, F.lit("max")).when(F.col(rate_col) == lo, F.lit("min")),
    )


def state_scorecard(tx: DataFrame) -> DataFrame:
    """Per non-null sender state: count, value, average ticket, fraud, value in lakh, fraud rate
    and the highest / lowest fraud-rate flag."""
    agg = (
        tx.where(F.col("sender_state").isNotNull())
        .groupBy("sender_state")
        .agg(
            _count().alias("count"),
            F.sum(_amount()).alias("value"),
            F.avg(_amount()).alias("avg_amount"),
            F.sum("fraud_flag").cast("long").alias("fraud"),
        )
        .withColumn("value_lakhs", F.col("value") / F.lit(100000.0))
        .withColumn("fraud_rate", flags.rate_pct(F.col("fraud"), F.col("count")))
    )
    return _flag_extremes(agg, "fraud_rate").orderBy("sender_state")


def bank_scorecard(tx: DataFrame) -> DataFrame:
    """Per non-null sending bank: count, value, not-successful count, fraud, failure %, value in
    lakh and market share of all rows (null-bank rows included in the total)."""
    agg = tx.groupBy("sender_bank").agg(
        _count().alias("count"),
        F.sum(_amount()).alias("value"),
        F.sum(flags.not_success(F.col("transaction_status"))).cast("long").alias("failed"),
        F.sum("fraud_flag").cast("long").alias("fraud"),
    )
    total = F.sum("count").over(Window.partitionBy())
    return (
        agg.withColumn("market_share", F.lit(100.0) * F.col("count") / total)
        .where(F.col("sender_bank").isNotNull())
        .select(
            "sender_bank",
            "count",
            "value",
            "failed",
            "fraud",
            flags.rate_pct(F.col("failed"), F.col("count")).alias("failure_pct"),
            (F.col("value") / F.lit(100000.0)).alias("value_lakhs"),
            "market_share",
        )
        .orderBy("sender_bank")
    )


def age_scorecard(tx: DataFrame) -> DataFrame:
    """The five age groups in order with average spend, count, fraud and fraud rate; other
    labels ignored, an empty group keeps null measures."""
    agg = tx.groupBy("sender_age_group").agg(
        F.avg(_amount()).alias("avg_spend"),
        _count().alias("count"),
        F.sum("fraud_flag").cast("long").alias("fraud"),
    )
    ages = _ordered_domain(tx.sparkSession, AGE_GROUPS, "age_order", "sender_age_group")
    return (
        ages.join(agg, "sender_age_group", "left")
        .select(
            "age_order",
            "sender_age_group",
            "avg_spend",
            "count",
            "fraud",
            flags.rate_pct(F.col("fraud"), F.col("count")).alias("fraud_rate"),
        )
        .orderBy("age_order")
    )


def category_value_tiers(tx: DataFrame) -> DataFrame:
    """Value in lakh per non-null category with tier top (the maximum), high (>= 75th
    percentile of category values) or normal."""
    agg = (
        tx.where(F.col("merchant_category").isNotNull())
        .groupBy("merchant_category")
        .agg((F.sum(_amount()) / F.lit(100000.0)).alias("value_lakhs"))
    )
    everything = Window.partitionBy()
    q75 = F.percentile(F.col("value_lakhs"), F.lit(0.75)).over(everything)
    top = F.max("value_lakhs").over(everything)
    return (
        agg.withColumn(
            "tier",
            F.when(F.col("value_lakhs") == top, F.lit("top"))
            .when(F.col("value_lakhs") >= q75, F.lit("high"))
            .otherwise(F.lit("normal")),
        )
        .orderBy(F.col("value_lakhs").desc_nulls_last(), "merchant_category")
    )


def state_category_rollup(tx: DataFrame) -> DataFrame:
    """Two-level hierarchy of counts (state, then category) with the grand total.

    The data is aggregated once at (state, category) grain; the state and total levels are
    sums over that small aggregate (Spark reuses its shuffle), so an empty input still gets
    its level-0 row with count 0.
    """
    kept = tx.where(F.col("sender_state").isNotNull() & F.col("merchant_category").isNotNull())
    return hierarchy_levels(kept.groupBy("sender_state", "merchant_category").agg(_count().alias("count")))


def hierarchy_levels(pairs: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Level 2 rows of ``pairs`` (state, category, count) plus level-1 state sums and a level-0 total,
    optionally within each group of the ``by`` columns."""
    by = by or []
    none = F.lit(None).cast("string")
    level2 = pairs.select(*by, F.lit(2).alias("level"), "sender_state", "merchant_category", "count")
    level1 = pairs.groupBy(*by, "sender_state").agg(F.sum("count").cast("long").alias("count")).select(
        *by, F.lit(1).alias("level"), "sender_state", none.alias("merchant_category"), "count"
    )
    if by:
        level0 = pairs.groupBy(*by).agg(F.sum("count").cast("long").alias("count"))
    else:
        level0 = pairs.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("count"))
    level0 = level0.select(*by, F.lit(0).alias("level"), none.alias("sender_state"), none.alias("merchant_category"), "count")
    return level2.unionByName(level1).unionByName(level0).orderBy(*by, "level", "sender_state", "merchant_category")


def bank_device_mix(tx: DataFrame) -> DataFrame:
    """Counts per (sending bank, device type) pair, both present."""
    return (
        tx.where(F.col("sender_bank").isNotNull() & F.col("device_type").isNotNull())
        .groupBy("sender_bank", "device_type")
        .agg(_count().alias("count"))
        .orderBy("sender_bank", "device_type")
    )


def _fraud_rows(tx: DataFrame, key: str) -> DataFrame:
    return tx.where((F.col("fraud_flag") == 1) & F.col(key).isNotNull())


def fraud_by_state(tx: DataFrame) -> DataFrame:
    """Fraud transactions per sender state, most first."""
    return (
        _fraud_rows(tx, "sender_state")
        .groupBy("sender_state")
        .agg(_count().alias("fraud_count"))
        .orderBy(F.col("fraud_count").desc(), "sender_state")
    )


def fraud_by_hour(tx: DataFrame) -> DataFrame:
    """Fraud transactions per delivered hour with the single peak hour marked (ties: smaller hour)."""
    agg = _fraud_rows(tx, "hour_of_day").groupBy("hour_of_day").agg(_count().alias("fraud_count"))
    first = F.row_number().over(Window.orderBy(F.col("fraud_count").desc(), F.col("hour_of_day")))
    return agg.withColumn("is_peak", first == 1).orderBy("hour_of_day")


def fraud_by_category(tx: DataFrame) -> DataFrame:
    """Fraud transactions per merchant category."""
    return (
        _fraud_rows(tx, "merchant_category")
        .groupBy("merchant_category")
        .agg(_count().alias("fraud_count"))
        .orderBy(F.col("fraud_count").desc(), "merchant_category")
    )


def bucket_funnel(tx: DataFrame) -> DataFrame:
    """Counts per amount bucket, largest first; rows without a bucket are left out."""
    return (
        tx.where(F.col("amount_bucket").isNotNull())
        .groupBy("amount_bucket")
        .agg(_count().alias("count"))
        .orderBy(F.col("count").desc(), "amount_bucket")
    )


def network_profile(tx: DataFrame) -> DataFrame:
    """Count, average ticket and fraud rate per non-null network type."""
    return (
        tx.where(F.col("network_type").isNotNull())
        .groupBy("network_type")
        .agg(_count().alias("count"), F.avg(_amount()).alias("avg_amount"), F.sum("fraud_flag").alias("_fraud"))
        .select("network_type", "count", "avg_amount", flags.rate_pct(F.col("_fraud"), F.col("count")).alias("fraud_rate"))
        .orderBy("network_type")
    )


def mean_bank_failure_rate(tx: DataFrame) -> DataFrame:
    """Unweighted mean over banks of each bank's not-successful percentage."""
    per_bank = (
        tx.where(F.col("sender_bank").isNotNull())
        .groupBy("sender_bank")
        .agg((F.lit(100.0) * F.sum(flags.not_success(F.col("transaction_status"))) / _count()).alias("failure_pct"))
    )
    return per_bank.agg(F.avg("failure_pct").alias("mean_failure_pct"), F.count(F.lit(1)).alias("bank_count"))


def pivot_day_hour(tx: DataFrame) -> DataFrame:
    """Monday..Sunday x hour 00..23 count matrix of the delivered day and hour; empty cells null."""
    hours = list(range(24))
    cells = (
        tx.where(F.col("hour_of_day").isNotNull())
        .groupBy("day_of_week")
        .pivot("hour_of_day", hours)
        .agg(_count())
    )
    cells = cells.select("day_of_week", *[F.col(str(h)).alias(f"h{h:02d}") for h in hours])
    days = _ordered_domain(tx.sparkSession, WEEKDAYS, "day_order", "day_of_week")
    return (
        days.join(cells, "day_of_week", "left")
        .select("day_order", "day_of_week", *[f"h{h:02d}" for h in hours])
        .orderBy("day_order")
    )


def pivot_device_network_fraud(tx: DataFrame) -> DataFrame:
    """Per non-null device: fraud rate for each exact network value (3G, 4G, 5G, WiFi); null when none."""
    measures = []
    for col_name, network in NETWORKS:
        on_network = F.col("network_type") == network
        n = F.count_if(on_network)
        fraud = F.sum(F.when(on_network, F.col("fraud_flag")))
        measures.append(F.when(n > 0, F.lit(100.0) * fraud / n).alias(col_name))
    return (
        tx.where(F.col("device_type").isNotNull())
        .groupBy("device_type")
        .agg(*measures)
        .orderBy("device_type")
    )


def pivot_age_category_amount(tx: DataFrame) -> DataFrame:
    """Long-form matrix of mean amount for each of the five age groups x every non-null category
    present; combinations without rows keep a null mean."""
    spark = tx.sparkSession
    ages = _ordered_domain(spark, AGE_GROUPS, "age_order", "sender_age_group")
    cells = (
        tx.where(F.col("merchant_category").isNotNull())
        .groupBy("sender_age_group", "merchant_category")
        .agg(F.avg(_amount()).alias("mean_amount"))
    )
    by_category = cells.groupBy("merchant_category").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("sender_age_group").isNotNull(), F.struct("sender_age_group", "mean_amount")))).alias("_means"))
    grid = by_category.select("merchant_category", "_means", F.explode(F.array(*[F.lit(a) for a in AGE_GROUPS])).alias("sender_age_group"))
    return (
        grid.join(ages, "sender_age_group")
        .select("age_order", "sender_age_group", "merchant_category", F.col("_means")[F.col("sender_age_group")].alias("mean_amount"))
        .orderBy("age_order", "merchant_category")
    )


def amount_histogram_by_class(tx: DataFrame, bins: int = 70, low: int = 0, high: int = 15000) -> DataFrame:
    """Per fraud class, a density histogram of amounts clipped to [low, high] over ``bins`` equal bins
    spanning the class's own min..max (last bin closed).  A class whose values are all equal gets
    a single bin with null density."""
    clipped = tx.where(F.col("amount_inr").isNotNull()).select(
        "fraud_flag", flags.clip(F.col("amount_inr"), low, high).cast("double").alias("x")
    )
    stats = clipped.groupBy("fraud_flag").agg(F.min("x").alias("lo"), F.max("x").alias("hi"), _count().alias("n"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    stats = stats.withColumn("w", width)
    index = F.when(
        F.col("w") > 0, F.least(F.floor((F.col("x") - F.col("lo")) / F.col("w")), F.lit(bins - 1))
    ).otherwise(F.lit(0))
    counts = (
        clipped.join(F.broadcast(stats), "fraud_flag")
        .select("fraud_flag", index.cast("int").alias("bin"))
        .groupBy("fraud_flag", "bin")
        .agg(_count().alias("count"))
    )
    all_bins = stats.select(
        "fraud_flag", "lo", "hi", "n", "w",
        F.explode(F.when(F.col("w") > 0, F.sequence(F.lit(0), F.lit(bins - 1))).otherwise(F.array(F.lit(0)))).alias("bin"),
    )
    return (
        all_bins.join(counts, ["fraud_flag", "bin"], "left")
        .select(
            "fraud_flag",
            "bin",
            (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_lo"),
            F.when(F.col("w") > 0, F.col("lo") + (F.col("bin") + 1) * F.col("w")).otherwise(F.col("hi")).alias("bin_hi"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
            F.when(
                F.col("w") > 0, F.coalesce(F.col("count"), F.lit(0)) / (F.col("n") * F.col("w"))
            ).alias("density"),
        )
        .orderBy("fraud_flag", "bin")
    )


def fraud_rate_by_age(tx: DataFrame) -> DataFrame:
    """Fraud rate per non-null age label that has fraud, in age order (unknown labels last)."""
    return (
        tx.where(F.col("sender_age_group").isNotNull())
        .groupBy("sender_age_group")
        .agg(F.sum(F.when(F.col("fraud_flag") == 1, 1).otherwise(0)).cast("long").alias("fraud"), _count().alias("total"))
        .where(F.col("fraud") >= 1)
        .select(
            "sender_age_group",
            flags.age_order(F.col("sender_age_group")).alias("age_order"),
            "fraud",
            "total",
            (F.lit(100.0) * F.col("fraud") / F.col("total")).alias("fraud_rate"),
        )
        .orderBy(F.col("age_order").asc_nulls_last(), "sender_age_group")
    )


def corridor_graph(tx: DataFrame, k: int = 20) -> DataFrame:
    """Bank-to-bank flow graph of the ``k`` busiest corridors: links with numbered end nodes
    (nodes numbered 0.. in ascending label order)."""
    links = (
        tx.where(F.col("sender_bank").isNotNull() & F.col("receiver_bank").isNotNull())
        .groupBy("sender_bank", "receiver_bank")
        .agg(_count().alias("weight"))
        .orderBy(F.col("weight").desc(), "sender_bank", "receiver_bank")
        .limit(k)
    )
    nodes = (
        links.select(F.col("sender_bank").alias("bank"))
        .union(links.select(F.col("receiver_bank").alias("bank")))
        .distinct()
        .withColumn("node_id", (F.dense_rank().over(Window.orderBy("bank")) - 1).cast("int"))
    )
    src = nodes.select(F.col("bank").alias("sender_bank"), F.col("node_id").alias("src_id"))
    dst = nodes.select(F.col("bank").alias("receiver_bank"), F.col("node_id").alias("dst_id"))
    return (
        links.join(F.broadcast(src), "sender_bank")
        .join(F.broadcast(dst), "receiver_bank")
        .select(
            "src_id",
            F.col("sender_bank").alias("src_bank"),
            "dst_id",
            F.col("receiver_bank").alias("dst_bank"),
            "weight",
        )
        .orderBy(F.col("weight").desc(), "src_bank", "dst_bank")
    )


FILTER_DIMENSIONS = [
    ("sender_state", "All States"),
    ("sender_bank", "All Banks"),
    ("transaction_type", "All Types"),
    ("sender_age_group", "All Ages"),
]


def dashboard_filter_options(tx: DataFrame) -> DataFrame:
    """Filter-menu choices: per dimension the sentinel at position 0, then the distinct non-null
    delivered values in code-point order."""
    spark = tx.sparkSession
    choices = F.array(*[F.struct(F.lit(dim).alias("dimension"), F.col(dim).alias("option")) for dim, _ in FILTER_DIMENSIONS])
    values = tx.select(F.inline(choices)).where(F.col("option").isNotNull()).distinct()
    numbered = values.withColumn(
        "position", F.row_number().over(Window.partitionBy("dimension").orderBy("option")).cast("int")
    )
    sentinels = spark.createDataFrame([(d, 0, s) for d, s in FILTER_DIMENSIONS], "dimension string, position int, option string")
    return sentinels.unionByName(numbered.select("dimension", "position", "option")).orderBy("dimension", "position")
