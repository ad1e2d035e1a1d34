"""Dashboard frames evaluated for every saved filter preset in one pass.

A preset keeps a row when its month is in the preset's month list (an empty list keeps
every row) and each of state, bank, type and age group equals the preset's value or the
preset holds that dimension's ``All ...`` sentinel.

Plan, designed so the work does not grow with the number of presets times the rows:

1. The transactions are aggregated once to the grain (month, state, bank, type, age group,
   category) with additive measures.  That grain is bounded by the value domains, not by the
   row count, and partial aggregation collapses each map task before the shuffle.
2. Each grain row is expanded to the 2^5 key combinations in which any dimension may be
   replaced by its sentinel, and each preset's month list is exploded (``*`` for "all");
   matching is then a plain equi-join on five keys, no cross or nested-loop join.  A grain
   row and a preset meet in at most one combination, so nothing is counted twice.
3. Per-preset frames are sums over the matched grain rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlens.functions import flags
from txnlens.operators.charts import FILTER_DIMENSIONS, hierarchy_levels
from txnlens.operators.joins import bounded_broadcast

ALL_MONTHS = "*"

GRAIN = ["month_num", "month", "sender_state", "sender_bank", "transaction_type", "sender_age_group", "merchant_category"]


def preset_grain(tx: DataFrame) -> DataFrame:
    """Additive measures of the transactions at the preset-matching grain."""
    amount = F.col("amount_inr")
    is_fraud = F.col("fraud_flag") == 1
    return tx.groupBy(*GRAIN).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(amount).alias("value"),
        F.count(amount).alias("amounts"),
        F.sum("is_success").cast("long").alias("ok"),
        F.sum("fraud_flag").cast("long").alias("fraud"),
        F.count_if(is_fraud).alias("fraud_rows"),
        F.sum(F.when(is_fraud, amount)).alias("fraud_value"),
        F.count(F.when(is_fraud, amount)).alias("fraud_amounts"),
    )


def _variants(value: Column, sentinel: str) -> Column:
    return F.explode(F.array_distinct(F.array(value, F.lit(sentinel))))


def match_presets(grain: DataFrame, presets: DataFrame) -> DataFrame:
    """Pairs (preset_id, grain row) for every grain row a preset keeps."""
    keyed = grain
    for dim, sentinel in FILTER_DIMENSIONS:
        keyed = keyed.withColumn(f"_k_{dim}", _variants(F.col(dim), sentinel))
    keyed = keyed.withColumn("_k_month", _variants(F.col("month"), ALL_MONTHS))
    months = F.when(F.size("months") == 0, F.array(F.lit(ALL_MONTHS))).otherwise(F.array_distinct("months"))
    wanted = presets.select(
        "preset_id",
        F.explode(months).alias("_k_month"),
        *[F.col(dim).alias(f"_k_{dim}") for dim, _ in FILTER_DIMENSIONS],
    )
    keys = ["_k_month"] + [f"_k_{dim}" for dim, _ in FILTER_DIMENSIONS]
    return keyed.join(bounded_broadcast(wanted), keys).drop(*keys)


def dashboard_cube(tx: DataFrame) -> DataFrame:
    """The sums behind the KPI cards for every choice of filters that keeps a transaction; null means no filter.

    The transactions are summed once by all five filters, and only these sums are summed further.
    """
    filters = ["month", *[dim for dim, _ in FILTER_DIMENSIONS]]
    grain = tx.groupBy(*filters).agg(
        F.count("*").alias("rows"), F.count("amount_inr").alias("amount_rows"), F.coalesce(F.sum("amount_inr"), F.lit(0)).alias("total_value"),
        F.coalesce(F.sum("is_success"), F.lit(0)).alias("successes"), F.sum("fraud_flag").alias("fraud_cases"))
    sums = ["rows", "amount_rows", "total_value", "successes", "fraud_cases"]
    cube = grain.cube(*filters).agg(*[F.sum(name).alias(name) for name in sums], *[F.grouping(f).alias(f"_open_{f}") for f in filters])
    for f in filters:  # a transaction without a value only counts where the filter is open
        cube = cube.where((F.col(f"_open_{f}") == 1) | F.col(f).isNotNull())
    return cube.where("rows > 0").select(*filters, *sums)


def preset_kpis(matched: DataFrame, presets: DataFrame) -> DataFrame:
    """KPI cards per preset: rows, value, average, success %, fraud cases, fraud %; ratios null at 0 rows."""
    agg = matched.groupBy("preset_id").agg(
        F.sum("rows").alias("rows"),
        F.sum("value").cast("long").alias("total_value"),
        F.sum("amounts").alias("_amounts"),
        F.sum("ok").alias("_ok"),
        F.sum("fraud").cast("long").alias("fraud_cases"),
    )
    joined = presets.select("preset_id").join(agg, "preset_id", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    return joined.select(
        "preset_id",
        rows.alias("rows"),
        "total_value",
        F.when(F.col("_amounts") > 0, F.col("total_value") / F.col("_amounts")).alias("avg_amount"),
        flags.rate_pct(F.col("_ok"), rows).alias("success_pct"),
        F.coalesce("fraud_cases", F.lit(0)).alias("fraud_cases"),
        flags.rate_pct(F.col("fraud_cases"), rows).alias("fraud_pct"),
    ).orderBy("preset_id")


def preset_monthly_trend(matched: DataFrame) -> DataFrame:
    """Per preset and event month with rows: count, value in lakh and fraud."""
    return (
        matched.where(F.col("month_num").isNotNull())
        .groupBy("preset_id", "month_num", "month")
        .agg(
            F.sum("rows").alias("count"),
            (F.sum("value") / F.lit(100000.0)).alias("value_lakhs"),
            F.sum("fraud").cast("long").alias("fraud"),
        )
        .orderBy("preset_id", "month_num")
    )


def preset_fraud_summary(matched: DataFrame, presets: DataFrame) -> DataFrame:
    """Fraud headline per preset: fraud rows, guarded fraud %, average fraud amount, states affected."""
    agg = matched.groupBy("preset_id").agg(
        F.sum("rows").alias("_rows"),
        F.sum("fraud_rows").alias("_fraud_rows"),
        F.sum("fraud_value").alias("_fraud_value"),
        F.sum("fraud_amounts").alias("_fraud_amounts"),
        F.count_distinct(F.when(F.col("fraud_rows") > 0, F.col("sender_state"))).alias("_states"),
    )
    joined = presets.select("preset_id").join(agg, "preset_id", "left")
    fraud_count = F.coalesce(F.col("_fraud_rows"), F.lit(0)).cast("long")
    rows = F.coalesce(F.col("_rows"), F.lit(0))
    return joined.select(
        "preset_id",
        fraud_count.alias("fraud_count"),
        flags.safe_ratio_pct(fraud_count, rows).alias("fraud_pct"),
        F.when(F.col("_fraud_amounts") > 0, F.col("_fraud_value") / F.col("_fraud_amounts")).alias("avg_fraud_amount"),
        F.coalesce(F.col("_states"), F.lit(0)).cast("long").alias("states_affected"),
    ).orderBy("preset_id")


def preset_bank_scorecard(matched: DataFrame) -> DataFrame:
    """Bank scorecard per preset; market share is of all rows the preset keeps."""
    agg = matched.groupBy("preset_id", "sender_bank").agg(
        F.sum("rows").alias("count"),
        F.sum("value").alias("_value"),
        (F.sum("rows") - F.sum("ok")).cast("long").alias("failed"),
        F.sum("fraud").cast("long").alias("fraud"),
    )
    preset_total = F.sum("count").over(Window.partitionBy("preset_id"))
    return (
        agg.withColumn("market_share", F.lit(100.0) * F.col("count") / preset_total)
        .where(F.col("sender_bank").isNotNull())
        .select(
            "preset_id",
            "sender_bank",
            "count",
            "failed",
            "fraud",
            flags.rate_pct(F.col("failed"), F.col("count")).alias("failure_pct"),
            (F.col("_value") / F.lit(100000.0)).alias("value_lakhs"),
            "market_share",
        )
        .orderBy("preset_id", "sender_bank")
    )


def preset_state_category_rollup(matched: DataFrame, presets: DataFrame) -> DataFrame:
    """State -> category count hierarchy per preset; every preset has its level-0 total (0 if empty)."""
    pairs = (
        matched.where(F.col("sender_state").isNotNull() & F.col("merchant_category").isNotNull())
        .groupBy("preset_id", "sender_state", "merchant_category")
        .agg(F.sum("rows").alias("count"))
    )
    levels = hierarchy_levels(pairs, by=["preset_id"]).where(F.col("level") > 0)
    totals = presets.select("preset_id").join(
        pairs.groupBy("preset_id").agg(F.sum("count").alias("_n")), "preset_id", "left"
    )
    none = F.lit(None).cast("string")
    level0 = totals.select(
        "preset_id", F.lit(0).alias("level"), none.alias("sender_state"), none.alias("merchant_category"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("count"),
    )
    return levels.unionByName(level0).orderBy("preset_id", "level", "sender_state", "merchant_category")


def filter_transactions(tx: DataFrame, months: list[str] | None = None, **values: str) -> DataFrame:
    """The transactions that a dashboard filter keeps, for any chart operator.

    ``months`` are full month names; none or an empty list keep all. ``values`` may hold
    sender_state, sender_bank, transaction_type and sender_age_group, each a value to match exactly
    or the dimension's ``All ...`` choice.
    """
    sentinels = dict(FILTER_DIMENSIONS)
    if months:
        tx = tx.where(F.col("month").isin(months))
    for name, value in values.items():
        if value != sentinels[name]:
            tx = tx.where(F.col(name) == value)
    return tx


#: Chart frames of the dashboard tabs by their group keys.
FRAMES = {
    "hour": ["hour_of_day"], "type": ["transaction_type"], "weekday": ["day_of_week"], "state": ["sender_state"],
    "category": ["merchant_category"], "age": ["sender_age_group"], "bucket": ["amount_bucket"], "daytype": ["is_weekend"],
    "network": ["network_type"], "device_network": ["device_type", "network_type"], "age_category": ["sender_age_group", "merchant_category"],
    "bank_device": ["sender_bank", "device_type"], "corridor": ["sender_bank", "receiver_bank"],
}


def frame_grain(tx: DataFrame) -> DataFrame:
    """Additive measures per chart frame, its keys and the filter dimensions; one scan for all frames."""
    keys = [F.struct(F.lit(name).alias("frame"), F.col(own[0]).cast("string").alias("key_1"),
                     (F.col(own[1]) if len(own) > 1 else F.lit(None)).cast("string").alias("key_2"),
                     F.lit(len(own)).alias("_n_keys")) for name, own in FRAMES.items()]
    dims = [dim for dim, _ in FILTER_DIMENSIONS]
    return (
        tx.select("month", *dims, "amount_inr", "fraud_flag", F.explode(F.array(*keys)).alias("k")).select("*", "k.*")
        .where(F.col("key_1").isNotNull() & (F.col("key_2").isNotNull() | (F.col("_n_keys") == 1)))
        .groupBy("month", *dims, "frame", "key_1", "key_2")
        .agg(F.count("*").alias("rows"), F.sum("amount_inr").alias("value"), F.count("amount_inr").alias("amounts"), F.sum("fraud_flag").alias("fraud"))
    )


def preset_dashboard_frames(matched: DataFrame) -> DataFrame:
    """Count, value, mean amount and fraud per preset, chart frame and group; ``matched`` comes from :func:`frame_grain`."""
    totals = matched.groupBy("preset_id", "frame", "key_1", "key_2").agg(
        F.sum("rows").alias("count"), F.coalesce(F.sum("value"), F.lit(0)).cast("long").alias("value"),
        F.sum("amounts").alias("_amounts"), F.coalesce(F.sum("fraud"), F.lit(0)).cast("long").alias("fraud"))
    return totals.select("preset_id", "frame", "key_1", "key_2", "count", "value", F.when(F.col("_amounts") > 0, F.col("value") / F.col("_amounts")).alias("avg_amount"),
                         "fraud", flags.rate_pct(F.col("fraud"), F.col("count")).alias("fraud_rate"))
