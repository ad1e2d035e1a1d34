"""Data-quality audits and profiles of landed transaction records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.functions.calendar import parse_event_time
from txnlens.functions.rounding import pct_half_up

PROFILED_COLUMNS = [
    "transaction_type",
    "merchant_category",
    "transaction_status",
    "sender_age_group",
    "receiver_age_group",
    "sender_state",
    "sender_bank",
    "receiver_bank",
    "device_type",
    "network_type",
    "day_of_week",
]


def data_quality_audit(raw: DataFrame) -> DataFrame:
    """Audit of a raw batch (no de-duplication) as (metric, value) rows.

    Records of a transaction with the same arrival time are copies of each other, so duplicate rows
    are counted by these two columns: a scalar subquery next to the single-pass counts.
    """
    parsed = parse_event_time(F.col("timestamp"))
    counts = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("transaction_id").alias("_ids"),
        F.sum("fraud_flag").alias("fraud_cases"),
        F.count_if(parsed.isNull()).alias("null_timestamps"),
        F.count_if(F.col("timestamp").isNotNull() & parsed.isNull()).alias("coerced_timestamps"),
    )
    distinct_rows = raw.select("transaction_id", "ingested_at").distinct().agg(F.count(F.lit(1))).scalar()
    metrics = counts.select(
        F.col("rows").cast("decimal(38,3)").alias("rows"),
        F.lit(len(raw.columns)).cast("decimal(38,3)").alias("columns"),
        (F.col("rows") - distinct_rows).cast("decimal(38,3)").alias("duplicate_rows"),
        (F.col("rows") - F.col("_ids")).cast("decimal(38,3)").alias("duplicate_ids"),
        F.col("fraud_cases").cast("decimal(38,3)").alias("fraud_cases"),
        pct_half_up(F.col("fraud_cases"), F.col("rows"), 3).cast("decimal(38,3)").alias("fraud_rate_pct"),
        F.col("null_timestamps").cast("decimal(38,3)").alias("null_timestamps"),
        F.col("coerced_timestamps").cast("decimal(38,3)").alias("coerced_timestamps"),
    )
    names = metrics.columns
    return metrics.unpivot([], names, "metric", "value")


def profile_nulls(raw: DataFrame) -> DataFrame:
    """Null count and null percentage (3 decimals, half up) of every column, in one pass."""
    columns = raw.columns
    agg = raw.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = agg.unpivot(["_rows"], columns, "column_name", "null_count")
    return long.select(
        "column_name",
        F.col("null_count").cast("long").alias("null_count"),
        pct_half_up(F.col("null_count"), F.col("_rows"), 3).alias("null_pct"),
    )


def profile_distinct_values(current: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows per distinct delivered value of each categorical column (null is its own value).

    The columns are unpivoted into (column_name, value) and counted in one aggregation, so
    the data is scanned once and partial aggregation folds the low-cardinality values
    before the shuffle.
    """
    columns = columns or PROFILED_COLUMNS
    long = current.select(*columns).unpivot([], columns, "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count")).orderBy(
        "column_name", F.col("value").asc_nulls_first()
    )


def sample_rows(clean: DataFrame, n: int = 3, columns: list[str] | None = None) -> DataFrame:
    """The ``n`` rows with the smallest transaction_id, of the chosen columns (a per-task top-n, then a merge)."""
    columns = columns or ["transaction_id", "timestamp", "month", "amount_inr", "amount_bucket"]
    return clean.orderBy(F.col("transaction_id").asc_nulls_last()).limit(n).select(*columns)


def shape(df: DataFrame) -> tuple[int, int]:
    """(rows, columns) of a frame; runs one count job."""
    return df.count(), len(df.columns)
