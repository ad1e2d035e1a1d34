"""The analysis table: current transactions with parsed time and derived columns.

``derive_columns`` is a single projection.  Spark evaluates only the derived columns a
downstream query references, so every analytic operator can take the full cleaned frame
without paying for columns it does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.functions import calendar, flags
from txnlens.operators.current import current_transactions
from txnlens.schema import CLEAN_COLUMNS


def derive_columns(current: DataFrame) -> DataFrame:
    """Parse event time and add month, month_num, hour, amount_bucket, is_success, is_same_bank, sender_age_order.

    Delivered text columns are kept exactly as delivered (case and spaces unchanged).
    """
    ts = calendar.parse_event_time(F.col("timestamp"))
    parsed = current.withColumn("timestamp", ts)
    out = parsed.select(
        *[F.col(c) for c in current.columns if c != "source_file"],
        calendar.month_name(F.col("timestamp")).alias("month"),
        calendar.month_number(F.col("timestamp")).alias("month_num"),
        calendar.hour_of(F.col("timestamp")).alias("hour"),
        flags.amount_bucket(F.col("amount_inr")).alias("amount_bucket"),
        flags.is_success(F.col("transaction_status")).alias("is_success"),
        flags.is_same_bank(F.col("sender_bank"), F.col("receiver_bank")).alias("is_same_bank"),
        flags.age_order(F.col("sender_age_group")).alias("sender_age_order"),
    )
    return out.select(*CLEAN_COLUMNS)


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Landed records -> one current, typed and enriched row per transaction."""
    return derive_columns(current_transactions(raw))


def backfill_columns(df: DataFrame) -> DataFrame:
    """Add the derived columns a frame lacks, from the columns it has.

    Frames loaded from exported files may carry only part of the analysis columns; this
    adds ``amount_inr`` (from a column named like ``amount``), ``is_success``,
    ``is_same_bank``, ``month_num`` (from ``timestamp`` or ``month``) and
    ``sender_age_order`` when they are missing and their inputs are present.
    """
    out = df
    cols = set(out.columns)
    if "amount_inr" not in cols:
        amount = next((c for c in out.columns if "amount" in c.lower()), None)
        if amount:
            out = out.withColumn("amount_inr", F.col(amount))
    if "is_success" not in cols and "transaction_status" in cols:
        out = out.withColumn("is_success", flags.is_success(F.col("transaction_status")))
    if "is_same_bank" not in cols and {"sender_bank", "receiver_bank"} <= cols:
        out = out.withColumn("is_same_bank", flags.is_same_bank(F.col("sender_bank"), F.col("receiver_bank")))
    if "month_num" not in cols:
        if "timestamp" in cols:
            ts = F.col("timestamp")
            parsed = ts if dict(out.dtypes)["timestamp"].startswith("timestamp") else calendar.parse_event_time(ts)
            out = out.withColumn("month_num", calendar.month_number(parsed))
        elif "month" in cols:
            out = out.withColumn("month_num", calendar.month_num_from_name(F.col("month")))
    if "sender_age_order" not in cols and "sender_age_group" in cols:
        out = out.withColumn("sender_age_order", flags.age_order(F.col("sender_age_group")))
    return out
