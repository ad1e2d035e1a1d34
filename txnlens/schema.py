"""Declared schemas of the landed tables and the fixed value domains of the analysis.

Every reader in the library uses these StructTypes instead of schema inference, so a
malformed file fails loudly instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Landed transaction records as delivered by the source system.
TXN_RAW = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("amount_inr", T.LongType()),
        T.StructField("transaction_status", T.StringType()),
        T.StructField("sender_age_group", T.StringType()),
        T.StructField("receiver_age_group", T.StringType()),
        T.StructField("sender_state", T.StringType()),
        T.StructField("sender_bank", T.StringType()),
        T.StructField("receiver_bank", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("network_type", T.StringType()),
        T.StructField("fraud_flag", T.IntegerType()),
        T.StructField("hour_of_day", T.IntegerType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("is_weekend", T.IntegerType()),
        T.StructField("payer_id", T.LongType()),
        T.StructField("payee_id", T.LongType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# Scores of deployed fraud models on a hold-out of transactions.
FRAUD_SCORES = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("scored_at", T.TimestampNTZType()),
    ]
)

# Partner CSV drops, one row per physical line.
FEED_LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Saved dashboard filter presets.
DASH_FILTERS = T.StructType(
    [
        T.StructField("preset_id", T.LongType()),
        T.StructField("preset_name", T.StringType()),
        T.StructField("months", T.ArrayType(T.StringType())),
        T.StructField("sender_state", T.StringType()),
        T.StructField("sender_bank", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("sender_age_group", T.StringType()),
    ]
)

# The device behind each payment, as the gateway reports it.
TXN_DEVICES = T.StructType([T.StructField("transaction_id", T.StringType()), T.StructField("device_id", T.LongType())])

SCHEMAS = {
    "txn_raw": TXN_RAW,
    "fraud_scores": FRAUD_SCORES,
    "feed_lines": FEED_LINES,
    "dash_filters": DASH_FILTERS,
    "txn_devices": TXN_DEVICES,
}

# Full English month names in calendar order.
MONTHS = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# English day names, Monday first.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Sender / receiver age groups in their natural order (order code = position + 1).
AGE_GROUPS = ["18-25", "26-35", "36-45", "46-55", "56+"]

# Amount buckets: label and inclusive upper edge of the right-closed bin, lower edge exclusive.
AMOUNT_BUCKETS = [
    ("micro", 0, 100),
    ("small", 100, 500),
    ("medium", 500, 1000),
    ("large", 1000, 5000),
    ("very_large", 5000, 100000),
]

# Network types in the column order of the device-by-network matrix.
NETWORKS = [("net_3g", "3G"), ("net_4g", "4G"), ("net_5g", "5G"), ("net_wifi", "WiFi")]

# Transactions above this amount form the high-value segment.
HIGH_VALUE_THRESHOLD = 10000

# The ten categorical columns the fraud model encodes as integer codes.
CATEGORICAL_FEATURES = [
    "transaction_type",
    "merchant_category",
    "sender_bank",
    "receiver_bank",
    "sender_age_group",
    "receiver_age_group",
    "sender_state",
    "device_type",
    "network_type",
    "day_of_week",
]

# Numeric model features taken from the cleaned table.
NUMERIC_FEATURES = [
    "amount_inr",
    "hour_of_day",
    "is_weekend",
    "is_success",
    "is_same_bank",
    "month_num",
    "sender_age_order",
]

# Full model feature list: ten label codes followed by the numeric features.
MODEL_FEATURES = [f"{c}_enc" for c in CATEGORICAL_FEATURES] + NUMERIC_FEATURES

# Columns of the cleaned analysis table, in order.
CLEAN_COLUMNS = [
    "transaction_id", "timestamp", "transaction_type", "merchant_category", "amount_inr",
    "transaction_status", "sender_age_group", "receiver_age_group", "sender_state",
    "sender_bank", "receiver_bank", "device_type", "network_type", "fraud_flag",
    "hour_of_day", "day_of_week", "is_weekend", "payer_id", "payee_id", "ingested_at",
    "month", "month_num", "hour", "amount_bucket", "is_success", "is_same_bank",
    "sender_age_order",
]
