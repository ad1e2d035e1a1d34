"""Each payment beside its payer's own past: how unusual are its amount, device and hour?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlens.functions.calendar import parse_event_time

DAY = 86400


def _carried(busy: DataFrame) -> DataFrame:
    """For every day of a busy payer, rows that stand for all its earlier days.

    One row has the totals, one per hour and per device of the day what came before in that hour or on
    that device. A payer has at most so many rows as days times hours and devices, whatever its payments.
    """
    daily = busy.groupBy("payer_id", "block", "hour", "device_id").agg(
        *[F.sum(name).alias(name) for name in ("n", "known", "value")]).checkpoint()

    def before(*keys: str) -> DataFrame:
        sums = daily.groupBy("payer_id", *keys, "block").agg(*[F.sum(name).alias(name) for name in ("n", "known", "value")])
        earlier = Window.partitionBy("payer_id", *keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        return sums.select("payer_id", *keys, "block", *[F.sum(name).over(earlier).alias(name) for name in ("n", "known", "value")]).where("n > 0")
    totals = before().select("payer_id", "block", "n", "known", "value")
    hours = before("hour").select("payer_id", "block", "hour", F.col("n").alias("in_hour"))
    devices = before("device_id").where("device_id is not null").select("payer_id", "block", "device_id", F.lit(1).alias("on_device"))
    return totals.unionByName(hours, True).unionByName(devices, True).withColumn("second", F.lit(-1))


def payer_history_features(current: DataFrame, devices: DataFrame, busy_payments: int = 1_000_000) -> DataFrame:
    """Compare each of the ``current`` transactions with all of its payer's strictly earlier ones.

    ``earlier_count`` counts them. ``amount_ratio`` is the amount over their mean amount, ``new_device``
    tells whether none was made on the same device, ``hour_share`` is their share in the same hour of
    day. Payments without an event time are left out; those of the same second are not each other's
    past. The payments of a payer with more than ``busy_payments`` are spread over tasks by day.
    """
    time = parse_event_time(F.col("timestamp"))
    day = F.unix_date(F.to_date("time")).cast("long")
    of_day = (F.hour("time") * 3600 + F.minute("time") * 60 + F.second("time")).cast("long")
    rows = current.select("transaction_id", "payer_id", time.alias("time"), "amount_inr").where("time is not null").join(
        devices.select("transaction_id", "device_id"), "transaction_id", "left").select(
        "transaction_id", "payer_id", "amount_inr", "device_id", F.hour("time").alias("hour"), day.alias("day"), of_day.alias("of_day"),
        F.lit(1).alias("n"), F.col("amount_inr").isNotNull().cast("long").alias("known"), F.coalesce("amount_inr", F.lit(0)).alias("value"),
        F.lit(1).alias("in_hour"), F.lit(1).alias("on_device")).checkpoint()
    # At most one payer in busy_payments rows is busy, so they are few enough for every task.
    busy = F.broadcast(rows.groupBy("payer_id").agg(F.count("*").alias("_n")).where(F.col("_n") > busy_payments).select("payer_id", F.lit(True).alias("is_busy")))
    marked = rows.join(busy, "payer_id", "left")
    dealt = marked.select("*", F.when(F.col("is_busy"), F.col("day")).otherwise(0).alias("block"),
                          F.when(F.col("is_busy"), F.col("of_day")).otherwise(F.col("day") * DAY + F.col("of_day")).alias("second"))
    both = dealt.drop("day", "of_day", "is_busy").unionByName(_carried(dealt.where("is_busy")), True)

    def earlier(of: str, *keys: str) -> Column:
        past = Window.partitionBy("payer_id", "block", *keys).orderBy("second").rangeBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(of).over(past), F.lit(0))
    seen = both.select("transaction_id", "payer_id", "amount_inr", "device_id", earlier("n").alias("earlier_count"), earlier("known").alias("_known"),
                       earlier("value").alias("_value"), earlier("in_hour", "hour").alias("_in_hour"), earlier("on_device", "device_id").alias("_on_device"))
    mean = F.col("_value") / F.nullif(F.col("_known"), F.lit(0))
    return seen.where("transaction_id is not null").select(
        "transaction_id", "payer_id", "earlier_count", (F.col("amount_inr") / F.nullif(mean, F.lit(0.0))).alias("amount_ratio"),
        F.when(F.col("device_id").isNotNull(), F.col("_on_device") == 0).alias("new_device"),
        (F.col("_in_hour") / F.nullif(F.col("earlier_count"), F.lit(0))).alias("hour_share"))
