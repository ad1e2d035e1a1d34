"""Bursts: what each payer has done in the hours before each payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR, DAY = 3600, 86400


def payer_velocity(tx: DataFrame) -> DataFrame:
    """Payments and their value in the hour and the day up to each payment of its payer, itself included.

    Payments without an event time are left out. Every payment is laid into the calendar day it
    falls on and, as history, into the next one. So a window of a day never needs more than one
    (payer, day) group, and a busy payer's year spreads over as many tasks as it has days.
    """
    time = F.col("timestamp")
    day = F.unix_date(F.to_date(time)).cast("long")
    second = day * DAY + F.hour(time) * HOUR + F.minute(time) * 60 + F.second(time)
    rows = tx.where("timestamp is not null").select("transaction_id", "payer_id", "timestamp", "amount_inr", second.alias("_second"), day.alias("_own_day"))
    dealt = rows.select("*", F.posexplode(F.array(F.col("_own_day"), F.col("_own_day") + 1)).alias("_history", "_day"))
    by_time = Window.partitionBy("payer_id", "_day").orderBy("_second")
    measures = []
    for name, length in (("1h", HOUR), ("24h", DAY)):
        window = by_time.rangeBetween(1 - length, 0)
        measures += [F.count("*").over(window).alias(f"count_{name}"), F.coalesce(F.sum("amount_inr").over(window), F.lit(0)).alias(f"value_{name}")]
    return dealt.select("transaction_id", "payer_id", "timestamp", "_history", *measures).where("_history = 0").drop("_history")
