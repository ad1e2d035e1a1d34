"""The platform's headline figures as they stood after each day of arrivals.

A record counts from the day it arrives until the day another record of its payment replaces it. Each
record is therefore added on one day and taken off on another, and running sums over the days give
every day's figures. No day reads the table again, and later arrivals leave earlier days as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlens.operators.questions import kpi_cards

SUMS = ("total_transactions", "_value", "_amounts", "_ok", "_fraud")


def daily_kpi_snapshot(raw: DataFrame) -> DataFrame:
    """Headline figures of the keyed table after each arrival day's merge, one row per day with arrivals."""
    day = F.to_date("ingested_at")
    replaced = F.lead(day).over(Window.partitionBy("transaction_id").orderBy("ingested_at"))
    records = raw.select("transaction_id", "ingested_at", day.alias("day"), "amount_inr", "transaction_status", "fraud_flag", "sender_state", "sender_bank",
                         replaced.alias("replaced")).where("replaced is null or replaced > day")
    changes = records.select("*", F.explode(F.array(F.struct("day", F.lit(1).alias("sign")), F.struct(F.col("replaced").alias("day"), F.lit(-1).alias("sign")))).alias("c"))

    def total(of: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.col("c.sign").cast("long") * of), F.lit(0))
    by_day = changes.where("c.day is not null").groupBy(F.col("c.day").alias("snapshot_day"), "sender_state", "sender_bank").agg(
        total(F.lit(1)).alias("total_transactions"), total(F.col("amount_inr")).alias("_value"), total(F.col("amount_inr").isNotNull().cast("long")).alias("_amounts"),
        total(F.coalesce(F.col("transaction_status") == "SUCCESS", F.lit(False)).cast("long")).alias("_ok"), total(F.col("fraud_flag")).alias("_fraud"))

    # From here on there are at most as many rows as days times delivered states and banks.
    places = ["sender_state", "sender_bank"]
    summed = by_day.groupingSets([["snapshot_day"], ["snapshot_day", "sender_state"], ["snapshot_day", "sender_bank"]], "snapshot_day", *places).agg(
        *[F.sum(name).alias(name) for name in SUMS], *[F.grouping(place).alias(f"_no_{place}") for place in places])
    of_value = Window.partitionBy("_no_sender_state", "_no_sender_bank", *places).orderBy("snapshot_day")
    held = F.sum("total_transactions").over(of_value)
    known = summed.withColumn("_held", held).withColumn("_appears", (F.col("_held") > 0).cast("int") - (F.col("_held") - F.col("total_transactions") > 0).cast("int"))

    def appearing(place: str) -> F.Column:
        return F.coalesce(F.sum(F.when((F.col(f"_no_{place}") == 0) & F.col(place).isNotNull(), F.col("_appears"))), F.lit(0))
    is_total = (F.col("_no_sender_state") == 1) & (F.col("_no_sender_bank") == 1)
    days = known.groupBy("snapshot_day").agg(*[F.sum(F.when(is_total, F.col(name))).alias(name) for name in SUMS],
                                             appearing("sender_state").alias("states_covered"), appearing("sender_bank").alias("banks_active"))
    so_far = Window.orderBy("snapshot_day")
    running = days.select("snapshot_day", *[F.sum(name).over(so_far).alias(name) for name in (*SUMS, "states_covered", "banks_active")])
    return kpi_cards(running.withColumn("_value", F.when(F.col("_amounts") > 0, F.col("_value"))))
