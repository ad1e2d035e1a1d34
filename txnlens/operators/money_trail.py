"""Where the money of fraudulent payments may have gone, from account to account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.functions.calendar import parse_event_time
from txnlens.operators.joins import bounded_broadcast


def fraud_money_trail(current: DataFrame, broadcast_rows: int = 1_000_000) -> DataFrame:
    """Every account that received tainted money, when first, how often and how much.

    A successful payment is tainted if it is fraudulent or if its payer had received a tainted one at
    a strictly earlier time. Payments without an event time or payee pass nothing on.

    The earliest arrival per account spreads hop by hop: each round only follows the payments of
    accounts that were just reached, or reached earlier than known before, and ends when there are
    none. Each round's accounts are stored, so a lost executor costs one round. Up to
    ``broadcast_rows`` of them go to every task; more are joined by a shuffle.
    """
    payments = current.where("transaction_status = 'SUCCESS' and payee_id is not null").select(
        "payer_id", "payee_id", parse_event_time(F.col("timestamp")).alias("time"), "amount_inr", F.col("fraud_flag").eqNullSafe(1).alias("fraud")).where(
        "time is not null").checkpoint()

    def first_arrivals(tainted: DataFrame) -> DataFrame:
        return tainted.groupBy(F.col("payee_id").alias("account_id")).agg(F.min("time").alias("reached_at"))

    def with_payer(news: DataFrame, how: str) -> DataFrame:
        """The payments beside the time at which their payer was reached."""
        return payments.join(bounded_broadcast(news.withColumnRenamed("account_id", "payer_id"), broadcast_rows), "payer_id", how)
    reached = news = first_arrivals(payments.where("fraud")).checkpoint()
    while not news.isEmpty():
        onward = first_arrivals(with_payer(news, "inner").where("time > reached_at"))
        known = reached.withColumnRenamed("reached_at", "known")
        news = onward.join(known, "account_id", "left").where("known is null or reached_at < known").drop("known").checkpoint()
        reached = reached.unionByName(news).groupBy("account_id").agg(F.min("reached_at").alias("reached_at")).checkpoint()
    return with_payer(reached, "left").where("fraud or time > reached_at").groupBy(F.col("payee_id").alias("account_id")).agg(
        F.min("time").alias("reached_at"), F.count("*").alias("tainted_payments"), F.coalesce(F.sum("amount_inr"), F.lit(0)).alias("tainted_value"),
        F.max("fraud").alias("direct"))
