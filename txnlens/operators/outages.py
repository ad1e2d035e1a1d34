"""Unbroken runs of failed payments at a bank, to tell outages from scattered failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlens.functions.calendar import parse_event_time


def bank_failure_runs(current: DataFrame) -> DataFrame:
    """One row per longest stretch of neighbouring failed payments of a sending bank.

    A bank's payments go by time, then transaction_id; any status but FAILED ends a run. Payments
    without a bank or event time are left out. A handful of banks send everything, so runs are first
    found within each bank's hours. Only the stretches at the edges of an hour, at most two per bank
    and hour, are then put in order across hours and joined where nothing stands between them.
    """
    time = parse_event_time(F.col("timestamp"))
    rows = current.select("sender_bank", "transaction_id", time.alias("time"), "amount_inr", F.col("transaction_status").eqNullSafe("FAILED").alias("failed"))
    timed = rows.where("sender_bank is not null and time is not null").withColumn("hour", F.unix_date(F.to_date("time")) * 24 + F.hour("time"))
    in_hour = Window.partitionBy("sender_bank", "hour")
    so_far = in_hour.orderBy("time", "transaction_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    other = (~F.col("failed")).cast("long")
    stretches = timed.select("*", F.sum(other).over(so_far).alias("place"), F.sum(other).over(in_hour).alias("last_place")).groupBy(
        "sender_bank", "hour", "place", "last_place").agg(
        F.min(F.when(F.col("failed"), F.struct("time", "transaction_id"))).alias("first"), F.max(F.when(F.col("failed"), F.col("time"))).alias("run_end"),
        F.count_if("failed").alias("n"), F.sum(F.when(F.col("failed"), F.col("amount_inr"))).alias("value")).checkpoint()

    # Behind place 0 stands a payment that didn't fail, so only a stretch at place 0 can carry on what the hour before left open.
    at_edge = (F.col("place") == 0) | (F.col("place") == F.col("last_place"))
    in_order = Window.partitionBy("sender_bank").orderBy("hour", "place")
    begins = (F.col("place") > 0) | (F.coalesce(F.lag("n").over(in_order), F.lit(0)) == 0)
    edges = stretches.where(at_edge).withColumn("begins", begins.cast("long")).withColumn("run", F.sum("begins").over(in_order))
    joined = edges.where("n > 0").groupBy("sender_bank", "run").agg(
        F.min("first").alias("first"), F.max("run_end").alias("run_end"), F.sum("n").alias("n"), F.sum("value").alias("value")).drop("run")
    runs = joined.unionByName(stretches.where(~at_edge & (F.col("n") > 0)).select(*joined.columns))
    return runs.select("sender_bank", F.col("first.transaction_id").alias("first_transaction_id"), F.col("first.time").alias("run_start"), "run_end",
                       F.col("n").alias("failed_payments"), F.coalesce("value", F.lit(0)).alias("value"))
