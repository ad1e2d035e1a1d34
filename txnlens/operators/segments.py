"""Paying customers by how recently, how often and how much they pay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.operators.joins import join_values
from txnlens.operators.ranking import rows_below


def payer_segments(tx: DataFrame, scores: int = 5, crowd: int = 1_000_000) -> DataFrame:
    """Recency, frequency and value of every payer with a successful payment, each scored from 1 to ``scores``.

    A score says which fifth of all payers does worse; payers with equal values have equal scores.
    """
    paid = tx.where("transaction_status = 'SUCCESS' and timestamp is not null").select("payer_id", F.to_date("timestamp").alias("day"), "amount_inr")
    payers = paid.groupBy("payer_id").agg(F.max("day").alias("day"), F.count("*").alias("frequency"), F.coalesce(F.sum("amount_inr"), F.lit(0)).alias("monetary")).checkpoint()
    last, n = payers.agg(F.max("day"), F.count("*")).first()
    scored = payers.select("payer_id", F.datediff(F.lit(last).cast("date"), "day").alias("recency_days"), (-F.datediff(F.lit(last).cast("date"), "day")).alias("recency"),
                           "frequency", "monetary")
    for measure in ("recency", "frequency", "monetary"):
        scored = scored.checkpoint()
        score = (F.floor(F.lit(scores) * F.col("below") / F.lit(n)) + 1).cast("int")
        scored = join_values(scored, rows_below(scored, measure), measure, crowd).withColumn(f"{measure}_score", score).drop("below")
    return scored.select("payer_id", "recency_days", "frequency", "monetary", "recency_score", "frequency_score", "monetary_score")
