"""Every delivered state of each payment, with the time span in which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ARRIVAL = ("ingested_at", "source_file")


def transaction_versions(raw: DataFrame) -> DataFrame:
    """One row per different arrival of a transaction, in order, with what it changed.

    A version holds from its arrival to the next one's. Repeated deliveries are no version. All steps
    need the records of a transaction together, so there is one shuffle.
    """
    by_arrival = Window.partitionBy("transaction_id").orderBy("ingested_at")
    first_copies = raw.withColumn("_before", F.lag("ingested_at").over(by_arrival)).where("_before is null or _before < ingested_at")
    compared = sorted(set(raw.columns) - {"transaction_id", *ARRIVAL})
    numbered = first_copies.select(
        "*", F.row_number().over(by_arrival).alias("version"), F.lead("ingested_at").over(by_arrival).alias("valid_to"),
        F.lag(F.struct(*compared)).over(by_arrival).alias("_old"))
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_old.{c}")), F.lit(c)) for c in compared]))
    return numbered.select(
        "transaction_id", "version", F.col("ingested_at").alias("valid_from"), "valid_to", "transaction_status", "amount_inr", "fraud_flag",
        F.when(F.col("version") == 1, F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"))
