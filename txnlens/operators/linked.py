"""Accounts, merchants and devices by what connects them: groups behind shared devices, and risk per entity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.functions.rounding import pct_half_up
from txnlens.operators.joins import join_values


def _with_least(links: DataFrame, crowd: int) -> DataFrame:
    """Add to every link (a, b) the least ``b`` that any link of its ``a`` has."""
    return join_values(links, links.groupBy("a").agg(F.min("b").alias("least")), "a", crowd)


def connected_components(links: DataFrame, crowd: int = 1_000_000) -> DataFrame:
    """(id, component) of every number in ``links`` (a, b): the least number that it is connected with.

    Two steps alternate until nothing changes: each number's greater neighbours, then its smaller ones,
    are linked to the least of them all. Long chains halve with every round. A number with more than
    ``crowd`` links doesn't meet them in one task. Every round is checkpointed.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    before = None
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        upper = _with_least(both, crowd).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct().checkpoint()
        lower = _with_least(upper, crowd)
        links = lower.select("b", "least").where("b > least").unionByName(lower.select(F.col("a").alias("b"), "least")).distinct().toDF("a", "b").checkpoint()
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots.select(F.col("b").alias("id"), F.col("b").alias("component")))


def linked_accounts(current: DataFrame, devices: DataFrame, crowd: int = 1_000_000) -> DataFrame:
    """The group of every payer of the ``current`` transactions, and what is known of the group.

    Payers are linked by a device that both have used, over any number of steps. A group goes by its
    least payer_id. A payer that shares no device is a group of one. ``crowd`` is the number of users
    from which a device, or of members from which a group, is spread over tasks.
    """
    known = devices.where("device_id is not null").select("transaction_id", "device_id")
    uses = current.select("transaction_id", "payer_id", "fraud_flag").join(known, "transaction_id", "left").groupBy("payer_id", "device_id").agg(
        F.sum("fraud_flag").alias("fraud")).checkpoint()
    shared = _with_least(uses.where("device_id is not null").select(F.col("device_id").alias("a"), F.col("payer_id").alias("b")), crowd).checkpoint()
    groups = connected_components(shared.select(F.col("b").alias("a"), F.col("least").alias("b")), crowd)

    # A device counts where its least user is; all its users are in the same group.
    counted = shared.where("b = least").groupBy("b").agg(F.count("*").alias("devices")).withColumnRenamed("b", "payer_id")
    payers = uses.groupBy("payer_id").agg(F.sum("fraud").alias("fraud")).join(counted, "payer_id", "left").join(
        groups.withColumnRenamed("id", "payer_id"), "payer_id", "left").select(
        "payer_id", F.coalesce("component", "payer_id").alias("group_id"), "fraud", F.coalesce("devices", F.lit(0)).alias("devices")).checkpoint()
    totals = payers.groupBy("group_id").agg(F.count("*").alias("group_payers"), F.sum("devices").alias("group_devices"), F.sum("fraud").alias("group_fraud_cases"))
    return join_values(payers.select("payer_id", "group_id"), totals, "group_id", crowd).select(
        "payer_id", "group_id", "group_payers", "group_devices", "group_fraud_cases")


def merchant_device_risk(current: DataFrame, devices: DataFrame) -> DataFrame:
    """Fraud cases and rate of every merchant and every device, with the payers behind them.

    Merchants are the payees of payments between a person and a business. Each entity is first summed per
    payer, so a merchant that takes a tenth of all payments is no task of its own.
    """
    dealt = current.join(devices.where("device_id is not null"), "transaction_id", "left").select(
        "payer_id", "amount_inr", "fraud_flag", F.explode(F.array(
            F.struct(F.lit("merchant").alias("entity_type"), F.when(F.upper(F.trim("transaction_type")) != "P2P", F.col("payee_id")).alias("entity_id")),
            F.struct(F.lit("device").alias("entity_type"), F.col("device_id").alias("entity_id")))).alias("e")).where("e.entity_id is not null")
    by_payer = dealt.groupBy("e.entity_type", "e.entity_id", "payer_id").agg(
        F.count("*").alias("n"), F.sum("amount_inr").alias("value"), F.sum("fraud_flag").alias("fraud"))
    return by_payer.groupBy("entity_type", "entity_id").agg(
        F.sum("n").alias("transactions"), F.count("*").alias("payers"), F.coalesce(F.sum("value"), F.lit(0)).alias("value"), F.sum("fraud").alias("fraud_cases")).select(
        "*", pct_half_up(F.col("fraud_cases"), F.col("transactions"), 3).alias("fraud_rate"))
