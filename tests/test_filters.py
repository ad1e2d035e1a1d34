"""Dashboard filters, short labels and approximate figures against exact ones."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from txnlens.functions.text import short_label
from txnlens.operators.presets import filter_transactions
from txnlens.plans import derived, presets, questions
from txnlens.plans.common import transactions


def test_filters_keep_what_the_saved_presets_keep(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    tx = transactions(spark, data_dir).cache()
    expected = {r["preset_id"]: r["rows"] for r in presets.preset_kpis(spark, data_dir).collect()}
    saved = spark.read.parquet(f"{data_dir}/dash_filters.parquet").orderBy("preset_id").collect()
    for preset in saved[::5]:
        values = {name: preset[name] for name in ("sender_state", "sender_bank", "transaction_type", "sender_age_group")}
        assert filter_transactions(tx, preset["months"], **values).count() == expected[preset["preset_id"]]
    assert filter_transactions(tx).count() == tx.count()
    tx.unpersist()


def test_short_labels(spark):
    row = spark.range(1).select(short_label(F.lit("Karnataka"), 4), short_label(F.lit("Goa"), 4), short_label(F.lit(None).cast("string"), 4)).first()
    assert tuple(row) == ("Karn", "Goa", None)


def test_sketches_are_close_to_exact_figures(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    tx = transactions(spark, data_dir)
    exact = tx.agg(F.count("*"), F.sum("amount_inr"), F.sum("fraud_flag"), *[F.count_distinct(c) for c in ("sender_state", "sender_bank", "payer_id", "payee_id")]).first()
    about = derived.approx_platform_kpis(spark, data_dir).first()
    assert tuple(about)[:3] == tuple(exact)[:3]
    assert tuple(about)[3:] == pytest.approx(tuple(exact)[3:], rel=0.05)
    levels = {r["p"]: r["value"] for r in derived.approx_amount_percentiles(spark, data_dir).collect()}
    assert list(levels.values()) == pytest.approx(list(questions.amount_percentiles(spark, data_dir).first()), rel=0.02)
