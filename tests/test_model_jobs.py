"""The fitted fraud model and what is reported about it, on a small table with few trees."""

from __future__ import annotations

import os

import pytest

from txnlens.plans import presets


def test_exported_dashboard_tables_hold_their_rows(spark, data_root, tmp_path):
    listed = presets.export_dashboard_bundles(spark, os.path.join(data_root, "sf0.001"), str(tmp_path / "out")).collect()
    assert len(listed) == 5
    assert all(spark.read.parquet(f"{tmp_path}/out/{r['table_name']}").count() == r["row_count"] for r in listed)
