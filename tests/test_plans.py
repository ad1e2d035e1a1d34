"""Physical plans keep the properties the jobs rely on at scale: pruned scans and pushed filters."""

from __future__ import annotations

import contextlib
import io
import os

from txnlens.plans import questions


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_kpi_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(questions.kpi_platform(spark, os.path.join(data_root, "sf0.001")))
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    assert read_schema
    for line in read_schema:
        for unused in ("payer_id", "payee_id", "device_type", "network_type", "merchant_category"):
            assert unused not in line, line
