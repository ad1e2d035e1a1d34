"""Jobs evaluating the dashboard frames for every saved filter preset."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from txnlens.operators import presets as p
from txnlens.plans.common import transactions
from txnlens.session import work_dir
from txnlens.sources.files import write_table
from txnlens.sources.tables import read_table

log = logging.getLogger(__name__)


def _matched(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    filters = read_table(spark, data_dir, "dash_filters")
    return p.match_presets(p.preset_grain(transactions(spark, data_dir)), filters), filters


def dashboard_cube(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the sums for every choice of dashboard filters as a table that replaces the last one; return its rows."""
    return write_table(p.dashboard_cube(transactions(spark, data_dir)), out_dir or work_dir(spark, "dashboard_cube"))


def preset_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    matched, filters = _matched(spark, data_dir)
    return p.preset_kpis(matched, filters)


def preset_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    matched, _ = _matched(spark, data_dir)
    return p.preset_monthly_trend(matched)


def preset_fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    matched, filters = _matched(spark, data_dir)
    return p.preset_fraud_summary(matched, filters)


def preset_bank_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    matched, _ = _matched(spark, data_dir)
    return p.preset_bank_scorecard(matched)


def preset_state_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    matched, filters = _matched(spark, data_dir)
    return p.preset_state_category_rollup(matched, filters)


def preset_dashboard_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The other chart frames of the dashboard's tabs, for every saved preset."""
    filters = read_table(spark, data_dir, "dash_filters")
    return p.preset_dashboard_frames(p.match_presets(p.frame_grain(transactions(spark, data_dir)), filters))


def export_dashboard_bundles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the five per-preset dashboard frames as tables and return (table_name, row_count).

    The transactions are read and aggregated once: the preset-matching grain is written to
    storage and every frame is computed from that small table.
    """
    out_dir = out_dir or work_dir(spark, "dashboard_bundles")
    filters = read_table(spark, data_dir, "dash_filters")
    grain = write_table(p.preset_grain(transactions(spark, data_dir)), os.path.join(out_dir, "_grain"))
    matched = p.match_presets(grain, filters)
    frames = {
        "preset_kpis": p.preset_kpis(matched, filters),
        "preset_monthly_trend": p.preset_monthly_trend(matched),
        "preset_fraud_summary": p.preset_fraud_summary(matched, filters),
        "preset_bank_scorecard": p.preset_bank_scorecard(matched),
        "preset_state_category_rollup": p.preset_state_category_rollup(matched, filters),
    }
    counts = []
    for name, frame in frames.items():
        written = write_table(frame, os.path.join(out_dir, name), name=name)
        counts.append((name, written.count()))
        log.info("wrote %s (%d rows)", name, counts[-1][1])
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
