"""Jobs that audit, profile and clean the landed transaction table."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from txnlens.operators import quality
from txnlens.operators.clean import clean_transactions as clean
from txnlens.plans.common import transactions
from txnlens.session import work_dir
from txnlens.sources.files import export_csv, write_table
from txnlens.sources.tables import read_table

log = logging.getLogger(__name__)


def data_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.data_quality_audit(read_table(spark, data_dir, "txn_raw"))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_nulls(read_table(spark, data_dir, "txn_raw"))


def profile_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_distinct_values(transactions(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return quality.sample_rows(transactions(spark, data_dir), n)


def clean_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Audit the raw batch, build the analysis table, write it as a replaceable Parquet table and a
    headered CSV export, log the shape before and after, and return the written table."""
    raw = read_table(spark, data_dir, "txn_raw")
    audit = {r["metric"]: r["value"] for r in quality.data_quality_audit(raw).collect()}
    log.info("raw audit: %s", audit)
    before = (int(audit["rows"]), len(raw.columns))
    out_dir = out_dir or work_dir(spark, "clean_transactions")
    table = write_table(clean(raw), os.path.join(out_dir, "transactions"), name="transactions")
    export_csv(table, os.path.join(out_dir, "transactions_csv"))
    after = quality.shape(table)
    log.info("clean_transactions: rows x columns before %s, after %s", before, after)
    return table
