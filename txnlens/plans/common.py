"""Shared first steps of the jobs: read landed tables and build the analysis frame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from txnlens.operators.clean import clean_transactions
from txnlens.sources.tables import read_table

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current, cleaned transactions derived from ``<data_dir>/txn_raw.parquet``."""
    return clean_transactions(read_table(spark, data_dir, "txn_raw"))


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what job ``name`` returns, over views named after the landed tables."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
