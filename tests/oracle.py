"""Run a job's reference SQL in DuckDB over the same Parquet tables and compare results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("txn_raw", "fraud_scores", "feed_lines", "dash_filters", "txn_devices")


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9) if value != 0 else 0.0
    if isinstance(value, decimal.Decimal):
        return str(value.normalize()) if value != 0 else "0"
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, int):
        return value
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same(spark_df, sql: str, data_dir: str, ordered: bool = False, rel_tol: float = 1e-9):
    expected_cols, expected = duckdb_rows(sql, data_dir)
    got_rows = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == expected_cols, (spark_df.columns, expected_cols)
    assert len(got_rows) == len(expected), f"{len(got_rows)} rows vs {len(expected)} expected"
    a = normalise(got_rows) if not ordered else [tuple(_norm(v) for v in r) for r in got_rows]
    b = normalise(expected) if not ordered else [tuple(_norm(v) for v in r) for r in expected]
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel_tol, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)
