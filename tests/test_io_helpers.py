"""Table sink, column lookup and backfilling of derived columns on small frames built here."""

from __future__ import annotations

import gzip
import tempfile

import pytest
from pyspark.errors import PythonException
from pyspark.sql.types import StructType

from txnlens.operators.clean import backfill_columns
from txnlens.functions.text import normalize_columns
from txnlens.sources.files import cached, pick_column_like, replace_table, scan_csv, scan_first_existing


def test_replace_table_overwrites(spark):
    path = tempfile.mkdtemp(prefix="txnlens-table-") + "/t"
    replace_table(spark.createDataFrame([(1,), (2,)], "a int"), "txnlens_helper_t", path)
    again = replace_table(spark.createDataFrame([(3,)], "a int"), "txnlens_helper_t", path)
    assert [r["a"] for r in again.collect()] == [3]


def test_pick_column_like(spark):
    df = spark.createDataFrame([(1, 2)], "id int, Amount_INR long")
    assert pick_column_like(df, "amount") == "Amount_INR"
    with pytest.raises(KeyError):
        pick_column_like(df, "missing")


def test_backfill_adds_only_missing_columns(spark):
    df = spark.createDataFrame(
        [("2024-03-05 10:00:00", "SUCCESS", "SBI", "SBI", "26-35", 120, 7),
         ("N/A", "FAILED", "SBI", "HDFC", None, None, 7)],
        "timestamp string, transaction_status string, sender_bank string, receiver_bank string, "
        "sender_age_group string, amount long, is_success int",
    )
    out = backfill_columns(df)
    assert {"amount_inr", "is_same_bank", "month_num", "sender_age_order"} <= set(out.columns)
    rows = cached(out).collect()
    assert [r["is_success"] for r in rows] == [7, 7]  # present columns are kept as they are
    assert [r["amount_inr"] for r in rows] == [120, None]
    assert [r["month_num"] for r in rows] == [3, None]
    assert [r["is_same_bank"] for r in rows][0] == 1


def test_select_existing_and_ordinal_position(spark):
    from pyspark.sql import functions as F

    from txnlens.functions.flags import ordinal_position
    from txnlens.sources.files import select_existing

    df = spark.createDataFrame([("Android", 1), ("iOS", 2), ("Web", 3), (None, 4)], "device_type string, n int")
    assert select_existing(df, ["n", "missing", "device_type"]).columns == ["n", "device_type"]
    got = [r[0] for r in df.select(ordinal_position(F.col("device_type"), ["Android", "iOS", "Web"])).collect()]
    assert got == [0, 1, 2, 0]


def test_csv_columns_go_by_header_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Sender Bank,Amount (INR)\nSBI,120\nHDFC,many\n")
    schema = StructType.fromDDL("amount_inr bigint, sender_bank string, missing int")
    rows = scan_csv(spark, str(tmp_path / "a.csv"), schema).collect()
    assert [tuple(r) for r in rows] == [(120, "SBI", None), (None, "HDFC", None)]
    first = scan_first_existing(spark, [str(tmp_path / "none.csv"), str(tmp_path / "a.csv")], "csv")
    assert first.count() == 3


def test_header_names_that_collide_are_an_error(spark):
    with pytest.raises(ValueError):
        normalize_columns(spark.createDataFrame([(1, 2)], "`Amount (INR)` int, amount_inr int"))


def test_a_folder_of_csvs_with_different_column_orders(spark, tmp_path):
    (tmp_path / "a.csv").write_text('Amount (INR),Sender Bank,Note\n20,"A ""B"", C\\","two\nlines"\n', newline="")
    (tmp_path / "b.csv").write_text("note, SENDER BANK ,amount_inr\r\n x ,SBI,30\r\n,,\r\n", newline="")
    (tmp_path / "c.csv").write_text("note\n")
    schema = StructType.fromDDL("sender_bank string, amount_inr bigint, note string")
    rows = scan_csv(spark, str(tmp_path), schema).collect()
    assert sorted(map(tuple, rows), key=repr) == [('A "B", C\\', 20, "two\nlines"), ("SBI", 30, " x "), (None, None, None)]
    (tmp_path / "d.csv").write_text("Note,note\n1,2\n")
    with pytest.raises(PythonException, match="same name"):
        scan_csv(spark, str(tmp_path), schema).collect()


def test_csv_rows_are_read_as_wide_as_the_widest_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("note\nx\n")
    (tmp_path / "b.csv").write_text('amount_inr,"Sender\nBank, first",note\n20,SBI,y\n', newline="")
    with gzip.open(tmp_path / "c.csv.gz", "wt") as packed:
        packed.write("note,amount_inr\nz,30\n")
    rows = scan_csv(spark, str(tmp_path), StructType.fromDDL("amount_inr bigint, note string"))
    assert sorted(map(tuple, rows.collect()), key=repr) == [(20, "y"), (30, "z"), (None, "x")]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "_2#" in plan and "_3#" not in plan
    with pytest.raises(PythonException, match="more than 2 columns"):
        scan_csv(spark, str(tmp_path), rows.schema, max_columns=2).collect()
