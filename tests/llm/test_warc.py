"""Archives keep their records, and an audit finds exactly what differs."""

from __future__ import annotations

import glob
import gzip
from hashlib import sha256

from pyspark.sql import functions as F

from txnlens.llm import warc

SCHEMA = "page_id bigint, url string, html string"


def _pages(spark, n=300):
    rows = [(i, f"http://host/{i}", f"<p>{'text ' * (i % 50)}é{i}</p>") for i in range(n)]
    rows += [(n, None, None), (None, "http://a b", ""), (n + 1, "http://warc", "one\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\ntwo"), (5, "http://host/5", "again")]
    return spark.createDataFrame(rows, SCHEMA).coalesce(2)


def test_records_are_where_the_list_says(spark, tmp_path):
    warc.write_archives(_pages(spark), str(tmp_path / "a"))
    rows = warc.list_records(spark, str(tmp_path / "a")).collect()
    assert len(rows) == 304
    archives = {name.rsplit("/", 1)[1][:10]: gzip.open(name).read() for name in glob.glob(str(tmp_path / "a/part-*.gz"))}
    for row in rows:
        record = archives[row["archive"]][row["offset"]:row["offset"] + row["size"]]
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        assert sha256(record[10:-4]).digest() == bytes(row["digest"])


def test_archives_of_the_older_version(spark, tmp_path):
    record = "WARC/1.0\r\nWARC-Record-ID: <urn:{0}>\r\nContent-Length: 3\r\n\r\n{0}{0}{0}\r\n\r\n"
    (tmp_path / "old").mkdir()
    (tmp_path / "old/crawl-1.warc.gz").write_bytes(b"".join(gzip.compress(record.format(i).encode()) for i in range(5)))
    for part in ("c000", "c001"):
        (tmp_path / f"old/part-00003-8d1f-{part}.warc").write_text(record.format(7), newline="")
    rows = warc.list_records(spark, str(tmp_path / "old")).orderBy("archive", "offset").collect()
    size = len(record.format(0))
    assert [(r["archive"], r["offset"], r["record_id"]) for r in rows] == [
        *[("crawl-1.warc.gz", i * size, f"<urn:{i}>") for i in range(5)], ("part-00003", 0, "<urn:7>"), ("part-00003-c001", 0, "<urn:7>")]


def test_audit_locates_changed_missing_and_moved_records(spark, tmp_path):
    pages = _pages(spark)
    altered = {
        "same": pages,
        "changed": pages.withColumn("html", F.when(F.col("page_id") == 40, F.regexp_replace("html", "t", "T")).otherwise(F.col("html"))),
        "cut": pages.where("page_id is null or page_id <> 301"),
        "empty": pages.limit(0),
    }
    for name, rows in {"first": pages, **altered}.items():
        warc.write_archives(rows, str(tmp_path / name))
    records = {name: warc.list_records(spark, str(tmp_path / name)) for name in ["first", *altered]}

    def audit(name):
        return [(r["record_id"], r["status"]) for r in warc.audit_replicas(records["first"], records[name]).collect()]
    assert audit("same") == []
    assert audit("changed") == [("<urn:page:40>", "changed")]
    assert dict(audit("cut"))["<urn:page:301>"] in ("missing", "changed")
    assert {status for _, status in audit("empty")} == {"missing"} and len(audit("empty")) == 304
    assert warc.audit_replicas(records["empty"], records["empty"]).collect() == []
