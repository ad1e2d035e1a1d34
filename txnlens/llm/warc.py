"""WARC archives of web pages, and a fixity audit that finds damaged records between replicas.

An audit hashes every record, then ranges of neighbouring records, into a tree per archive. Two
replicas are compared from the roots down, and only branches that differ are opened.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlens.llm.batches import flat_text

#: Every record begins so; then come the minor version, of as many bytes as MINOR, and the headers.
VERSION, MINOR = "WARC/1.", "1\r\n"
END = "\r\n\r\n"
#: Bytes of an archive under one node, from the roots down; a root has the whole archive.
LEVELS = (1 << 62, 64 << 20, 1 << 20)


def _record(date: str) -> Column:
    """A page as a resource record, without the line ends behind it."""
    block = F.coalesce("html", F.lit(""))
    uri = F.regexp_replace("url", r"\s", "%20")
    headers = F.concat_ws("\r\n", F.lit("WARC-Type: resource"), F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.lit(">")),
                          F.lit(f"WARC-Date: {date}"), F.concat(F.lit("WARC-Target-URI: "), uri), F.lit("Content-Type: text/html; charset=utf-8"),
                          F.concat(F.lit("WARC-Block-Digest: sha256:"), F.sha2(block, 256)), F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    return F.concat(F.lit(VERSION + MINOR), headers, F.lit(END), block)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write pages (page_id, url, html) to a new folder of gzip-compressed WARC files.

    Each partition of ``pages`` becomes one archive, in its order. A null url leaves out the target,
    a null html is an empty block, a null page_id is named none. An empty table gives an archive
    without records. Other columns are not written.
    """
    pages.select(_record(date).alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)


def _length(record: bytes) -> int | None:
    """Bytes up to the end of the block that the record's header promises, if it can be read."""
    header, end, _ = record.partition(b"\r\n\r\n")
    for line in header.split(b"\r\n"):
        name, _, value = line.partition(b":")
        if end and name.lower() == b"content-length" and value.strip().isdigit():
            return len(header) + len(end) + int(value)
    return None


def _header(record: bytes, name: bytes) -> str | None:
    for line in record.partition(b"\r\n\r\n")[0].split(b"\r\n"):
        key, _, value = line.partition(b":")
        if key.lower() == name:
            return value.strip().decode("utf-8", "replace")
    return None


def _measure_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place and hash of every record; the rows are an archive's bytes, cut where records may begin."""
    archive, offset, held = None, 0, b""
    cut = (END + VERSION).encode()
    rows: list[tuple] = []

    def finish() -> None:
        nonlocal offset
        record = held.removesuffix(END.encode()) if len(held) != _length(held) else held  # the archive's last one has its line ends
        if record:
            size = len(VERSION) + len(record) + len(END)
            rows.append((archive, offset, size, _header(record, b"warc-record-id"), _header(record, b"warc-target-uri"), sha256(record[len(MINOR):]).digest()))
            offset += size
    for batch in batches:
        data, bounds = flat_text(batch["value"])
        raw = data.tobytes()
        for name, start, end in zip(batch["archive"].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
            part = raw[start:end]
            if name != archive:
                finish()
                archive, offset, held = name, 0, part.removeprefix(VERSION.encode())
            elif (length := _length(held)) is not None and len(held) < length:
                held += cut + part  # the block itself has a record in it
            else:
                finish()
                held = part
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=["archive", "offset", "size", "record_id", "uri", "digest"])
            rows.clear()
    finish()
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=["archive", "offset", "size", "record_id", "uri", "digest"])


def list_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in a folder, with its place, ids and SHA-256.

    Offsets count uncompressed bytes; a digest covers all of a record but its version line. Archives of
    versions 1.0 and 1.1 are read. An archive goes by its file name up to the part that differs
    between writing jobs. Each archive is read once, from start to end, by one task.
    """
    lines = spark.read.option("lineSep", END + VERSION).text(path)
    name = F.regexp_replace("_metadata.file_name", r"^(part-\d+)-.*?(?:-c000|(-c\d+))?\..*$", "$1$2")
    return lines.select(name.alias("archive"), "value").mapInArrow(
        _measure_records, "archive string, offset bigint, size bigint, record_id string, uri string, digest binary")


def _nodes(records: DataFrame) -> list[DataFrame]:
    """Tree nodes by level, roots first: archive, where the range begins, and its digest."""
    below = records.select("archive", "offset", F.hex("digest").alias("digest"))
    levels = []
    for size in reversed(LEVELS):
        own = F.array_sort(F.collect_list(F.struct("offset", "digest")))
        below = (below.withColumn("range", F.floor(F.col("offset") / size) * size).groupBy("archive", "range").agg(own.alias("own"))
                 .select("archive", F.col("range").alias("offset"), F.sha2(F.to_json("own"), 256).alias("digest")))
        levels.insert(0, below)
    return levels


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Nodes that one side lacks or that have other digests."""
    return (left.withColumnRenamed("digest", "mine").join(right.withColumnRenamed("digest", "theirs"), ["archive", "offset"], "full")
            .where(~F.col("mine").eqNullSafe(F.col("theirs"))))


def audit_replicas(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records that differ between two replicas, given the lists of their records.

    Columns: archive, offset, record_id, uri and ``status``: changed (other bytes at the place),
    missing or extra (only in the first or second), moved (same bytes at another place of the
    archive). Equal replicas, empty ones too, give no rows.
    """
    suspects = None
    for size, mine, theirs in zip(LEVELS, _nodes(first), _nodes(second)):
        if suspects is not None:
            mine, theirs = (_under(side, suspects, above) for side in (mine, theirs))
        suspects, above = _differing(mine, theirs).select("archive", F.col("offset").alias("range")).checkpoint(), size
    sides = [_under(side, suspects, above).withColumn("side", F.lit(i)) for i, side in enumerate((first, second))]
    place, same = Window.partitionBy("archive", "offset"), Window.partitionBy("archive", "digest")
    rows = sides[0].unionByName(sides[1]).withColumns({
        "here": F.count("*").over(place), "alike_here": F.count("*").over(Window.partitionBy("archive", "offset", "digest")),
        "sides": F.size(F.collect_set("side").over(same))})
    status = (F.when(F.col("sides") == 2, "moved").when(F.col("here") == 2, "changed").when(F.col("side") == 0, "missing").otherwise("extra"))
    return (rows.where("alike_here = 1").withColumn("status", status)
            .where("side = 0 or status = 'extra'").select("archive", "offset", "record_id", "uri", "status"))


def _under(rows: DataFrame, suspects: DataFrame, size: int) -> DataFrame:
    """The rows that lie in a suspect range of the level above."""
    return rows.withColumn("range", F.floor(F.col("offset") / size) * size).join(suspects, ["archive", "range"], "left_semi").drop("range")
