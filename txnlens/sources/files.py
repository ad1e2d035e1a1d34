"""File sources and sinks: headered CSV, Parquet tables that replace older output."""

from __future__ import annotations

import csv
import io
import logging
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from txnlens.functions.text import normalize_columns, normalize_name

log = logging.getLogger(__name__)


def _most_columns(spark: SparkSession, files: list[str], enough: int, head_bytes: int = 65_536) -> int:
    """The columns of the widest header among CSV ``files``, at most ``enough``; only their first bytes are read.

    A header longer than those counts as ``enough``.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)
    most = 1
    for file in files:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        stream, codec = path.getFileSystem(conf).open(path), codecs.getCodec(path)
        stream = codec.createInputStream(stream) if codec else stream
        head = bytes(stream.readNBytes(head_bytes))
        stream.close()
        rows = csv.reader(io.StringIO(head.decode("utf-8", "replace"), newline=""))
        header = next((row for row in rows if row), [])
        whole = len(head) < head_bytes or next(rows, None) is not None
        most = max(most, len(header) if whole else enough)
        if most >= enough:
            return enough
    return most


def _columns_by_header(names: list[str], normalize: bool, max_columns: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pick ``names`` from rows of text columns in file order, the first row of each file being its header.

    The last column of the rows is the path of their file.
    """
    def places(header: list[str | None], path: str) -> dict[str, int]:
        found = [normalize_name(name or "") if normalize else name for name in header]
        wanted = [name for name in found if name in names]
        if len(set(wanted)) < len(wanted):
            raise ValueError(f"{path}: several columns have the same name in {header}")
        if len(header) > max_columns and header[-1] is not None:
            raise ValueError(f"{path}: more than {max_columns} columns")
        return {name: found.index(name) for name in wanted}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, at = None, {}
        for batch in batches:
            runs = pc.run_end_encode(batch.column(batch.num_columns - 1))
            start = 0
            for path, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                rows, start = batch.slice(start, end - start), end
                if path != current:
                    at = places([column[0].as_py() for column in rows.columns[:-1]], path)
                    current, rows = path, rows.slice(1)
                columns = [rows.column(at[name]) if name in at else pa.nulls(len(rows), pa.string()) for name in names]
                yield pa.RecordBatch.from_arrays(columns, names=names)
    return run


def scan_csv(spark: SparkSession, path: str, schema: StructType | None = None, normalize: bool = True, max_columns: int = 100) -> DataFrame:
    """Read a headered CSV file, or a folder of them whose columns may stand in different orders.

    Each file's own header says which column is which; names are normalised unless told otherwise.
    Columns that a file lacks, empty fields and values that don't parse are null. Without a schema
    every column is text, and the first file names the columns.

    Quotes inside quoted fields are doubled, and quoted fields may hold line breaks. Such files can't be
    split, so each is read by one task, from its header on, and all in a single pass.
    """
    reader = spark.read.option("multiLine", True).option("escape", '"').option("mode", "PERMISSIVE")
    if schema is None:
        first = reader.option("header", True).csv(path)
        schema = StructType([StructField(name, StringType()) for name in (normalize_columns(first) if normalize else first).columns])
    names = [field.name for field in schema]
    # Every field that a row lacks costs the parser an exception, so rows are read no wider than the headers are.
    files = reader.schema("_0 string").csv(path).inputFiles()
    fields = StructType([StructField(f"_{i}", StringType()) for i in range(_most_columns(spark, files, max_columns + 1))])
    rows = reader.option("header", False).schema(fields).csv(path).select("*", F.col("_metadata.file_path").alias("_file"))
    text = rows.mapInArrow(_columns_by_header(names, normalize, max_columns), StructType([StructField(name, StringType()) for name in names]))
    return text.select(*[F.nullif(F.col(f"`{f.name}`"), F.lit("")).try_cast(f.dataType).alias(f.name) for f in schema])


def scan_first_existing(spark: SparkSession, paths: list[str], fmt: str = "parquet") -> DataFrame:
    """Read the first of ``paths`` that exists; raises when none does."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for p in paths:
        hp = jvm_path(p)
        if hp.getFileSystem(conf).exists(hp):
            return spark.read.format(fmt).load(p)
    raise FileNotFoundError(f"none of {paths} exists")


def write_table(df: DataFrame, path: str, name: str | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing older output, and return a reader of it.

    When ``name`` is given the output is also registered as a temporary view, so SQL can use
    it by name.  Reading back from storage cuts the lineage: later steps do not recompute
    the upstream plan, and lost executors only cost re-reading files.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    out = df.sparkSession.read.parquet(path)
    if name:
        out.createOrReplaceTempView(name)
    return out


def export_csv(df: DataFrame, path: str) -> None:
    """Write a headered CSV folder, replacing older output. Text is kept as it is, outer spaces included."""
    writer = df.write.mode("overwrite").option("header", True).option("escape", '"')
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def replace_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Create or replace catalog table ``name`` with ``df`` (stored at ``path`` when given) and return a reader."""
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def pick_column_like(df: DataFrame, fragment: str) -> str:
    """Name of the first column whose name contains ``fragment`` (case-insensitive); KeyError if none."""
    for name in df.columns:
        if fragment.lower() in name.lower():
            return name
    raise KeyError(f"no column like {fragment!r} in {df.columns}")


def cached(df: DataFrame) -> DataFrame:
    """Keep ``df`` in executor memory (spilling to disk) for frames that many aggregations reuse.

    Call ``unpersist()`` when done; a lost executor only recomputes its own partitions.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def select_existing(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep the listed columns that ``df`` has, in the listed order; others are skipped."""
    present = set(df.columns)
    return df.select(*[c for c in columns if c in present])
