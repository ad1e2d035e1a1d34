"""Streaming pickup of partner CSV drops.

Partner files land as line tables (one row per physical line, each file whole in one
landed file).  Each micro-batch keeps the files not seen in earlier batches, parses them
with the same rules as the batch parser (:mod:`txnlens.sources.feed`: per-file header
mapping, colliding headers rejected, blank and malformed lines set aside, a line equal to
the previous one dropped) and writes three outputs under the batch's own folder:
``records/batch=<id>``, ``quarantine/batch=<id>`` and ``files/batch=<id>`` (the files it
took).  Writing a batch replaces that batch's folders, so a batch that Spark replays after
a restart rewrites the same rows instead of adding them again; the stream checkpoint keeps
which landed files were consumed.  A file that lands again later adds nothing, because
the files already taken by earlier batches are removed with an anti-join first.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.schema import FEED_LINES
from txnlens.sources import feed

RECORD_COLUMNS = ["source_file", "line_no", *[name for name, _ in feed.FEED_COLUMNS]]


def _path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def _taken_files(spark: SparkSession, out_dir: str) -> DataFrame:
    try:
        return spark.read.schema("source_file string, batch long").parquet(_path(out_dir, "files"))
    except AnalysisException:
        return spark.createDataFrame([], "source_file string, batch long")


def _parse_batch(out_dir: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = _taken_files(spark, out_dir).where(F.col("batch") < batch_id).select("source_file")
        # A file landed twice within one batch is the same file twice: keep one copy of each line.
        lines = batch.dropDuplicates(["source_file", "line_no"]).join(earlier, "source_file", "left_anti")
        classified = feed.classify_lines(lines).persist()
        folder = f"batch={batch_id}"
        classified.where(F.col("reason").isNull()).select(*RECORD_COLUMNS).write.mode("overwrite").parquet(
            _path(out_dir, "records", folder)
        )
        classified.where(F.col("reason").isNotNull()).select("source_file", "line_no", "reason", "line").write.mode(
            "overwrite"
        ).parquet(_path(out_dir, "quarantine", folder))
        classified.unpersist()
        lines.select("source_file").distinct().write.mode("overwrite").parquet(_path(out_dir, "files", folder))

    return apply


def feed_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1) -> None:
    """Parse every partner file now in ``landing_dir`` into ``out_dir``, then stop (available-now trigger)."""
    query = (
        spark.readStream.schema(FEED_LINES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
        .writeStream.foreachBatch(_parse_batch(out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """All parsed records written so far."""
    return spark.read.parquet(_path(out_dir, "records")).select(*RECORD_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """All quarantined lines written so far."""
    return spark.read.parquet(_path(out_dir, "quarantine")).select("source_file", "line_no", "reason", "line")
