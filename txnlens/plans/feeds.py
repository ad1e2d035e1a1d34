"""Jobs that parse partner CSV drops into typed transaction records and quarantine bad lines."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from txnlens.session import work_dir
from txnlens.sources import feed
from txnlens.sources.files import write_table
from txnlens.sources.tables import read_table

log = logging.getLogger(__name__)


def parse_partner_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every partner file, write the good records and the quarantined lines as tables,
    and return the written records."""
    lines = read_table(spark, data_dir, "feed_lines")
    out_dir = out_dir or work_dir(spark, "partner_feed")
    classified = write_table(feed.classify_lines(lines), os.path.join(out_dir, "_classified"))
    bad = write_table(
        classified.where("reason IS NOT NULL").select("source_file", "line_no", "reason", "line"),
        os.path.join(out_dir, "quarantine"),
        name="feed_quarantine",
    )
    good = write_table(
        classified.where("reason IS NULL").select("source_file", "line_no", *[c for c, _ in feed.FEED_COLUMNS]),
        os.path.join(out_dir, "records"),
        name="feed_records",
    )
    log.info("partner feed: quarantined lines by reason %s", {r["reason"]: r["n"] for r in bad.groupBy("reason").count().withColumnRenamed("count", "n").collect()})
    return good


def quarantine_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every partner line the parser does not load, with the reason."""
    return feed.quarantine(read_table(spark, data_dir, "feed_lines")).orderBy("source_file", "line_no")
