"""Session construction and the shared work folder of jobs that write output."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "txnlens", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    ``shuffle_partitions`` should follow the data size: a few per core locally, and on a
    cluster about one per 128-256 MB of shuffled data (AQE coalesces small ones).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When a local session names none, a private folder is created and registered as the
    checkpoint folder, so that later calls and ``DataFrame.checkpoint`` agree. On a cluster
    such a folder would exist on one machine only, so there the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="txnlens-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh output folder for one run of ``job`` under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    run = run_id or uuid.uuid4().hex[:12]
    return os.path.join(root, "txnlens", job, run) if "://" not in root else f"{root.rstrip('/')}/txnlens/{job}/{run}"
