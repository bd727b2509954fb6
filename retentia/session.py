"""Spark session defaults and the shared scratch location.

Reports are small aggregates over a large account table, so the defaults
favour adaptive execution (AQE coalesces the few post-aggregation partitions
and splits skewed ones) and a UTC session clock so timestamps mean the same
thing on every executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "retentia", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    return current or None


def shared_scratch(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint location for one run.

    On a cluster every executor must see the folder, so it has to live under
    ``spark.checkpoint.dir``.  Only a local-mode session, whose executors share
    the driver's file system, may fall back to a folder of its own.
    """
    root = checkpoint_root(spark)
    if root is None:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach; "
                f"it is needed for {purpose}"
            )
        root = tempfile.mkdtemp(prefix="retentia-")
        spark.sparkContext.setCheckpointDir(root)
    return os.path.join(root.rstrip("/"), f"{purpose}-{uuid.uuid4().hex}")
