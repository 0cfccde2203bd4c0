"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI semantics, adaptive execution with skew
# handling, and calendar fields taken from zone-less timestamps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "marketscope", extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a local-mode session with the library's defaults."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any.

    This is the configured ``spark.checkpoint.dir`` itself, the same in every
    application, so stored state is found again after a restart. Spark's own
    checkpoint folder is a random subfolder of it; where only that was set (by
    ``setCheckpointDir``), its parent is used.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    found = spark.sparkContext.getCheckpointDir()
    return found.rstrip("/").rpartition("/")[0] if found else None


def work_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    """A folder for a job's stored outputs on shared storage.

    Uses ``spark.checkpoint.dir``. Only in local mode may that be unset; the
    session's warehouse folder, where Spark keeps managed tables, then serves.
    With ``source`` (the input folder) the folder is specific to that input,
    so stream checkpoints and stored tables of different inputs never mix.
    """
    base = checkpoint_dir(spark)
    if not base:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir")
    folder = f"{base.rstrip('/')}/marketscope/{name}"
    if source:
        folder += "/input-" + hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return folder
