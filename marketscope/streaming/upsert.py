"""Change logs that keep streamed tables current without rewriting them.

A stored streamed table is a change log: every micro-batch appends only its
own rows as a committed version tagged with the batch id (a batch whose
version is already committed is skipped, so a replay after a restart adds
nothing). Readers merge on read: the newest compacted snapshot plus the
versions after it, reduced to the latest row per key (or summed, for counts).
Every ``COMPACT_EVERY`` batches a new snapshot is written beside the log, so
reads stay bounded; nothing is deleted. Writing a batch costs the batch's
size, not the table's.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscope.operators.snapshots import latest_per_key
from marketscope.sources.schemas import SCHEMAS
from marketscope.sources.store import (VERSION_PREFIX, committed_versions, file_system,
                                       has_version, stored_schema, write_schema, write_version)

SNAPSHOT_PREFIX = "snapshot-"
COMPACT_EVERY = 16


def stream_table(spark: SparkSession, raw_dir: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read raw table ``table`` under ``raw_dir`` as a stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{raw_dir.rstrip('/')}/{table}.parquet"
    fs, hpath = file_system(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    # A table exported as single files in a landing folder: watch the folder
    # for files of this table only.
    return reader.option("pathGlobFilter", f"{table}*.parquet").parquet(raw_dir)


def _tag(name: str, prefix: str) -> int:
    return int(name[len(prefix):].split("-")[0])


def _snapshots(spark: SparkSession, root: str) -> list[str]:
    fs, hroot = file_system(spark, root)
    if not fs.exists(hroot):
        return []
    names = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if name.startswith(SNAPSHOT_PREFIX) and fs.exists(status.getPath().suffix("/_SUCCESS")):
            names.append(name)
    return sorted(names)


def next_batch_id(spark: SparkSession, root: str) -> int:
    """One more than the highest batch id in the log, pruned versions included:
    the newest snapshot carries the id of the last batch that it covers."""
    tags = [_tag(name, VERSION_PREFIX) for name in committed_versions(spark, root)]
    tags += [_tag(name, SNAPSHOT_PREFIX) for name in _snapshots(spark, root)]
    return max(tags, default=-1) + 1


def log_paths(spark: SparkSession, root: str) -> list[str]:
    """Committed snapshot (if any) and the committed batch versions after it."""
    snaps = _snapshots(spark, root)
    since = _tag(snaps[-1], SNAPSHOT_PREFIX) if snaps else -1
    paths = [f"{root}/{snaps[-1]}"] if snaps else []
    paths += [f"{root}/{name}" for name in committed_versions(spark, root)
              if _tag(name, VERSION_PREFIX) > since]
    return paths


def read_log(spark: SparkSession, root: str) -> DataFrame | None:
    """All rows of the log since its newest snapshot, or None when empty."""
    paths = log_paths(spark, root)
    if not paths:
        return None
    schema = stored_schema(spark, paths[-1])
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*paths)


def append_changes(spark: SparkSession, rows: DataFrame, root: str, batch_id: int) -> None:
    """Append a batch's rows to the log unless that batch is already committed."""
    if not has_version(spark, root, batch_id):
        write_version(rows, root, tag=batch_id)


def latest_rows(spark: SparkSession, root: str, key: str | list[str], order: str) -> DataFrame | None:
    """The current table of a log: the latest row per key."""
    log = read_log(spark, root)
    return None if log is None else latest_per_key(log, key, order)


def summed_rows(spark: SparkSession, root: str, keys: list[str]) -> DataFrame | None:
    """The current table of a counts log: counts summed per key."""
    log = read_log(spark, root)
    if log is None:
        return None
    return log.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in log.columns if c not in keys])


def write_snapshot(spark: SparkSession, merged: DataFrame, root: str, batch_id: int) -> None:
    """Store the merged table as a snapshot covering batches up to ``batch_id``."""
    path = f"{root.rstrip('/')}/{SNAPSHOT_PREFIX}{batch_id:020d}-{uuid.uuid4().hex[:8]}"
    write_schema(spark, path, merged.schema)
    merged.write.mode("errorifexists").parquet(path)


def maybe_compact(spark: SparkSession, root: str, batch_id: int,
                  merge: Callable[[], DataFrame | None]) -> None:
    """Write a snapshot every COMPACT_EVERY batches."""
    if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
        merged = merge()
        if merged is not None:
            write_snapshot(spark, merged, root, batch_id)


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None],
               checkpoint: str) -> None:
    """Process everything available now through ``handler`` and stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
