"""Stored result tables that are replaced atomically.

A stored table is a folder of versions. Every write goes to a fresh version
folder; Spark's committer drops a ``_SUCCESS`` marker there only when all tasks
have committed. Readers take the newest version that has the marker, so a
failed or interrupted write never hides the previous version, and rewriting a
table never deletes anything a reader may be using. Old versions stay until an
operator prunes them.

Beside each version folder a small ``<version>.schema.json`` file records the
written schema, so an empty version (a partitioned write of no rows leaves no
data files) still reads back with its columns.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSION_PREFIX = "version-"


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Names of the committed version folders under ``root``, oldest first."""
    fs, hroot = file_system(spark, root)
    if not fs.exists(hroot):
        return []
    names = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                names.append(name)
    return sorted(names)


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Full path of the newest committed version of a stored table, if any."""
    names = committed_versions(spark, root)
    return f"{root.rstrip('/')}/{names[-1]}" if names else None


def has_version(spark: SparkSession, root: str, tag: int) -> bool:
    """Whether a version written with ``tag`` has been committed."""
    prefix = f"{VERSION_PREFIX}{tag:020d}-"
    return any(name.startswith(prefix) for name in committed_versions(spark, root))


def write_schema(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Record the schema of the table version at ``path``."""
    fs, hpath = file_system(spark, f"{path}.schema.json")
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(schema.json().encode("utf-8")))
    finally:
        stream.close()


def stored_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """The recorded schema of the table version at ``path``, if any."""
    fs, hpath = file_system(spark, f"{path}.schema.json")
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return T.StructType.fromJson(json.loads(text))


def write_version(df: DataFrame, root: str, tag: int | None = None,
                  partition_by: list[str] | tuple[str, ...] = (),
                  fmt: str = "parquet") -> str:
    """Write ``df`` as a new version of the table at ``root`` and return its path.

    ``tag`` orders versions (a batch id, or by default the current time in
    milliseconds); a random suffix keeps retried writes of one tag apart.
    """
    tag = int(time.time() * 1000) if tag is None else int(tag)
    path = f"{root.rstrip('/')}/{VERSION_PREFIX}{tag:020d}-{uuid.uuid4().hex[:8]}"
    write_schema(df.sparkSession, path, df.schema)
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_path(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read one committed version folder returned by ``write_version``."""
    schema = stored_schema(spark, path)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_version(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame | None:
    """The newest committed version of a stored table, or None if there is none."""
    path = latest_version(spark, root)
    return read_path(spark, path, fmt) if path else None


def write_mart(df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...] = (),
               fmt: str = "parquet") -> str:
    """Store a result table for a BI tool, replacing the earlier version atomically."""
    return write_version(df, path, partition_by=partition_by, fmt=fmt)


def read_mart(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read back the current version of a stored result table."""
    df = read_version(spark, path, fmt)
    if df is None:
        raise FileNotFoundError(f"no committed version under {path}")
    return df
