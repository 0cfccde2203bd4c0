"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from marketscope.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new shared folder and read it back.

    Later steps then neither recompute it nor depend on an executor's disk.
    The folder stays, as the result may be read at any time; it lies under
    ``spark.checkpoint.dir`` and goes with that folder's usual clean-up.
    """
    folder = f"{work_dir(df.sparkSession, 'llm')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
