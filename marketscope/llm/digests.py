"""Digests of groups of ids that may be too large for one task's memory."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ids joined to one text before the groups are put together.
RANGE = 4096


def id_list_digests(rows: DataFrame, group: str, value: str) -> DataFrame:
    """Per non-null ``group``: ``sha256`` (lowercase hex) of its distinct ``value``s, ascending and comma-joined.

    Ranges of ids are joined in parallel; a group's ranges then stream through one
    hash in order, so that no group is held in memory. Null values are left out.
    """
    parts = (rows.where(F.col(group).isNotNull() & F.col(value).isNotNull())
             .groupBy(group, F.floor(F.col(value) / RANGE).alias("part"))
             .agg(F.array_join(F.array_sort(F.collect_set(value)), ",").alias("ids")))
    key = F.to_json(group) if rows.schema[group].dataType.typeName() == "struct" else F.col(group).cast("string")
    ordered = parts.select(key.alias("key"), "part", "ids", group).repartition("key").sortWithinPartitions("key", "part")

    def digest(batches):
        key, sha, last = None, None, None
        for batch in batches:
            keys, groups = batch.column("key").to_pylist(), batch.column(group)
            done = []
            for i, ids in enumerate(batch.column("ids").to_pylist()):
                if keys[i] == key:
                    sha.update(b",")
                else:
                    if key is not None:
                        done.append((last, sha.hexdigest()))
                    key, sha, last = keys[i], hashlib.sha256(), groups.slice(i, 1)
                sha.update(ids.encode())
            if done:
                yield _rows(done)
        if key is not None:
            yield _rows([(last, sha.hexdigest())])

    def _rows(done):
        return pa.RecordBatch.from_arrays([pa.concat_arrays([g for g, _ in done]), pa.array([s for _, s in done])],
                                          names=[group, "sha256"])

    schema = parts.select(group, F.lit("").alias("sha256")).schema
    return ordered.mapInArrow(digest, schema)
