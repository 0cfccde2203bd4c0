"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscope.llm.storage import stored

#: Links that a task holds at a time.
TASK_LINKS = 1_000_000


def stars(batches) -> Iterator[pa.RecordBatch]:
    """Replace the links of each TASK_LINKS rows by links from every node to the
    smallest one that those rows connect it with."""
    held, rows = [], 0

    def tied() -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        nodes, codes = np.unique(np.concatenate([table.column(name).to_numpy() for name in ("a", "b")]), return_inverse=True)
        a, b = codes[:rows], codes[rows:]
        low = np.arange(len(nodes))
        while (low[a] != low[b]).any():
            np.minimum.at(low, np.maximum(low[a], low[b]), np.minimum(low[a], low[b]))
            while (low[low] != low).any():
                low = low[low]
        outer = np.flatnonzero(low != np.arange(len(nodes)))
        kind = table.schema.field("a").type
        return pa.RecordBatch.from_arrays([pa.array(nodes[outer], kind), pa.array(nodes[low[outer]], kind)], names=["a", "b"])

    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= TASK_LINKS:
            yield tied()
            held, rows = [], 0
    if rows:
        yield tied()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), two ids of one type.

    A component is named by its smallest id. Every task first reduces its own
    links to stars. Then each round ties every node's neighbours to the smallest
    of them, first the larger neighbours, then the smaller ones, until the links
    form stars around the smallest id; the number of rounds grows with the
    logarithm of the longest chain. A node with very many links only ever meets
    its own minimum, one row per link.
    """
    links = links.select("a", "b").where("a <> b")
    kind = links.schema["a"].dataType.simpleString()
    edges = stored(links.mapInArrow(stars, f"a {kind}, b {kind}"), "links")
    known = _fingerprint(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        centre = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = _distinct(both.where("b > a").join(centre, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        lowest = down.groupBy("a").agg(F.min("b").alias("low"))
        tied = down.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(_distinct(tied.unionByName(lowest.toDF("a", "b"))), "links")
        before, known = known, _fingerprint(edges)
        if known == before:
            found = edges.toDF("node", "component")
            return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _fingerprint(edges: DataFrame):
    return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
