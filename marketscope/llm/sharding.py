"""Global shuffle of a corpus into equal shards, larger than any memory.

First pass: every record goes to a bucket chosen by a seeded hash, so buckets
are uniform random samples that fit into a task's memory. Second pass: each
bucket is put in random order by a Fisher-Yates shuffle and written. The
buckets, one after another, are then a random order of the whole corpus, which
is cut into shards of equal length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketscope.llm.storage import stored

#: A row of three numbers per bucket; beyond this the join is left to Spark.
MAX_BROADCAST_BUCKETS = 100_000


def shuffle_into_shards(df: DataFrame, n_shards: int = 8, text: str = "text", seed: int = 17,
                        bucket_bytes: int = 16 << 20) -> DataFrame:
    """All rows of ``df`` with their ``shard`` and ``slot`` in it.

    Shards hold equally many rows, give or take one; slots count from 0
    without gaps. Repeated rows are separate records and spread like any
    others, null and empty texts included. An empty table gives an empty
    result. Input columns called ``shard`` or ``slot`` are replaced.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(64)
    total_bytes = df.agg(F.sum(size.cast("long"))).first()[0] or 0
    n_buckets = -(-total_bytes // bucket_bytes) or 1

    # The record number salts the hash, so copies of one row spread as well.
    record = F.monotonically_increasing_id()
    scattered = (df.select(record.alias("record"), F.struct("*").alias("row"))
                 .withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "record"), F.lit(n_buckets)))
                 .repartition(n_buckets, "bucket"))
    ordered = (scattered.groupBy("bucket")
               .agg(F.sort_array(F.collect_list(F.struct("record", "row"))).alias("rows"))
               .select("bucket", F.posexplode(F.shuffle("rows", seed)).alias("place", "item"))
               .select("bucket", "place", "item.row"))
    written = stored(ordered, "shuffled-buckets")

    # One row per bucket: its first position in the corpus-wide order.
    counts = written.groupBy("bucket").agg(F.count("*").alias("n"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"),
                           F.sum("n").over(Window.partitionBy()).alias("total"))
    if n_buckets <= MAX_BROADCAST_BUCKETS:
        starts = F.broadcast(starts)  # else Spark shuffles all texts before it knows how small this is
    kept = [F.col("row")[c].alias(c) for c in df.columns if c not in ("shard", "slot")]
    return (written.join(starts, "bucket")
            .withColumn("position", F.col("first") + F.col("place"))
            .withColumn("shard", F.expr(f"position * {n_shards} div total"))
            .withColumn("slot", F.expr(f"position - (shard * total + {n_shards - 1}) div {n_shards}"))
            .select(*kept, F.col("shard").cast("int").alias("shard"), "slot"))
