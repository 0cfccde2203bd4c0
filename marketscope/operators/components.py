"""Groups of records that are linked directly or through others."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscope.operators.chains import follow_links
from marketscope.session import work_dir
from marketscope.sources.store import read_path, write_version


def linked_groups(links: DataFrame) -> DataFrame:
    """(id, component) for every id of ``links`` (a, b): the smallest id reachable from it.

    In each round every group joins its smallest neighbour, chains of joining groups
    are followed to their end, and links within a group go. That leaves at most
    the groups smaller than all their neighbours, so few rounds are needed.
    """
    spark = links.sparkSession
    folder = f"{work_dir(spark, 'groups')}/{uuid.uuid4().hex}"
    keep = lambda df, name: read_path(spark, write_version(df, f"{folder}/{name}"))
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    groups = keep(both.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct(), "groups")
    left = keep(both.where("a != b").distinct(), "links")
    while not left.isEmpty():
        joins = left.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("next")).where("next < id")
        moved = keep(follow_links(joins).select("id", "last"), "moves")
        now = lambda df, column: df.join(moved.withColumnRenamed("id", column), column, "left").withColumn(
            column, F.coalesce("last", column)).drop("last")
        groups = keep(now(groups, "component").select("id", "component"), "groups")
        left = keep(now(now(left, "a"), "b").where("a != b").distinct(), "links")
    return groups
