"""Following links from record to record to their end, however long the way."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscope.session import work_dir
from marketscope.sources.store import read_path, write_version


def follow_links(links: DataFrame) -> DataFrame:
    """For each row of ``links`` (id, next; ids unique, no nulls) where its way ends.

    Adds ``last`` (the first record on the way that links no further), ``steps``
    (links followed) and ``circular`` (the way never ends; the other two are null).
    Every round doubles the distance looked ahead, so a chain of a million links
    takes 20 rounds. Rounds are stored, so that a lost executor costs one of them.
    """
    spark = links.sparkSession
    folder = f"{work_dir(spark, 'chains')}/{uuid.uuid4().hex}"
    keep = lambda df: read_path(spark, write_version(df, folder))
    ahead = links.select(F.col("id").alias("next"), F.lit(True).alias("goes_on")).distinct()
    state = keep(links.join(ahead, "next", "left").select(
        "id", "next", F.col("next").alias("at"), F.lit(1).cast("long").alias("steps"), F.col("goes_on").isNull().alias("done")))
    left = state.where("not done").count()
    while left:
        further = state.select(F.col("id").alias("at"), F.col("at").alias("at2"), F.col("steps").alias("steps2"),
                               F.col("done").alias("done2"))
        moved = state.where("not done").join(further, "at").select(
            "id", "next", F.col("at2").alias("at"), (F.col("steps") + F.col("steps2")).alias("steps"), F.col("done2").alias("done"))
        state = keep(state.where("done").unionByName(moved))
        now = state.where("not done").count()
        if now == left:  # each round ends some ways, unless all that are left run in circles
            break
        left = now
    return state.select("id", "next", F.when(F.col("done"), F.col("at")).alias("last"),
                        F.when(F.col("done"), F.col("steps")).alias("steps"), (~F.col("done")).alias("circular"))
