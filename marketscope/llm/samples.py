"""Bounded, repeatable samples of labelled rows for fitting models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MARGIN = 1.25  # group sizes are estimates, and hashes are not spread quite evenly


def sample_rows(rows: DataFrame, n: int, by: tuple[str, ...] = (), key: tuple[str, ...] = ()) -> DataFrame:
    """The ``n`` rows with the smallest hashes of each group of ``by``; all of smaller groups.

    Rows are counted first. Then each task keeps only those whose hash of
    ``key`` (default: all columns) lies below the wanted share, so that the
    tasks together send on little more than ``n`` rows a group, however many tasks there
    are. With a key of few columns, joins below read only that share of the
    others. There must be few groups, such as labels or languages. Rows without
    a group are left out; of rows that share a key, any one counts.
    """
    key = key or tuple(rows.columns)
    known = rows.dropna(subset=list(by)) if by else rows
    place = F.xxhash64(*key)
    sizes = known.groupBy(*by).agg(F.least(F.count(F.lit(1)), F.approx_count_distinct(place)).alias("_size")).collect()
    share = place / F.lit(2.0 ** 64) + 0.5
    chosen = [reduce(lambda a, b: a & b, [F.col(c) == F.lit(size[c]) for c in by], share * size["_size"] <= MARGIN * n) for size in sizes]
    near = known.where(reduce(lambda a, b: a | b, chosen, F.lit(False))).dropDuplicates(list({*by, *key}))
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(place))
    return near.withColumn("_rank", rank).where(F.col("_rank") <= n).drop("_rank")
