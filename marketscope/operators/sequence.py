"""Numbering each key's events in time order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketscope.functions.columns import join_on_keys


def number_events(events: DataFrame, key: str, date: str, tie: str, keep: list[str]) -> DataFrame:
    """Each event with its ``number`` within its key, from 1, and ``previous``,
    the ``keep`` columns of the event before it (null for the first).

    Events are ordered by ``date``, then ``tie``; undated ones come last. They
    are sorted per key and year and joined with the totals of earlier years, so
    a key with very many events is not sorted in one task.
    """
    events = events.withColumn("_year", F.year(date))
    row = F.struct(*keep)
    years = events.groupBy(key, "_year").agg(
        F.count(F.lit(1)).alias("_n"), F.max_by(row, F.struct(date, tie)).alias("_last"))
    earlier = (Window.partitionBy(key).orderBy(F.col("_year").asc_nulls_last())
               .rowsBetween(Window.unboundedPreceding, -1))
    years = years.select(key, "_year", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
                         F.last("_last").over(earlier).alias("_last_before"))
    in_year = Window.partitionBy(key, "_year").orderBy(date, tie)
    numbered = events.withColumns({"_place": F.row_number().over(in_year), "_lag": F.lag(row).over(in_year)})
    return (join_on_keys(numbered, years, [key, "_year"])
            .withColumns({"number": F.col("_before") + F.col("_place"),
                          "previous": F.coalesce("_lag", "_last_before")})
            .select(*[c for c in events.columns if c != "_year"], "number", "previous"))
