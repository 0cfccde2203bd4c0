"""Parallel scans of tables held in an external relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_database(spark: SparkSession, url: str, table: str, split_column: str,
                  bounds: tuple[int, int], partitions: int,
                  properties: dict | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Scan ``table`` over JDBC in ``partitions`` parallel range queries.

    ``split_column`` must be numeric, date or timestamp; ``bounds`` only set
    the stride of the ranges (rows outside them still land in the first or
    last partition). Filters and projections on the result are pushed into
    the generated SQL by Spark's JDBC source.
    """
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    lower, upper = bounds
    if lower >= upper and partitions > 1:
        raise ValueError("lower bound must be below upper bound")
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    return spark.read.jdbc(url=url, table=table, column=split_column, lowerBound=lower,
                           upperBound=upper, numPartitions=partitions, properties=props)
