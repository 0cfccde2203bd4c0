"""Data-quality reports over the raw tables: repeats, late arrivals, profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketscope.functions.columns import ratio, seconds_between, with_totals
from marketscope.operators import explore
from marketscope.sources.raw import load

REPEAT_TABLES = ("flat_ads", "company_rounds", "game_purchases", "app_sessions", "ab_members")
# Delay of arrival per table: (table, event time, arrival time).
ARRIVALS = (("app_sessions", "session_start_ts", "loaded_at"),
            ("game_purchases", "purchased_at", "received_at"),
            ("flat_ads", "exported_at", "loaded_at"))


def repeat_counts(df: DataFrame, name: str) -> DataFrame:
    """Rows, distinct rows (nulls equal), distinct first-column values and
    exact repeats of one table."""
    key = df.columns[0]
    rows = df.agg(F.count(F.lit(1)).alias("row_count"),
                  F.count_distinct(key).alias("distinct_keys"))
    distinct = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    return with_totals(rows, distinct).select(
        F.lit(name).alias("table_name"), "row_count", "distinct_rows", "distinct_keys",
        (F.col("row_count") - F.col("distinct_rows")).alias("exact_repeats"))


def repeat_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per raw table: rows, distinct rows, distinct keys and exact repeats."""
    parts = [repeat_counts(load(spark, raw_dir, t), t) for t in REPEAT_TABLES]
    return reduce(DataFrame.unionByName, parts)


def delay_band(event: str, arrival: str) -> F.Column:
    seconds, hour = seconds_between(event, arrival), 3600
    return (F.when(seconds < hour, F.lit("<1h"))
            .when(seconds < 24 * hour, F.lit("1h-1d"))
            .when(seconds < 7 * 24 * hour, F.lit("1d-7d"))
            .otherwise(F.lit(">7d")))


def late_arrivals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows per table and arrival-delay band, with their share of the table."""
    parts = []
    for table, event, arrival in ARRIVALS:
        df = load(spark, raw_dir, table).select(delay_band(event, arrival).alias("band"))
        counts = df.groupBy("band").agg(F.count(F.lit(1)).alias("row_count"))
        # A handful of bands per table: a one-task window is bounded here.
        total = F.sum("row_count").over(Window.partitionBy())
        parts.append(counts.select(F.lit(table).alias("table_name"), "band", "row_count",
                                   ratio(F.col("row_count"), total).alias("share")))
    return reduce(DataFrame.unionByName, parts)


def approx_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fast profile of the sessions table: exact row and null counts and
    HyperLogLog++ distinct estimates per column."""
    prof = explore.profile(load(spark, raw_dir, "app_sessions"), approx=True,
                           numeric_stats=False)
    return prof.select("column_name", "row_count", "null_count",
                       F.col("distinct_count").alias("approx_distinct"))
