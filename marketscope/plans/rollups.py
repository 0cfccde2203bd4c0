"""Weekly and monthly user numbers from stored day summaries.

Each load date of the sessions is summarised once: a mergeable sketch of the users
per session day and region. Longer periods are unions of these sketches, so old
sessions are never read again and late rows count on the day of their session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscope.session import work_dir
from marketscope.sources.raw import load
from marketscope.sources.store import committed_versions, write_version

#: Sketches of 2^14 buckets have a standard error of 0.8 %.
SKETCH_BITS = 14


def add_load_dates(sessions: DataFrame, dates: list[dt.date], store: str) -> None:
    """Summarise the sessions that arrived on ``dates`` and add the summaries to ``store``.

    Only rows of these dates are read. Adding a date again changes no result.
    """
    runs, day = [], dt.timedelta(1)
    for date in sorted(set(dates)):  # neighbouring dates make one range, which the scan can skip by
        if runs and runs[-1][1] == date:
            runs[-1][1] = date + day
        else:
            runs.append([date, date + day])
    arrived = F.lit(False)
    for first, after in runs:
        arrived = arrived | ((F.col("loaded_at") >= F.lit(str(first)).cast("timestamp_ntz"))
                             & (F.col("loaded_at") < F.lit(str(after)).cast("timestamp_ntz")))
    summaries = sessions.where(arrived).groupBy(F.to_date("loaded_at").alias("load_date"), "session_date", "region").agg(
        F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("users"))
    write_version(summaries, store)


def day_summaries(spark: SparkSession, store: str) -> DataFrame | None:
    """All stored summaries: load_date, session_date, region, users (sketch)."""
    parts = committed_versions(spark, store)
    return spark.read.parquet(*[f"{store}/{p}" for p in parts]) if parts else None


def period_users(summaries: DataFrame) -> DataFrame:
    """Users and days with sessions per week and month, for each region and for all together."""
    days = summaries.groupBy("session_date", "region").agg(F.hll_union_agg("users").alias("users"))
    periods = days.select("*", F.inline(F.array(*[
        F.struct(F.lit(p).alias("period"), F.to_date(F.date_trunc(p, "session_date")).alias("period_start")) for p in ("week", "month")])))
    measures = [F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"),
                F.count_distinct("session_date").cast("int").alias("days")]
    each = periods.groupBy("period", "period_start", "region").agg(*measures)
    together = periods.groupBy("period", "period_start").agg(*measures).withColumn("region", F.lit(None).cast("string"))
    return each.unionByName(together).select("period", "period_start", "region", "users", "days")


def usage_rollups(spark: SparkSession, raw_dir: str, store: str | None = None) -> DataFrame:
    """Summarise load dates that are new since the last run, and build all periods from the stored summaries."""
    store = store or work_dir(spark, "usage_rollups", raw_dir)
    sessions = load(spark, raw_dir, "app_sessions")
    stored = day_summaries(spark, store)
    dates = sessions.select(F.to_date("loaded_at").alias("load_date")).distinct()
    if stored is not None:
        dates = dates.join(stored.select("load_date").distinct(), "load_date", "left_anti")
    new = [r.load_date for r in dates.collect()]  # one row per calendar day
    if new or stored is None:
        add_load_dates(sessions, new, store)
    return period_users(day_summaries(spark, store))
