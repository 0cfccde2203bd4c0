"""Streaming jobs over app sessions: the curated sessions table and hourly
session counts with late deliveries counted apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscope.functions.columns import join_on_keys
from marketscope.operators.snapshots import latest_per_key
from marketscope.session import work_dir
from marketscope.sources.schemas import SCHEMAS
from marketscope.sources.store import read_path, write_version
from marketscope.streaming.upsert import (append_changes, latest_rows, maybe_compact, run_stream,
                                          stream_table, summed_rows)

SESSION_COLUMNS = SCHEMAS["app_sessions"].names
LATE_AFTER = "INTERVAL 3 DAYS"
WINDOW = "1 hour"


def curate_app_sessions_stream(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a stored table with the latest delivery of every session,
    updated from the raw sessions read as a stream."""
    out_dir = out_dir or work_dir(spark, "sessions_stream", raw_dir)
    log = f"{out_dir}/sessions"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        append_changes(spark, latest_per_key(batch, "session_id", "loaded_at"), log, batch_id)
        maybe_compact(spark, log, batch_id,
                      lambda: latest_rows(spark, log, "session_id", "loaded_at"))

    run_stream(stream_table(spark, raw_dir, "app_sessions", max_files_per_trigger), upsert,
               f"{out_dir}/_checkpoint")
    current = latest_rows(spark, log, "session_id", "loaded_at")
    if current is None:
        return spark.createDataFrame([], SCHEMAS["app_sessions"])
    return current.select(*SESSION_COLUMNS)


def _is_late() -> F.Column:
    return F.col("loaded_at") > F.col("session_start_ts") + F.expr(LATE_AFTER)


def _hour(col: str) -> F.Column:
    return F.window(col, WINDOW).start.cast("timestamp_ntz")


def window_totals(on_time: DataFrame, late: DataFrame | None) -> DataFrame:
    """Sessions and pages per region and hour from the latest on-time
    deliveries, with late rows per window beside them."""
    counted = on_time.groupBy("region", _hour("session_start_ts").alias("window_start")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("page_counter").cast("long").alias("pages"))
    keys = ["region", "window_start"]
    both = counted if late is None else join_on_keys(counted, late, keys, "full")
    late_col = F.col("late") if late is not None else F.lit(0)
    return both.select(
        *keys, F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions"),
        F.coalesce(F.col("pages"), F.lit(0)).cast("long").alias("pages"),
        F.coalesce(late_col, F.lit(0)).cast("long").alias("late"))


SESSION_FIELDS = ["session_id", "region", "session_start_ts", "page_counter", "loaded_at"]


def session_counts_stream(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly sessions and pages per region from a stream of deliveries.

    A delivery more than three days after its session started is late: it is
    not counted, only tallied per window. On-time deliveries are reduced to
    the latest per session_id, so a re-delivery replaces the earlier one.
    Window totals are stored after the stream has caught up.
    """
    out_dir = out_dir or work_dir(spark, "session_counts_stream", raw_dir)
    sessions_log, late_log = f"{out_dir}/on_time_sessions", f"{out_dir}/late_rows"
    keys = ["region", "window_start"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*SESSION_FIELDS)
        append_changes(spark, latest_per_key(rows.where(~_is_late()), "session_id", "loaded_at"),
                       sessions_log, batch_id)
        late = rows.where(_is_late()).groupBy(
            "region", _hour("session_start_ts").alias("window_start")).agg(
            F.count(F.lit(1)).alias("late"))
        append_changes(spark, late, late_log, batch_id)
        maybe_compact(spark, sessions_log, batch_id,
                      lambda: latest_rows(spark, sessions_log, "session_id", "loaded_at"))
        maybe_compact(spark, late_log, batch_id, lambda: summed_rows(spark, late_log, keys))

    run_stream(stream_table(spark, raw_dir, "app_sessions", max_files_per_trigger), apply,
               f"{out_dir}/_checkpoint")
    on_time = latest_rows(spark, sessions_log, "session_id", "loaded_at")
    if on_time is None:
        on_time = spark.createDataFrame([], SCHEMAS["app_sessions"]).select(*SESSION_FIELDS)
    totals = window_totals(on_time, summed_rows(spark, late_log, keys))
    path = write_version(totals, f"{out_dir}/window_totals")
    return read_path(spark, path).select("region", "window_start", "sessions", "pages", "late")
