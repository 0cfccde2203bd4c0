"""Streaming hourly revenue from item purchases, late arrivals counted apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscope.functions.columns import join_on_keys
from marketscope.operators.snapshots import latest_per_key
from marketscope.session import work_dir
from marketscope.sources.store import read_path, write_version
from marketscope.streaming.upsert import (append_changes, latest_rows, maybe_compact, run_stream,
                                          stream_table)

LATE_AFTER = "INTERVAL 1 DAY"
WINDOW = "1 hour"


def revenue_windows(counted: DataFrame, late: DataFrame | None) -> DataFrame:
    """Per hour of purchase: paid purchases, buyers and spend of on-time
    transactions, and distinct late transactions."""
    paid = counted.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("purchases"), F.count_distinct("player_id").alias("buyers"),
        F.sum("amount").alias("spent"))
    if late is not None:
        late_counts = late.groupBy("window_start").agg(F.count(F.lit(1)).alias("late"))
        paid = join_on_keys(paid, late_counts, ["window_start"], "full")
    late_col = F.col("late") if late is not None else F.lit(0)
    return paid.select("window_start",
                       F.coalesce(F.col("purchases"), F.lit(0)).cast("long").alias("purchases"),
                       F.coalesce(F.col("buyers"), F.lit(0)).cast("long").alias("buyers"),
                       F.coalesce(F.col("spent"), F.lit(0.0)).alias("spent"),
                       F.coalesce(late_col, F.lit(0)).cast("long").alias("late"))


def purchase_revenue_stream(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly paid purchases, buyers and spend from a stream of purchases.

    A purchase received more than a day after it was made is late and only
    tallied. Transactions are logged by transaction_id, so repeats and
    replayed batches count once. Window totals are stored after the stream
    has caught up.
    """
    out_dir = out_dir or work_dir(spark, "purchase_revenue_stream", raw_dir)
    counted_log, late_log = f"{out_dir}/counted", f"{out_dir}/late"

    def apply(batch: DataFrame, batch_id: int) -> None:
        late = F.col("received_at") > F.col("purchased_at") + F.expr(LATE_AFTER)
        rows = batch.select(
            "transaction_id", "player_id", "amount", "received_at",
            F.window("purchased_at", WINDOW).start.cast("timestamp_ntz").alias("window_start"),
            late.alias("_late"))
        on_time = rows.where(~F.col("_late") & (F.col("amount") > 0)).drop("_late")
        append_changes(spark, latest_per_key(on_time, "transaction_id", "received_at"),
                       counted_log, batch_id)
        append_changes(spark, latest_per_key(rows.where("_late").drop("_late"), "transaction_id",
                                             "received_at"), late_log, batch_id)
        for log in (counted_log, late_log):
            maybe_compact(spark, log, batch_id,
                          lambda log=log: latest_rows(spark, log, "transaction_id", "received_at"))

    run_stream(stream_table(spark, raw_dir, "game_purchases", max_files_per_trigger), apply,
               f"{out_dir}/_checkpoint")
    counted = latest_rows(spark, counted_log, "transaction_id", "received_at")
    if counted is None:
        counted = spark.createDataFrame(
            [], "transaction_id bigint, player_id bigint, amount double, "
                "received_at timestamp_ntz, window_start timestamp_ntz")
    late = latest_rows(spark, late_log, "transaction_id", "received_at")
    path = write_version(revenue_windows(counted, late), f"{out_dir}/window_totals")
    return read_path(spark, path).select("window_start", "purchases", "buyers", "spent", "late")
