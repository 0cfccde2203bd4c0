"""Reading, storing and querying tables: typed raw scans, BI marts,
parameterised ad hoc SQL and restartable merges of export batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscope.functions.columns import join_on_keys, share
from marketscope.operators.quantiles import median_of
from marketscope.operators.snapshots import latest_per_key
from marketscope.plans.realty import current_listings
from marketscope.session import work_dir
from marketscope.sources.raw import load
from marketscope.sources.store import read_path, read_version, write_mart, write_version
from marketscope.streaming.upsert import append_changes, latest_rows, maybe_compact, next_batch_id


def scan_listings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every raw listing row, repeats included, read with the declared
    schema; a file that does not match it fails the job."""
    return load(spark, raw_dir, "flat_ads", strict=True).select(
        "ad_id", "exported_at", "last_price", "total_area")


def store_listing_dates(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store listing ids, localities and publication dates as a mart
    partitioned by publication year, and return what a reader sees."""
    out_dir = out_dir or work_dir(spark, "listing_dates", raw_dir)
    rows = load(spark, raw_dir, "flat_ads").select(
        "ad_id", "locality_id", "first_day_exposition",
        F.year("first_day_exposition").alias("pub_year"))
    path = write_mart(rows.hint("rebalance", "pub_year"), out_dir, partition_by=["pub_year"])
    return read_path(spark, path).select("ad_id", "locality_id", "first_day_exposition",
                                         F.col("pub_year").cast("int"))


def ad_hoc(spark: SparkSession, sql: str, tables: dict[str, DataFrame],
           args: dict | None = None) -> DataFrame:
    """Run parameterised Spark SQL over the given tables.

    Each table is registered as a temporary view under its key; named
    parameters (``:name``) are bound from ``args`` by Spark, never pasted
    into the text.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or {})


# An example question: the listings of one zone published since a date.
LISTINGS_SINCE_SQL = """
SELECT rooms, ppm, closed
FROM listings
WHERE zone = :zone AND first_day_exposition >= :since
"""


def ad_hoc_query(spark: SparkSession, raw_dir: str, zone: str = "metropolis",
                 since: str = "2017-01-01") -> DataFrame:
    """Listings, median price per m² and share closed by rooms, for the current
    listings that a parameterised question selects. SQL's ``median`` would keep
    all prices of a group in one task, so the answer goes on to ``median_of``."""
    listings = current_listings(load(spark, raw_dir, "flat_ads"),
                                load(spark, raw_dir, "localities"), ["rooms"])
    chosen = ad_hoc(spark, LISTINGS_SINCE_SQL, {"listings": listings},
                    {"zone": zone, "since": dt.date.fromisoformat(since)})
    counts = chosen.groupBy("rooms").agg(F.count(F.lit(1)).alias("listings"), share(F.col("closed")).alias("share_closed"))
    return join_on_keys(counts, median_of(chosen, ["rooms"], "ppm", "median_ppm"), ["rooms"]).select(
        "rooms", "listings", "median_ppm", "share_closed")


UPSERT_COLUMNS = ["ad_id", "exported_at", "loaded_at", "last_price", "days_exposition"]


def upsert_listing_exports(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                           through: str | None = None) -> DataFrame:
    """Merge daily export batches (by calendar date of loaded_at) into the
    listings table, keeping each listing's newest snapshot.

    The listings table is a change log (see ``marketscope.streaming.upsert``):
    a run appends the newest row per ad_id of its pending batches and the
    table reads as the newest row per ad_id over the log, so a run writes
    only the new batches, never the whole table. A stored ledger records each
    applied batch date with its row count and a checksum of its rows; unchanged
    batches are skipped, so a restart resumes where the last commit ended and a
    repeat run writes nothing, while a date that received more rows since is
    merged again. The
    merge keeps the greatest exported_at per ad_id, which does not depend on
    the order or grouping of batches, so all pending batches up to
    ``through`` (default: all) go into one commit. The log version is
    committed before the ledger, so a stop between the two re-applies
    batches whose merge changes nothing.
    """
    out_dir = out_dir or work_dir(spark, "listing_upserts", raw_dir)
    table_root, ledger_root = f"{out_dir}/listings", f"{out_dir}/applied_batches"
    raw = load(spark, raw_dir, "flat_ads").select(
        *UPSERT_COLUMNS, F.to_date("loaded_at").alias("batch_date"))
    if through is not None:
        raw = raw.where(F.col("batch_date") <= F.lit(through).cast("date"))
    ledger = read_version(spark, ledger_root)
    content = F.sum(F.xxhash64(*UPSERT_COLUMNS) % (1 << 31)).alias("content")
    batches = raw.groupBy("batch_date").agg(F.count(F.lit(1)).alias("row_count"), content)
    known = ledger is not None and set(batches.columns) <= set(ledger.columns)
    new_dates = (batches.join(ledger, batches.columns, "left_anti") if known else batches).persist()
    pending = raw.join(new_dates.select("batch_date"), "batch_date", "left_semi").persist()
    try:
        if not new_dates.isEmpty():
            tag = next_batch_id(spark, table_root)
            changes = latest_per_key(pending.select(*UPSERT_COLUMNS), "ad_id", "exported_at")
            append_changes(spark, changes, table_root, tag)
            maybe_compact(spark, table_root, tag,
                          lambda: latest_rows(spark, table_root, "ad_id", "exported_at"))
            applied = new_dates
            if known:
                applied = applied.unionByName(ledger.join(new_dates, "batch_date", "left_anti"))
            write_version(applied, ledger_root)
    finally:
        pending.unpersist()
        new_dates.unpersist()
    return latest_rows(spark, table_root, "ad_id", "exported_at").select(*UPSERT_COLUMNS)
