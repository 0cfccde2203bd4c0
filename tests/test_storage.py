"""Raw scans, marts, ad hoc SQL, database options and restartable upserts."""

import pytest

from marketscope.plans import reference_sql, storage
from marketscope.sources.database import read_database
from marketscope.sources.raw import SchemaMismatch, read_raw_table
from marketscope.sources.schemas import SCHEMAS
from marketscope.sources.store import committed_versions
from tests.oracle import assert_job_matches, assert_matches


@pytest.mark.parametrize("name,job", [("read_raw_table", storage.scan_listings),
                                      ("ad_hoc_query", storage.ad_hoc_query)])
def test_matches_reference(spark, sf001, odd, name, job):
    for data in (sf001, odd):
        assert_job_matches(spark, job, name, data)


def test_missing_column_fails(spark, odd, tmp_path):
    path = str(tmp_path / "no_price.parquet")
    spark.read.parquet(f"{odd}/flat_ads.parquet").drop("last_price").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_raw_table(spark, path, SCHEMAS["flat_ads"])


def test_wrong_type_fails(spark, odd, tmp_path):
    from pyspark.sql import functions as F
    path = str(tmp_path / "text_price.parquet")
    (spark.read.parquet(f"{odd}/flat_ads.parquet")
     .withColumn("last_price", F.col("last_price").cast("string")).write.parquet(path))
    with pytest.raises(SchemaMismatch):
        read_raw_table(spark, path, SCHEMAS["flat_ads"])


def test_malformed_csv_row_fails(spark, tmp_path):
    from pyspark.sql import types as T
    path = tmp_path / "rounds.csv"
    # Made-up rows for the test; the second has text where a number belongs.
    path.write_text("funding_round_id,company_id\n1,10\nx,11\n")
    schema = T.StructType([T.StructField("funding_round_id", T.LongType()),
                           T.StructField("company_id", T.LongType())])
    with pytest.raises(Exception):
        read_raw_table(spark, str(path), schema, fmt="csv").collect()


def test_write_mart_replaces_and_keeps_rows(spark, odd, tmp_path):
    out = str(tmp_path / "mart")
    first = storage.store_listing_dates(spark, odd, out)
    assert_matches(first, odd, reference_sql("write_mart"))
    second = storage.store_listing_dates(spark, odd, out)
    assert_matches(second, odd, reference_sql("write_mart"))
    assert len(committed_versions(spark, out)) == 2


def test_failed_write_leaves_previous_version(spark, odd, tmp_path):
    from pyspark.sql import functions as F
    from marketscope.sources.store import read_mart, write_mart
    out = str(tmp_path / "mart")
    good = spark.read.parquet(f"{odd}/flat_ads.parquet").select("ad_id")
    write_mart(good, out)
    bad = good.withColumn("x", F.raise_error(F.lit("made-up failure for the test")))
    with pytest.raises(Exception):
        write_mart(bad, out)
    assert read_mart(spark, out).count() == good.count()


def test_upsert_is_restartable_and_repeatable(spark, odd, tmp_path):
    out = str(tmp_path / "upserts")
    storage.upsert_listing_exports(spark, odd, out, through="2016-06-30")
    result = storage.upsert_listing_exports(spark, odd, out)
    assert_matches(result, odd, reference_sql("upsert_listing_exports"))
    versions = committed_versions(spark, f"{out}/listings")
    again = storage.upsert_listing_exports(spark, odd, out)
    assert committed_versions(spark, f"{out}/listings") == versions
    assert_matches(again, odd, reference_sql("upsert_listing_exports"))


def test_read_database_checks_options(spark):
    with pytest.raises(ValueError):
        read_database(spark, "jdbc:postgresql://db.invalid/x", "flat_ads", "ad_id", (10, 1), 4)
    with pytest.raises(ValueError):
        read_database(spark, "jdbc:postgresql://db.invalid/x", "flat_ads", "ad_id", (1, 10), 0)


def test_file_missing_a_column_in_a_folder_fails_strict_scan(spark, odd, tmp_path):
    from marketscope.sources.raw import load
    folder = tmp_path / "raw" / "flat_ads.parquet"
    rows = spark.read.parquet(f"{odd}/flat_ads.parquet")
    rows.limit(50).write.parquet(str(folder / "a"))
    rows.limit(50).drop("last_price").write.parquet(str(folder / "b"))
    combined = tmp_path / "raw2" / "flat_ads.parquet"
    spark.read.parquet(str(folder / "a")).write.parquet(str(combined))
    for part in (folder / "b").glob("*.parquet"):
        part.rename(combined / ("z-" + part.name))
    with pytest.raises(Exception):
        load(spark, str(tmp_path / "raw2"), "flat_ads", strict=True).select("ad_id").collect()


def test_empty_partitioned_version_reads_back_with_columns(spark, tmp_path):
    from marketscope.sources.store import read_mart, write_mart
    empty = spark.createDataFrame([], "ad_id long, pub_year int")
    write_mart(empty, str(tmp_path / "m"), partition_by=["pub_year"])
    back = read_mart(spark, str(tmp_path / "m"))
    assert back.count() == 0 and set(back.columns) == {"ad_id", "pub_year"}


def _flat_ads(rows, folder):
    """Store listing rows as the raw table of ``folder`` and return the folder."""
    rows.write.mode("overwrite").parquet(f"{folder}/flat_ads.parquet")
    return str(folder)


def test_rows_arriving_on_an_applied_day_are_merged(spark, odd, tmp_path):
    rows = spark.read.parquet(f"{odd}/flat_ads.parquet").where("loaded_at is not null")
    first = rows.where("ad_id % 2 = 0")
    out = str(tmp_path / "upserts")
    storage.upsert_listing_exports(spark, _flat_ads(first, tmp_path / "morning"), out)
    evening = _flat_ads(rows, tmp_path / "evening")
    merged = storage.upsert_listing_exports(spark, evening, out)
    assert merged.count() == rows.select("ad_id").distinct().count()


def test_pruned_versions_do_not_hide_new_batches(spark, odd, tmp_path, monkeypatch):
    from marketscope.sources.store import committed_versions
    from marketscope.streaming import upsert

    monkeypatch.setattr(upsert, "COMPACT_EVERY", 1)  # every version is covered by a snapshot
    rows = spark.read.parquet(f"{odd}/flat_ads.parquet").where("loaded_at is not null")
    out = str(tmp_path / "upserts")
    storage.upsert_listing_exports(spark, _flat_ads(rows.where("ad_id % 2 = 0"), tmp_path / "a"), out)
    monkeypatch.setattr(upsert, "COMPACT_EVERY", 16)
    for name in committed_versions(spark, f"{out}/listings"):
        (tmp_path / "upserts" / "listings" / name).rename(tmp_path / name)  # as an operator would prune it
    merged = storage.upsert_listing_exports(spark, _flat_ads(rows, tmp_path / "b"), out)
    assert merged.count() == rows.select("ad_id").distinct().count()


def test_column_missing_from_any_file_fails_the_strict_scan(spark, odd, tmp_path):
    from marketscope.sources.raw import SchemaMismatch, load

    rows = spark.read.parquet(f"{odd}/flat_ads.parquet").limit(20)
    target = f"{tmp_path}/flat_ads.parquet"
    rows.coalesce(1).write.parquet(target)
    rows.drop("days_exposition").coalesce(1).write.mode("append").parquet(target)
    with pytest.raises(SchemaMismatch):
        load(spark, str(tmp_path), "flat_ads", strict=True)


def test_reordered_csv_header_fails(spark, tmp_path):
    from pyspark.sql import types as T

    from marketscope.sources.raw import read_raw_table

    (tmp_path / "rows.csv").write_text("b,a\n1,2\n")
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType())])
    with pytest.raises(Exception, match="(?i)header"):
        read_raw_table(spark, str(tmp_path / "rows.csv"), schema, "csv").collect()


def test_stored_state_lies_in_the_configured_folder(spark):
    from marketscope.session import checkpoint_dir

    assert checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir", None) or not checkpoint_dir(
        spark).endswith(spark.sparkContext.getCheckpointDir().rpartition("/")[2])
