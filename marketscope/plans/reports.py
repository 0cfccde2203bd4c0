"""Whole studies from raw exports to stored marts, one entry point each.

Every report reads the raw tables with their declared schemas, stores its
clean tables and marts as new versions under an output folder (replacing
the earlier version atomically for readers) and returns its headline table
as stored. Rerunning on unchanged input stores the same rows again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscope.plans import experiments, game, realty, startups, venues
from marketscope.session import work_dir
from marketscope.sources.raw import load
from marketscope.sources.store import read_path, write_version


def _store(df: DataFrame, root: str, partition_by=()) -> str:
    return write_version(df, root, partition_by=partition_by)


def realty_market_report(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean listings, segment, peak and cube marts; returns the segment ranking.

    The raw exports are reduced to current snapshots once: the curated table
    (valid rows, invalid ones in quarantine) is stored, and every mart is
    computed from the stored table rather than from the raw exports again.
    """
    out_dir = out_dir or work_dir(spark, "realty_market_report", raw_dir)
    curated = realty.curated_listings(load(spark, raw_dir, "flat_ads", strict=True),
                                      load(spark, raw_dir, "localities", strict=True))
    paths = realty.store_curated_listings(curated, f"{out_dir}/curated")
    cur = realty.read_curated_listings(spark, paths).withColumnRenamed("price_per_m2", "ppm")
    segments_path = _store(realty.segment_measures(cur, realty.SEGMENT),
                           f"{out_dir}/listing_segments")
    _store(realty.peaks(cur), f"{out_dir}/peak_periods")
    mart = realty.cube_measures(cur.withColumn("pub_year", F.year("first_day_exposition")))
    realty.store_market_mart(mart, f"{out_dir}/market_mart")
    ranked = realty.rank_attractiveness(read_path(spark, segments_path),
                                        realty.MIN_SEGMENT_LISTINGS).select(
        "zone", "rooms", "listings", "s_volume", "s_closed", "s_speed", "score",
        F.col("position").cast("int"))
    return read_path(spark, _store(ranked, f"{out_dir}/rank_segments"))


def startup_screening_report(spark: SparkSession, raw_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Clean rounds, funding profile, trend and exit marts; returns the shortlist."""
    out_dir = out_dir or work_dir(spark, "startup_screening_report", raw_dir)
    companies = load(spark, raw_dir, "companies", strict=True)
    # Rounds are deduplicated once for all marts (lost blocks are recomputed).
    rounds = (startups.distinct_rounds(load(spark, raw_dir, "company_rounds", strict=True))
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        startups.store_clean_rounds(startups.clean_rounds(rounds, companies),
                                    f"{out_dir}/clean_rounds")
        _store(startups.funding_profiles(companies, rounds), f"{out_dir}/funding_profile")
        _store(startups.trend(companies, rounds), f"{out_dir}/funding_trend")
        _store(startups.exit_outcomes(spark, raw_dir), f"{out_dir}/exit_outcomes")
        deals = load(spark, raw_dir, "company_deals", strict=True)
        shortlist_path = _store(startups.shortlist(companies, rounds, deals),
                                f"{out_dir}/shortlist")
    finally:
        rounds.unpersist()
    return read_path(spark, shortlist_path)


def venue_market_report(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean venues, mix, bill, seating and opportunity marts; returns the top 15."""
    out_dir = out_dir or work_dir(spark, "venue_market_report", raw_dir)
    raw = load(spark, raw_dir, "eateries", strict=True)
    _store(venues.clean_venues(raw), f"{out_dir}/clean_venues")
    _store(venues.mix(raw), f"{out_dir}/venue_mix")
    _store(venues.bills(raw), f"{out_dir}/average_bill")
    _store(venues.seating(raw), f"{out_dir}/seating_capacity")
    _store(venues.opportunities(raw), f"{out_dir}/opening_opportunities")
    return read_path(spark, _store(venues.best_venues(raw), f"{out_dir}/top_venues"))


def game_monetisation_report(spark: SparkSession, raw_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Curated purchases (unknown players and negative amounts quarantined),
    payer and activity marts; returns the attribute tests."""
    out_dir = out_dir or work_dir(spark, "game_monetisation_report", raw_dir)
    gamers = load(spark, raw_dir, "gamers", strict=True)
    known_path, unknown_path = game.store_curated_purchases(
        gamers, load(spark, raw_dir, "game_purchases", strict=True), f"{out_dir}/curated")
    # The marts read the stored, deduplicated purchases, not the raw rows.
    known = read_path(spark, known_path).select(*game.CURATED_COLUMNS)
    every = known.unionByName(read_path(spark, unknown_path).select(*game.CURATED_COLUMNS))
    spend = game.player_spend(known)
    _store(game.payer_shares(gamers, spend, ["race_name"]), f"{out_dir}/payer_share_by_race")
    _store(game.payer_shares(gamers, spend, ["class_name"]), f"{out_dir}/payer_share_by_class")
    _store(game.activity(gamers, known), f"{out_dir}/purchase_activity")
    _store(game.popularity(every), f"{out_dir}/item_popularity")
    effects = game.chi_square_effects(gamers, list(game.ATTRIBUTES), "payer")
    return read_path(spark, _store(effects, f"{out_dir}/attribute_effects"))


def ab_test_design(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sample size per region, with stored time-to-fill and power tables.

    The table of users is kept while the two marts that share it are written:
    Spark uses it wherever a mart asks for the same ``user_histories``.
    """
    out_dir = out_dir or work_dir(spark, "ab_test_design", raw_dir)
    sessions = _latest_sessions(spark, raw_dir, experiments.HISTORY_COLUMNS)
    users = experiments.user_histories(sessions).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = read_path(spark, _store(experiments.sizes(sessions), f"{out_dir}/sample_size"))
        _store(experiments.fill_days(sessions, sizes), f"{out_dir}/experiment_duration")
    finally:
        users.unpersist()
        sessions.unpersist()
    _store(experiments.power_rows(sizes), f"{out_dir}/power_table")
    return sizes


def _latest_sessions(spark: SparkSession, raw_dir: str, columns: list[str]) -> DataFrame:
    """Latest delivery of every session with the named columns, kept (memory,
    then local disk) so that the deliveries are reduced once per report; lost
    blocks are recomputed from the raw table."""
    return (experiments.latest_sessions(load(spark, raw_dir, "app_sessions", strict=True), columns, whole=True)
            .drop("loaded_at").persist(StorageLevel.MEMORY_AND_DISK))


VERDICT_COLUMNS = ("test_name", "n_a", "n_b", "p_a", "p_b", "lift_abs", "lift_rel", "z",
                   "p_value", "ci_low", "ci_high", "significant")


def ab_test_readout(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean membership, units, split checks, Welch test and daily curves;
    returns the engagement verdict per test, stored with its sample-ratio flag.

    The unit table is stored once and both tests read it back. The latest
    sessions and two reduced tables are kept while the marts that share them
    are written: Spark uses the latter wherever a mart asks for the same
    ``enrolments`` or ``member_days``.
    """
    out_dir = out_dir or work_dir(spark, "ab_test_readout", raw_dir)
    members_raw = load(spark, raw_dir, "ab_members", strict=True)
    enrolled = experiments.enrolments(members_raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        members_path = _store(experiments.clean_members(members_raw), f"{out_dir}/members")
        _store(experiments.users_in_both_arms(members_raw), f"{out_dir}/members_both_arms")
        checks_path = _store(experiments.split_check(members_raw), f"{out_dir}/split_checks")
    finally:
        enrolled.unpersist()
    members = read_path(spark, members_path)
    sessions = _latest_sessions(spark, raw_dir, experiments.UNIT_COLUMNS)
    days = experiments.member_days(members, sessions).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        units_path = _store(experiments.units(members, sessions), f"{out_dir}/unit_metrics")
        _store(experiments.daily_curves(members, sessions), f"{out_dir}/metric_over_time")
    finally:
        days.unpersist()
        sessions.unpersist()
    units = read_path(spark, units_path)
    _store(experiments.welch_test(units), f"{out_dir}/compare_means")
    verdict = experiments.proportions_test(units).join(
        read_path(spark, checks_path).select("test_name", "srm"), "test_name", "left")
    stored = read_path(spark, _store(verdict, f"{out_dir}/verdicts"))
    return stored.select(*VERDICT_COLUMNS)
