"""Online game monetisation: who pays, what player and character attributes
go with paying, and how actively players buy items.

Purchases are item purchases paid in in-game currency; ``payer`` on the
player marks players who bought that currency for real money. Raw purchases
carry exact repeats, zero and negative amounts and purchases of unknown
players, so every job first reduces them to distinct transactions.
"""

from __future__ import annotations


from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketscope.functions.columns import join_on_keys, ratio, seconds_between, with_totals
from marketscope.functions.models import fit_logistic, flags, vector
from marketscope.functions.stats import chi2_sf_udf
from marketscope.operators.lifetime import expected_purchases, fit_lifetimes
from marketscope.operators.quantiles import group_quantiles, median_of
from marketscope.operators.ranking import value_ranks
from marketscope.operators.snapshots import distinct_by_key
from marketscope.session import work_dir
from marketscope.sources.raw import load
from marketscope.sources.store import read_path, write_version

# Attributes tested for association with paying.
ATTRIBUTES = ("race_name", "class_name", "gender", "server")
# Age is taken on this date; bands are [low, high) in whole years.
AGE_ON = (2025, 1, 1)
AGE_BANDS = (("<18", 18), ("18-24", 25), ("25-34", 35), ("35-44", 45))
TOP_SHARES = (0.01, 0.1, 0.2)
LATE_AFTER_SECONDS = 24 * 3600
TIERS = 3
DRIVER_PENALTY = 1e-5  # keeps the effects of redundant indicators finite
# Cohort spending is measured over a player's first 30, 60 and 90 days.
COHORT_HORIZONS = (30, 60, 90)
VALUE_DAYS = 90
VALUE_PENALTY = 1e-4  # keeps the model's parameters finite where the data hardly tell them

PURCHASE_COLUMNS = ["player_id", "purchased_at", "received_at", "item_code", "amount"]


# ---------------------------------------------------------------- building blocks

def distinct_purchases(game_purchases: DataFrame) -> DataFrame:
    """One row per transaction_id (rows sharing one are exact copies)."""
    return distinct_by_key(game_purchases, "transaction_id", ["transaction_id", *PURCHASE_COLUMNS])


def known_player_purchases(purchases: DataFrame, gamers: DataFrame) -> DataFrame:
    """Purchases by players present in the player table."""
    return purchases.join(gamers.select("player_id"), "player_id", "left_semi")


def player_spend(purchases: DataFrame) -> DataFrame:
    """Per player: paid purchases, their total amount and free purchases."""
    return purchases.groupBy("player_id").agg(
        F.count_if(F.col("amount") > 0).alias("paid"),
        F.sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("spent"),
        F.count_if(F.col("amount") == 0).alias("free"))


def payer_shares(gamers: DataFrame, spend: DataFrame, by: list[str]) -> DataFrame:
    """Players, payers, payer share, buyers and spending per group of ``by``.
    ``spend`` may hold unknown players; only those in ``gamers`` count."""
    players = gamers.select("player_id", "payer", *by).join(spend, "player_id", "left")
    return players.groupBy(*by).agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(F.col("payer") == 1).alias("payers"),
        F.count_if(F.col("paid") > 0).alias("buyers"),
        F.coalesce(F.sum("spent"), F.lit(0.0)).alias("_spent"),
    ).select(*by, "players", "payers", ratio("payers", "players").alias("payer_share"),
             "buyers", ratio("_spent", "players").alias("spend_per_player"),
             ratio("_spent", "buyers").alias("spend_per_buyer"))


def age_band(birth_date: F.Column) -> F.Column:
    """Age band in whole years on the reference date; null without a birth date."""
    year, month, day = AGE_ON
    before_birthday = (F.month(birth_date) > month) | (
        (F.month(birth_date) == month) & (F.dayofmonth(birth_date) > day))
    age = F.lit(year) - F.year(birth_date) - F.when(before_birthday, 1).otherwise(0)
    band = F.when(birth_date.isNull(), F.lit(None).cast("string"))
    for label, upper in AGE_BANDS:
        band = band.when(age < upper, F.lit(label))
    return band.otherwise(F.lit("45+"))


def chi_square_effects(players: DataFrame, attributes: list[str], outcome: str) -> DataFrame:
    """Pearson chi-square of each attribute against a two-valued outcome, with
    Cramér's V, over the players whose attribute is known.

    The contingency cells come from one aggregation over the players unpivoted
    to (attribute, value, outcome); margins are window sums over the cells.
    chi2 = N * (sum(O^2 / (row total * column total)) - 1), which stays right
    when empty cells are absent.
    """
    long = players.select(outcome, F.inline(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value"))
        for a in attributes]))).where(F.col("value").isNotNull())
    cells = long.groupBy("attribute", "value", outcome).agg(F.count(F.lit(1)).alias("o"))
    by_attr = Window.partitionBy("attribute")
    row_total = F.sum("o").over(Window.partitionBy("attribute", "value"))
    col_total = F.sum("o").over(Window.partitionBy("attribute", outcome))
    cells = cells.select("attribute", "value", "o",
                         F.sum("o").over(by_attr).alias("n"),
                         (F.col("o") * F.col("o") / (row_total * col_total)).alias("term"))
    stats = cells.groupBy("attribute").agg(
        F.first("n").alias("n"), F.count_distinct("value").cast("int").alias("levels"),
        F.sum("term").alias("_s"))
    chi2 = F.col("n") * (F.col("_s") - 1)
    k = 2
    dof = ((F.col("levels") - 1) * (k - 1)).cast("int")
    dim = F.least(F.col("levels") - 1, F.lit(k - 1))
    return stats.select(
        "attribute", "n", "levels", chi2.alias("chi2"), dof.alias("dof"),
        F.when(dof > 0, chi2_sf_udf(chi2, dof.cast("double"))).alias("p_value"),
        F.when(dim > 0, F.sqrt(F.try_divide(chi2, F.col("n") * dim))).alias("cramers_v"))


def _load_purchases(spark: SparkSession, raw_dir: str, known_only: bool = True):
    gamers = load(spark, raw_dir, "gamers")
    purchases = distinct_purchases(load(spark, raw_dir, "game_purchases"))
    if known_only:
        purchases = known_player_purchases(purchases, gamers)
    return gamers, purchases


# ---------------------------------------------------------------- jobs

def payer_share_by_race(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per character race: players, payers, payer share, buyers and item
    spending per player and per buyer."""
    gamers, purchases = _load_purchases(spark, raw_dir, known_only=False)
    return payer_shares(gamers, player_spend(purchases), ["race_name"])


def payer_share_by_class(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The same payer and spending measures per character class."""
    gamers, purchases = _load_purchases(spark, raw_dir, known_only=False)
    return payer_shares(gamers, player_spend(purchases), ["class_name"])


def payer_share_by_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payer share and spending per server, gender and age band."""
    gamers, purchases = _load_purchases(spark, raw_dir, known_only=False)
    gamers = gamers.withColumn("age_band", age_band(F.col("birth_date")))
    out = payer_shares(gamers, player_spend(purchases), ["server", "gender", "age_band"])
    return out.select("server", "gender", "age_band", "players", "payers", "payer_share",
                      "buyers", "spend_per_buyer")


def attribute_effects(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Chi-square test and Cramér's V of each player attribute against paying."""
    return chi_square_effects(load(spark, raw_dir, "gamers"), list(ATTRIBUTES), "payer")


def purchase_activity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per race and payer flag: buyer share, paid purchases and spend per
    buyer, mean and median paid amount, and share of free purchases."""
    gamers, purchases = _load_purchases(spark, raw_dir, known_only=False)
    return activity(gamers, purchases)


def activity(gamers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Purchase activity per race and payer flag from distinct purchases (see
    ``purchase_activity``); those of unknown players do not count. Purchases are
    summed per player before the join, and only the median needs single ones."""
    by = ["race_name", "payer"]
    spend = player_spend(purchases)
    players = gamers.select("player_id", *by).join(spend, "player_id", "left")
    groups = players.groupBy(*by).agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(F.col("paid") > 0).alias("_buyers"),
        F.coalesce(F.sum("paid"), F.lit(0)).alias("_paid"),
        F.coalesce(F.sum("free"), F.lit(0)).alias("_free"),
        F.sum("spent").alias("_spent"))
    paid_rows = (purchases.where(F.col("amount") > 0).select("player_id", "amount")
                 .join(gamers.select("player_id", *by), "player_id"))
    out = join_on_keys(groups, median_of(paid_rows, by, "amount", "median_amount"), by)
    return out.select(
        "race_name", "payer", "players", ratio("_buyers", "players").alias("buyer_share"),
        ratio("_paid", "_buyers").alias("purchases_per_buyer"),
        ratio("_spent", "_buyers").alias("spend_per_buyer"), ratio("_spent", "_paid").alias("mean_amount"), "median_amount",
        ratio(F.col("_free"), F.col("_paid") + F.col("_free")).alias("free_share"))


def purchase_frequency(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per buyer: paid purchases, mean days between them and a tercile tier
    (1 = most frequent) from the 1/3 and 2/3 quantiles of the gaps."""
    purchases = distinct_purchases(load(spark, raw_dir, "game_purchases")).where(
        F.col("amount") > 0)
    buyers = purchases.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.min("purchased_at").alias("_t0"),
        F.max("purchased_at").alias("_t1"))
    buyers = buyers.withColumn("mean_gap_days", F.when(
        F.col("purchases") > 1,
        seconds_between("_t0", "_t1").cast("double") / 86_400 / (F.col("purchases") - 1)))
    cuts = group_quantiles(buyers, [], "mean_gap_days",
                           {f"_c{i}": i / TIERS for i in range(1, TIERS)})
    out = with_totals(buyers, cuts)
    tier = F.when(F.col("mean_gap_days").isNull(), F.lit(None).cast("int"))
    for i in range(1, TIERS):
        tier = tier.when(F.col("mean_gap_days") <= F.col(f"_c{i}"), F.lit(i))
    return out.select("player_id", "purchases", "mean_gap_days",
                      tier.otherwise(F.lit(TIERS)).cast("int").alias("tier"))


def item_popularity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per item: paid sales, share of sales, distinct buyers, share of all
    buyers and revenue."""
    return popularity(distinct_purchases(load(spark, raw_dir, "game_purchases")))


def popularity(purchases: DataFrame) -> DataFrame:
    """Item popularity from distinct purchases (see ``item_popularity``)."""
    paid = purchases.where(F.col("amount") > 0)
    items = paid.groupBy("item_code").agg(
        F.count(F.lit(1)).alias("sales"), F.count_distinct("player_id").alias("buyers"),
        F.sum("amount").alias("revenue"))
    totals = paid.agg(F.count(F.lit(1)).alias("_sales"),
                      F.count_distinct("player_id").alias("_buyers"))
    return with_totals(items, totals).select(
        "item_code", "sales", ratio("sales", "_sales").alias("sales_share"), "buyers",
        ratio("buyers", "_buyers").alias("buyer_share"), "revenue")


def daily_purchases(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per purchase date: paid purchases, buyers, currency spent and the share
    that arrived more than a day late."""
    paid = distinct_purchases(load(spark, raw_dir, "game_purchases")).where(
        F.col("amount") > 0)
    late = seconds_between("purchased_at", "received_at") > LATE_AFTER_SECONDS
    return paid.groupBy(F.to_date("purchased_at").alias("purchase_date")).agg(
        F.count(F.lit(1)).alias("purchases"), F.count_distinct("player_id").alias("buyers"),
        F.sum("amount").alias("spent"),
        ratio(F.count_if(late), F.count(F.lit(1))).alias("late_share"))


def purchase_hours(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per weekday (1 = Monday) and hour of purchase: paid purchases, distinct
    buyers, currency spent and the cell's share of all paid purchases, to see
    when players buy."""
    paid = distinct_purchases(load(spark, raw_dir, "game_purchases")).where(
        F.col("amount") > 0)
    cells = paid.groupBy(
        (F.weekday("purchased_at") + 1).cast("int").alias("weekday"),
        F.hour("purchased_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("purchases"), F.count_distinct("player_id").alias("buyers"),
        F.sum("amount").alias("spent"))
    total = paid.agg(F.count(F.lit(1)).alias("_all"))
    return with_totals(cells, total).select(
        "weekday", "hour", "purchases", "buyers", "spent",
        ratio("purchases", "_all").alias("purchase_share"))


def spend_concentration(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of item spending made by the top 1%, 10% and 20% of buyers.

    The top k buyers' spend is Σ spend · clamp(k - before, 0, count) over the
    distinct spend values, where ``before`` counts buyers with a larger spend;
    ties at the cut share one spend value, so the order among them does not
    change the sum. No step sorts all buyers in one task.
    """
    paid = distinct_purchases(load(spark, raw_dir, "game_purchases")).where(
        F.col("amount") > 0)
    spend = paid.groupBy("player_id").agg(F.sum("amount").alias("spend"))
    ranks = value_ranks(spend, "spend", ascending=False)
    value = -F.col("_prv")
    parts = []
    for s in TOP_SHARES:
        k = F.ceil(F.lit(s) * F.col("_total"))
        take = F.least(F.greatest(k - F.col("_before"), F.lit(0)), F.col("_c"))
        parts.append(F.sum(value * take).alias(f"_top{len(parts)}"))
    sums = ranks.agg(F.first("_total").alias("buyers"), F.sum(value * F.col("_c")).alias("_all"),
                     *parts)
    rows = [F.struct(F.lit(s).alias("top_share"),
                     F.ceil(F.lit(s) * F.col("buyers")).cast("long").alias("buyers_in_top"),
                     ratio(f"_top{i}", "_all").alias("spend_share"))
            for i, s in enumerate(TOP_SHARES)]
    return sums.select(F.inline(F.array(*rows)))


def cohort_spend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per registration month: players and their paid item spending over their
    first 30, 60 and 90 days, to compare the monetisation of cohorts."""
    gamers, purchases = _load_purchases(spark, raw_dir, known_only=False)
    return cohort_spending(gamers, purchases, COHORT_HORIZONS)


def cohort_spending(gamers: DataFrame, purchases: DataFrame,
                    horizons: tuple[int, ...] = COHORT_HORIZONS) -> DataFrame:
    """Cohort spending from players and distinct purchases (see ``cohort_spend``).

    Day 0 is the registration date; a purchase counts for horizon h when it
    falls on days 0 .. h-1. The data ends on the date of the newest purchase,
    so for each horizon only players whose first h days all lie within the data
    are counted (``players_<h>d``), and buyers and spend are taken over those
    players alone; a young cohort is not understated by days not yet seen.

    Paid purchases are first summed per player and day (combined on the map
    side), so however many purchases one player makes, the join with the
    players carries at most one row per day of that player. When the join is a
    sort-merge join on player_id the per-player sums reuse its partitioning;
    the per-cohort sums combine partially before their shuffle.
    """
    end = purchases.agg(F.to_date(F.max("purchased_at")).alias("_end"))
    daily = (purchases.where(F.col("amount") > 0)
             .groupBy("player_id", F.to_date("purchased_at").alias("_day"))
             .agg(F.sum("amount").alias("_amount")))
    registered = gamers.select("player_id", F.to_date("registered_at").alias("_reg"))
    day = F.datediff("_day", "_reg")
    per_player = daily.join(registered, "player_id").groupBy("player_id", "_reg").agg(
        *[F.sum(F.when((day >= 0) & (day < h), F.col("_amount"))).alias(f"_s{h}")
          for h in horizons])

    def observed(h: int) -> F.Column:
        return F.date_add("_reg", h - 1) <= F.col("_end")

    cohort = F.trunc("_reg", "month").alias("cohort_month")
    buyers = with_totals(per_player, end).groupBy(cohort).agg(
        *[F.count_if(observed(h) & (F.col(f"_s{h}") > 0)).alias(f"buyers_{h}d") for h in horizons],
        *[F.sum(F.when(observed(h), F.col(f"_s{h}"))).alias(f"_spent{h}") for h in horizons])
    players = with_totals(registered, end).groupBy(cohort).agg(
        F.count(F.lit(1)).alias("players"),
        *[F.count_if(observed(h)).alias(f"players_{h}d") for h in horizons])
    out = players.join(buyers, "cohort_month", "left")
    cols = ["cohort_month", "players"]
    for h in horizons:
        spent = F.coalesce(F.col(f"_spent{h}"), F.lit(0.0))
        cols += [f"players_{h}d",
                 F.coalesce(F.col(f"buyers_{h}d"), F.lit(0)).alias(f"buyers_{h}d"),
                 F.when(F.col(f"players_{h}d") > 0, spent).alias(f"spent_{h}d"),
                 ratio(spent, f"players_{h}d").alias(f"spend_per_player_{h}d")]
    return out.select(*cols)


CURATED_COLUMNS = ("transaction_id", "player_id", "purchased_at", "item_code", "amount", "paid",
                   "delay_seconds")


def curated_purchases(purchases: DataFrame) -> DataFrame:
    """Purchases with the paid flag and arrival delay in whole seconds."""
    delay = F.floor(seconds_between("purchased_at", "received_at"))
    return purchases.select("transaction_id", "player_id", "purchased_at", "item_code", "amount",
                            (F.col("amount") > 0).alias("paid"),
                            delay.cast("long").alias("delay_seconds"))


def store_curated_purchases(gamers: DataFrame, game_purchases: DataFrame,
                            out_dir: str) -> tuple[str, str]:
    """Store distinct purchases of known players partitioned by purchase date;
    purchases of unknown players and negative amounts go to quarantine.

    Negative amounts are copied from the stored purchases (a scan with the
    amount filter pushed down) instead of deduplicating the raw rows again.
    """
    ids = gamers.select("player_id", F.lit(True).alias("_known"))
    # One deduplication and one join feed both writes (player ids are unique).
    flagged = (distinct_purchases(game_purchases).join(ids, "player_id", "left")
               .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        known = curated_purchases(flagged.where(F.col("_known").isNotNull()))
        unknown = curated_purchases(flagged.where(F.col("_known").isNull()))
        path = write_version(known.withColumn("purchase_date", F.to_date("purchased_at"))
                             .hint("rebalance", "purchase_date"),
                             f"{out_dir}/purchases", partition_by=["purchase_date"])
        unknown_path = write_version(unknown, f"{out_dir}/quarantine_unknown_players")
    finally:
        flagged.unpersist()
    stored = read_path(gamers.sparkSession, path).select(*CURATED_COLUMNS)
    write_version(stored.where(F.col("amount") < 0), f"{out_dir}/quarantine_negative_amounts")
    return path, unknown_path


def curate_game_purchases(spark: SparkSession, raw_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Deduplicate purchases, keep known players, flag non-paid ones and store."""
    out_dir = out_dir or work_dir(spark, "curated_purchases", raw_dir)
    path, _ = store_curated_purchases(load(spark, raw_dir, "gamers"),
                                      load(spark, raw_dir, "game_purchases"), out_dir)
    return read_path(spark, path).select(*CURATED_COLUMNS)


def affinity(purchases: DataFrame, min_buyers: int = 5) -> DataFrame:
    """Pairs of items that at least ``min_buyers`` players both bought, and how
    much more often than by chance."""
    bought = purchases.where("amount > 0").select("player_id", "item_code").distinct()
    buyers = bought.groupBy("item_code").agg(F.count("*").alias("buyers"))
    players = bought.agg(F.count_distinct("player_id").alias("_players"))
    # An item with fewer buyers is in no pair; a player brings each item once.
    common = bought.join(buyers.where(F.col("buyers") >= min_buyers), "item_code")
    a, b = (common.select("player_id", F.col("item_code").alias(f"item_{x}"), F.col("buyers").alias(f"buyers_{x}")) for x in "ab")
    pairs = (a.join(b, "player_id").where("item_a < item_b").groupBy("item_a", "item_b", "buyers_a", "buyers_b")
             .agg(F.count("*").alias("buyers_both")).where(F.col("buyers_both") >= min_buyers))
    chance = F.col("buyers_a").cast("double") * F.col("buyers_b")
    return with_totals(pairs, players).select(
        "item_a", "item_b", "buyers_a", "buyers_b", "buyers_both", ratio("buyers_both", "buyers_a").alias("share_a_to_b"),
        ratio("buyers_both", "buyers_b").alias("share_b_to_a"),
        ratio(F.col("buyers_both").cast("double") * F.col("_players"), chance).alias("lift"))


def item_affinity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How much more often than by chance the same players buy two items."""
    return affinity(_load_purchases(spark, raw_dir, known_only=False)[1])


def adjusted_shares(players: DataFrame, attributes: list[str], outcome: str) -> DataFrame:
    """Per attribute value: the share of players with the 0/1 ``outcome``, as it
    is and as a logistic regression expects it if everyone had this value and
    kept their other attributes."""
    cells = players.groupBy(*attributes).agg(F.count("*").alias("n"), F.sum(outcome).alias("hits"))
    levels = cells.select("n", "hits", F.inline(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes]))).groupBy("attribute", "value").agg(
        F.sum("n").alias("players"), F.sum("hits").alias("hits"))
    known = levels.collect()  # one row per attribute value
    n, hits = (sum(r[c] for r in known if r["attribute"] == attributes[0]) for c in ("players", "hits"))
    levels = levels.withColumn("payer_share", ratio("hits", "players"))
    if 0 < hits < n:
        values = {a: [r["value"] for r in known if r["attribute"] == a] for a in attributes}
        numbers = {a: flags(a, values[a]) for a in attributes}
        rows = cells.select(vector([f for a in attributes for f in numbers[a]]).alias("features"), F.inline(F.array(
            F.struct(F.lit(1.0).alias("label"), F.col("hits").alias("weight")),
            F.struct(F.lit(0.0).alias("label"), (F.col("n") - F.col("hits")).alias("weight"))))).where("weight > 0")
        model = fit_logistic(rows, DRIVER_PENALTY, scaled=False)
        weights = iter(model.coefficients.toArray().tolist())
        effects = {a: [next(weights) for _ in values[a]] for a in attributes}
        own = {a: sum(f * w for f, w in zip(numbers[a], effects[a])) for a in attributes}
        scored = cells.select("*", *[own[a].alias(f"_{a}") for a in attributes])
        total = sum((F.col(f"_{a}") for a in attributes), F.lit(float(model.intercept)))
        chances = scored.select("n", F.inline(F.array(*[
            F.struct(F.lit(a).alias("attribute"), F.lit(v).cast("string").alias("value"), (total - F.col(f"_{a}") + w).alias("logit"))
            for a in attributes for v, w in zip(values[a], effects[a])]))).groupBy("attribute", "value").agg(
            (F.sum(F.col("n") / (1 + F.exp(-F.col("logit")))) / n).alias("adjusted_share"))
        levels = join_on_keys(levels, chances, ["attribute", "value"])
    else:
        levels = levels.withColumn("adjusted_share", F.col("payer_share"))
    return levels.select("attribute", "value", "players", "payer_share", "adjusted_share",
                         ratio("adjusted_share", F.lit(hits / n if n else None)).alias("relative"))


def payer_drivers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How each characteristic changes the chance of paying, all others equal."""
    players = load(spark, raw_dir, "gamers").withColumn("age_band", age_band(F.col("birth_date")))
    return adjusted_shares(players, [*ATTRIBUTES, "age_band"], "payer")


def buying_histories(purchases: DataFrame) -> DataFrame:
    """Per buyer: paid purchases, their mean amount, repeats, and the days from the first
    purchase to the last one and to the end of all purchases."""
    paid = purchases.where("amount > 0")
    buyers = paid.groupBy("player_id").agg(F.count(F.lit(1)).alias("purchases"), F.avg("amount").alias("mean_amount"),
                                           F.min("purchased_at").alias("_first"), F.max("purchased_at").alias("_last"))
    days = lambda until: seconds_between("_first", until).cast("double") / 86_400
    return with_totals(buyers, buyers.agg(F.max("_last").alias("_end"))).select(
        "player_id", "purchases", "mean_amount", (F.col("purchases") - 1).alias("repeats"),
        days("_last").alias("last"), days("_end").alias("end"))


def player_value(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Purchases and spending to expect from every buyer in the next 90 days, kept as a table."""
    buyers = buying_histories(distinct_purchases(load(spark, raw_dir, "game_purchases"))).persist()
    try:
        valued = expected_purchases(buyers, fit_lifetimes(buyers, VALUE_PENALTY), VALUE_DAYS)
        path = write_version(valued.select(
            "player_id", "purchases", "mean_amount", "p_active", F.col("expected").alias("expected_90"),
            (F.col("expected") * F.col("mean_amount")).alias("expected_spend")), out_dir or work_dir(spark, "player_value", raw_dir))
        return read_path(spark, path)
    finally:
        buyers.unpersist()
