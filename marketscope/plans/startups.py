"""Startup screening for an investor that buys, develops and resells
promising companies: funding profiles and trends, exits, and a shortlist.

Rounds carry exact repeats and rounds of companies missing from the company
table; deals can name a company more than once. Each job reduces rounds to
distinct funding_round_id and deals to one per acquired company as needed.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketscope.functions.columns import join_on_keys, ratio, with_totals
from marketscope.functions.models import fit_logistic, flags, vector
from marketscope.functions.text import norm_name
from marketscope.operators.chains import follow_links
from marketscope.operators.calendar import year_spine
from marketscope.operators.quantiles import median_of, medians_of
from marketscope.operators.ranking import mean_of_present, percent_ranks_large, top_k
from marketscope.operators.sequence import number_events
from marketscope.operators.snapshots import distinct_by_key
from marketscope.session import work_dir
from marketscope.sources.raw import load
from marketscope.sources.store import read_path, write_version

SHORTLIST_SIZE = 20
# The sale model learns from candidates of the first day and scores those of the second.
OUTLOOK_DAYS = ("2010-01-01", "2014-01-01")
OUTLOOK_PENALTY = 0.005
LAST_ROUND_NO = 4  # stands for all later rounds too
ROUND_COLUMNS = ["funding_round_id", "company_id", "funded_at", "funding_round_type",
                 "raised_amount", "participants"]


# ---------------------------------------------------------------- building blocks

def distinct_rounds(company_rounds: DataFrame) -> DataFrame:
    """One row per funding_round_id (rows sharing one are exact copies)."""
    return distinct_by_key(company_rounds, "funding_round_id", ROUND_COLUMNS)


def known_rounds(rounds: DataFrame, companies: DataFrame) -> DataFrame:
    """Rounds of companies present in the company table."""
    return rounds.join(companies.select("company_id"), "company_id", "left_semi")


def company_funding(rounds: DataFrame) -> DataFrame:
    """Per funded company: rounds, disclosed rounds, total raised and the
    first and last dated round."""
    return rounds.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.count_if(F.col("raised_amount") > 0).alias("disclosed"),
        F.sum("raised_amount").alias("total_raised"),
        F.min("funded_at").alias("first_round"), F.max("funded_at").alias("last_round"))


def funding_profiles(companies: DataFrame, rounds: DataFrame) -> DataFrame:
    """Every company with its funding; unfunded companies get zero counts.
    Rounds are summed per company before they meet the company table."""
    funded = company_funding(rounds)
    return companies.select("company_id", "status", "category_code").join(
        funded, "company_id", "left").select(
        "company_id", "status", "category_code",
        F.coalesce(F.col("rounds"), F.lit(0)).cast("long").alias("rounds"),
        F.coalesce(F.col("disclosed"), F.lit(0)).cast("long").alias("disclosed"),
        F.coalesce(F.col("total_raised"), F.lit(0.0)).alias("total_raised"),
        "first_round", "last_round",
        F.datediff("last_round", "first_round").cast("int").alias("span_days"))


def last_deal_per_company(deals: DataFrame) -> DataFrame:
    """Each acquired company's latest deal (ties: greatest acquisition_id)."""
    best = F.max(F.struct("acquired_at", "acquisition_id", "price_amount")).alias("_d")
    return deals.groupBy("acquired_company_id").agg(best).select(
        F.col("acquired_company_id").alias("company_id"), "_d.*")


def category_exit_rates(companies: DataFrame) -> DataFrame:
    """Share of a category's companies that were acquired or went public."""
    exited = F.col("status").isin("acquired", "ipo")
    return companies.groupBy("category_code").agg(
        ratio(F.count_if(exited), F.count(F.lit(1))).alias("exit_rate"))


def shortlist(companies: DataFrame, rounds: DataFrame, deals: DataFrame,
              k: int = SHORTLIST_SIZE) -> DataFrame:
    """Top ``k`` operating, never-acquired, funded companies scored on money
    raised, round count and their category's exit rate.

    Percent ranks run over all candidates, so they use the bucketed ranking
    rather than a window over the whole table.
    """
    profile = funding_profiles(companies, rounds)
    acquired = deals.select(F.col("acquired_company_id").alias("company_id"))
    cands = (profile.where((F.col("status") == "operating") & (F.col("rounds") > 0))
             .join(acquired, "company_id", "left_anti"))
    cands = join_on_keys(cands, category_exit_rates(companies), ["category_code"])
    cands = percent_ranks_large(cands, "company_id", {
        "p_raised": ("total_raised", True), "p_rounds": ("rounds", True),
        "p_exit": ("exit_rate", True)})
    cands = cands.withColumn("score", mean_of_present(["p_raised", "p_rounds", "p_exit"]))
    cands = cands.join(companies.select("company_id", "name"), "company_id")
    best = top_k(cands, [F.col("score").desc_nulls_last(), F.col("company_id").asc()], k)
    return best.select(F.col("position").cast("int"), "company_id", "name", "total_raised",
                       "rounds", "exit_rate", "p_raised", "p_rounds", "p_exit", "score")


def trend(companies: DataFrame, rounds: DataFrame) -> DataFrame:
    """Per category and year (gaps filled): rounds, total raised, median
    disclosed round and growth of the total on the previous year."""
    r = (rounds.where(F.col("funded_at").isNotNull())
         .join(companies.select("company_id", "category_code"), "company_id")
         .withColumn("funded_year", F.year("funded_at")))
    by = ["category_code", "funded_year"]
    years = r.groupBy("category_code").agg(F.min("funded_year").alias("_y0"),
                                           F.max("funded_year").alias("_y1"))
    spine = year_spine(years, ["category_code"], "_y0", "_y1", "funded_year")
    counts = r.groupBy(*by).agg(F.count(F.lit(1)).alias("rounds"),
                                F.sum("raised_amount").alias("total_raised"))
    med = median_of(r.where(F.col("raised_amount") > 0), by, "raised_amount", "median_round")
    out = join_on_keys(join_on_keys(spine, counts, by), med, by).select(
        "category_code", F.col("funded_year").cast("int"),
        F.coalesce(F.col("rounds"), F.lit(0)).cast("long").alias("rounds"),
        F.coalesce(F.col("total_raised"), F.lit(0.0)).alias("total_raised"), "median_round")
    previous = F.lag("total_raised").over(
        Window.partitionBy("category_code").orderBy("funded_year"))
    return out.withColumn("growth", ratio(F.col("total_raised"), previous) - 1)


def clean_rounds(rounds: DataFrame, companies: DataFrame) -> DataFrame:
    """Distinct rounds with the known flag, undisclosed amounts as null and
    the funding year."""
    ids = companies.select("company_id", F.lit(True).alias("_known"))
    return rounds.join(ids, "company_id", "left").select(
        "funding_round_id", "company_id", "funded_at",
        F.year("funded_at").cast("int").alias("funded_year"), "funding_round_type",
        F.when(F.col("raised_amount") != 0, F.col("raised_amount")).alias("raised"),
        "participants", F.coalesce(F.col("_known"), F.lit(False)).alias("known"))


def _tables(spark: SparkSession, raw_dir: str):
    return (load(spark, raw_dir, "companies"),
            distinct_rounds(load(spark, raw_dir, "company_rounds")))


# ---------------------------------------------------------------- jobs

def funding_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per company: rounds, disclosed rounds, total raised, first and last
    round and the days between them; unfunded companies included."""
    companies, rounds = _tables(spark, raw_dir)
    return funding_profiles(companies, rounds)


def funding_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per category and year: rounds, total, median disclosed round, growth."""
    companies, rounds = _tables(spark, raw_dir)
    return trend(companies, rounds)


def exit_outcomes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per category: shares acquired, public and closed, and the median
    multiple of deal price to money raised."""
    companies, rounds = _tables(spark, raw_dir)
    status = F.col("status")
    shares = companies.groupBy("category_code").agg(
        F.count(F.lit(1)).alias("companies"),
        ratio(F.count_if(status == "acquired"), F.count(F.lit(1))).alias("share_acquired"),
        ratio(F.count_if(status == "ipo"), F.count(F.lit(1))).alias("share_ipo"),
        ratio(F.count_if(status == "closed"), F.count(F.lit(1))).alias("share_closed"))
    raised = company_funding(rounds).select("company_id", "total_raised")
    deals = (last_deal_per_company(load(spark, raw_dir, "company_deals"))
             .where(F.col("price_amount") > 1)
             .join(raised.where(F.col("total_raised") > 0), "company_id")
             .join(companies.select("company_id", "category_code"), "company_id")
             .withColumn("_multiple", ratio("price_amount", "total_raised")))
    priced = join_on_keys(
        deals.groupBy("category_code").agg(F.count(F.lit(1)).alias("priced_deals")),
        median_of(deals, ["category_code"], "_multiple", "deal_multiple_median"),
        ["category_code"])
    out = join_on_keys(shares, priced, ["category_code"])
    return out.select("category_code", "companies", "share_acquired", "share_ipo",
                      "share_closed",
                      F.coalesce(F.col("priced_deals"), F.lit(0)).cast("long").alias("priced_deals"),
                      "deal_multiple_median")


def nominal_acquisitions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per category of the acquired company: deals, deals at a nominal price
    (a price of 1; 0 means undisclosed), how many of those bought companies
    that had raised money, and how much those companies had raised, to size
    exits that returned next to nothing to investors.

    Deals of companies missing from the company table, like companies without
    a category, fall in the null category.
    """
    companies, rounds = _tables(spark, raw_dir)
    raised = company_funding(rounds).select("company_id", "total_raised")
    deals = (load(spark, raw_dir, "company_deals")
             .select(F.col("acquired_company_id").alias("company_id"), "price_amount")
             .join(companies.select("company_id", "category_code"), "company_id", "left")
             .join(raised, "company_id", "left"))
    nominal = F.col("price_amount") == 1
    funded_nominal = nominal & (F.coalesce(F.col("total_raised"), F.lit(0.0)) > 0)
    counts = deals.groupBy("category_code").agg(
        F.count(F.lit(1)).alias("deals"), F.count_if(nominal).alias("nominal_deals"),
        F.count_if(funded_nominal).alias("funded_nominal"),
        F.sum(F.when(funded_nominal, F.col("total_raised"))).alias("_raised"))
    med = median_of(deals.where(funded_nominal), ["category_code"], "total_raised",
                    "median_raised")
    out = join_on_keys(counts, med, ["category_code"])
    return out.select("category_code", "deals", "nominal_deals",
                      ratio("nominal_deals", "deals").alias("nominal_share"), "funded_nominal",
                      F.coalesce(F.col("_raised"), F.lit(0.0)).alias("raised_of_funded_nominal"),
                      "median_raised")


def shortlist_startups(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 20 best-scored operating, never-acquired, funded startups."""
    companies, rounds = _tables(spark, raw_dir)
    return shortlist(companies, rounds, load(spark, raw_dir, "company_deals"))


def round_type_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per year and round type: rounds, share of the year's rounds, median
    disclosed amount and mean participants."""
    rounds = distinct_rounds(load(spark, raw_dir, "company_rounds")).where(
        F.col("funded_at").isNotNull()).withColumn("funded_year", F.year("funded_at"))
    by = ["funded_year", "funding_round_type"]
    counts = rounds.groupBy(*by).agg(F.count(F.lit(1)).alias("rounds"),
                                     F.avg("participants").alias("mean_participants"))
    med = median_of(rounds.where(F.col("raised_amount") > 0), by, "raised_amount",
                    "median_raised")
    year_total = F.sum("rounds").over(Window.partitionBy("funded_year"))
    return join_on_keys(counts, med, by).select(
        F.col("funded_year").cast("int"), "funding_round_type", "rounds",
        ratio(F.col("rounds"), year_total).alias("share"), "median_raised", "mean_participants")


def funding_by_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per country: companies, funded share, total and median company
    funding, and share still operating."""
    companies, rounds = _tables(spark, raw_dir)
    profile = funding_profiles(companies, rounds).join(
        companies.select("company_id", "country_code"), "company_id")
    counts = profile.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("companies"),
        ratio(F.count_if(F.col("rounds") > 0), F.count(F.lit(1))).alias("funded_share"),
        F.sum("total_raised").alias("total_raised"),
        ratio(F.count_if(F.col("status") == "operating"), F.count(F.lit(1)))
        .alias("share_operating"))
    med = median_of(profile.where(F.col("rounds") > 0), ["country_code"], "total_raised",
                    "median_company_raised")
    return join_on_keys(counts, med, ["country_code"]).select(
        "country_code", "companies", "funded_share", "total_raised", "median_company_raised",
        "share_operating")


def company_name_duplicates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Company names shared after folding case and white space, with the id
    to keep: the one with most rounds, then the smallest id."""
    companies, rounds = _tables(spark, raw_dir)
    counts = rounds.groupBy("company_id").agg(F.count(F.lit(1)).alias("_rounds"))
    named = (companies.select("company_id", norm_name(F.col("name")).alias("norm"))
             .join(counts, "company_id", "left")
             .withColumn("_rounds", F.coalesce(F.col("_rounds"), F.lit(0))))
    groups = named.groupBy("norm").agg(
        F.count(F.lit(1)).alias("companies"),
        F.array_sort(F.collect_list("company_id")).alias("ids"),
        F.min(F.struct((-F.col("_rounds")).alias("_neg"), "company_id")).alias("_keep"))
    return groups.where(F.col("companies") >= 2).select(
        "norm", "companies", "ids", F.col("_keep.company_id").alias("keep_id"))


def acquirer_activity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per acquiring company: deals, disclosed deals, total and median
    disclosed price, first and last deal."""
    deals = load(spark, raw_dir, "company_deals")
    companies = load(spark, raw_dir, "companies").select(
        F.col("company_id").alias("acquiring_company_id"), F.lit(True).alias("_known"))
    disclosed = F.col("price_amount") > 1
    counts = deals.groupBy("acquiring_company_id").agg(
        F.count(F.lit(1)).alias("deals"), F.count_if(disclosed).alias("disclosed"),
        F.coalesce(F.sum(F.when(disclosed, F.col("price_amount"))), F.lit(0.0))
        .alias("total_price"),
        F.min("acquired_at").alias("first_deal"), F.max("acquired_at").alias("last_deal"))
    med = median_of(deals.where(disclosed), ["acquiring_company_id"], "price_amount",
                    "median_price")
    out = join_on_keys(counts, med, ["acquiring_company_id"]).join(
        companies, "acquiring_company_id", "left")
    return out.select("acquiring_company_id",
                      F.coalesce(F.col("_known"), F.lit(False)).alias("known"), "deals",
                      "disclosed", "total_price", "median_price", "first_deal", "last_deal")


def company_lifespan(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per category: lifetime of closed companies and time from founding to
    the first round."""
    companies, rounds = _tables(spark, raw_dir)
    first = rounds.groupBy("company_id").agg(F.min("funded_at").alias("_first"))
    c = (companies.join(first, "company_id", "left")
         .withColumn("_life", F.datediff("closed_at", "founded_at"))
         .withColumn("_to_first", F.datediff("_first", "founded_at")))
    counts = c.groupBy("category_code").agg(F.count("_life").alias("closed_known"))
    out = join_on_keys(counts, medians_of(c, ["category_code"], {
        "median_life_days": "_life", "median_days_to_first_round": "_to_first"}),
        ["category_code"])
    return out.select("category_code", "closed_known", "median_life_days",
                      "median_days_to_first_round")


def round_progression(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per round number (4 stands for the 4th and later): companies reaching
    it, median disclosed raise and median days since the previous round."""
    companies, rounds = _tables(spark, raw_dir)
    rounds = number_events(known_rounds(rounds, companies), "company_id", "funded_at",
                           "funding_round_id", ["funded_at"])
    rounds = rounds.select(
        F.least("number", F.lit(LAST_ROUND_NO)).cast("int").alias("round_no"), "number",
        F.when(F.col("raised_amount") > 0, F.col("raised_amount")).alias("_raised"),
        F.datediff("funded_at", "previous.funded_at").alias("_gap"))
    # A company has one round with each number, so these rounds count companies.
    counts = rounds.groupBy("round_no").agg(
        F.count_if(F.col("number") == F.col("round_no")).alias("companies"),
        F.count(F.lit(1)).alias("rounds"))
    first = counts.where("round_no = 1").select(F.col("companies").alias("_all"))
    medians = medians_of(rounds, ["round_no"], {"median_raised": "_raised", "median_gap_days": "_gap"})
    return with_totals(join_on_keys(counts, medians, ["round_no"]), first).select(
        "round_no", "companies", ratio("companies", "_all").alias("share_reaching"), "rounds",
        "median_raised", "median_gap_days")


def resale_returns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per category: bought companies sold on again, the median days held and,
    where both prices are disclosed, the median multiple and share of gains."""
    deals = number_events(load(spark, raw_dir, "company_deals").where(F.col("acquired_at").isNotNull()),
                          "acquired_company_id", "acquired_at", "acquisition_id",
                          ["acquired_at", "price_amount"])
    bought = F.col("previous.price_amount")
    priced = (F.col("price_amount") > 1) & (bought > 1)
    resales = (deals.where("number > 1").withColumnRenamed("acquired_company_id", "company_id")
               .join(load(spark, raw_dir, "companies").select("company_id", "category_code"),
                     "company_id", "left")
               .select("category_code", F.datediff("acquired_at", "previous.acquired_at").alias("_held"),
                       F.when(priced, ratio(F.col("price_amount"), bought)).alias("_multiple"),
                       (priced & (F.col("price_amount") > bought)).alias("_gain")))
    counts = resales.groupBy("category_code").agg(
        F.count(F.lit(1)).alias("resales"), F.count("_multiple").alias("priced"),
        F.count_if("_gain").alias("_gains"))
    medians = medians_of(resales, ["category_code"], {"median_days_held": "_held", "median_multiple": "_multiple"})
    return join_on_keys(counts, medians, ["category_code"]).select(
        "category_code", "resales", "median_days_held", "priced", "median_multiple",
        ratio("_gains", "priced").alias("share_gain"))


CLEAN_COLUMNS = ("funding_round_id", "company_id", "funded_at", "funded_year",
                 "funding_round_type", "raised", "participants", "known")


def store_clean_rounds(cleaned: DataFrame, out_dir: str) -> list[str]:
    """Rounds of known companies to the rounds table, others to quarantine."""
    return [write_version(cleaned.where("known"), f"{out_dir}/rounds"),
            write_version(cleaned.where(~F.col("known")), f"{out_dir}/rounds_quarantine")]


def read_clean_rounds(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Stored clean and quarantined rounds in the clean layout."""
    parts = [read_path(spark, path) for path in paths]
    return parts[0].unionByName(parts[1]).select(*CLEAN_COLUMNS)


def curate_company_rounds(spark: SparkSession, raw_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Drop repeated rounds, separate rounds of unknown companies and store."""
    out_dir = out_dir or work_dir(spark, "clean_rounds", raw_dir)
    companies, rounds = _tables(spark, raw_dir)
    paths = store_clean_rounds(clean_rounds(rounds, companies), out_dir)
    return read_clean_rounds(spark, paths)


def sale_candidates(companies: DataFrame, rounds: DataFrame, deals: DataFrame, day: str) -> DataFrame:
    """Companies funded before ``day`` and neither closed nor bought by then."""
    on = F.lit(day).cast("date")
    funding = rounds.where(F.col("funded_at") < on).groupBy("company_id").agg(
        F.sum("raised_amount").alias("total_raised"), F.count("*").alias("rounds"), F.max("funded_at").alias("_last"))
    bought = deals.where(F.col("acquired_at").isNull() | (F.col("acquired_at") < on)).select(
        F.col("acquired_company_id").alias("company_id"))
    return (companies.where(F.col("closed_at").isNull() | (F.col("closed_at") >= on))
            .select("company_id", "category_code", "status").join(funding, "company_id").join(bought, "company_id", "left_anti")
            .withColumn("days_since_round", F.date_diff(on, "_last")).drop("_last"))


def sale_outlook(companies: DataFrame, rounds: DataFrame, deals: DataFrame) -> DataFrame:
    """Chance of a sale within four years for each operating candidate, learned
    from who was bought in the four years before."""
    learned_on, scored_on = OUTLOOK_DAYS
    sold = deals.where(F.col("acquired_at").between(F.lit(learned_on).cast("date"), F.date_sub(F.lit(scored_on).cast("date"), 1)))
    sold = sold.select(F.col("acquired_company_id").alias("company_id"), F.lit(1.0).alias("_sold")).distinct()
    past = sale_candidates(companies, rounds, deals, learned_on).join(sold, "company_id", "left").withColumns(
        {"label": F.coalesce("_sold", F.lit(0.0)), "weight": F.lit(1.0)})
    now = sale_candidates(companies, rounds, deals, scored_on).where("status = 'operating'")
    by_category = past.groupBy("category_code").agg(F.count("*").alias("n"), F.sum("label").alias("sold")).collect()
    n, n_sold = sum(r["n"] for r in by_category), sum(r["sold"] for r in by_category)
    if 0 < n_sold < n:
        features = vector([F.log1p("total_raised"), F.col("rounds"), F.col("days_since_round"),
                           *flags("category_code", [r["category_code"] for r in by_category])])
        model = fit_logistic(past.withColumn("features", features), OUTLOOK_PENALTY, scaled=True)
        now = model.transform(now.withColumn("features", features)).withColumn("p_sale", vector_to_array("probability")[1])
    else:
        now = now.withColumn("p_sale", F.lit(n_sold / n if n else None).cast("double"))
    return now.select("company_id", "category_code", "total_raised", "rounds", "days_since_round", "p_sale")


def startup_exit_outlook(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Which funded startups are likely to be bought within four years."""
    return sale_outlook(load(spark, raw_dir, "companies"), distinct_rounds(load(spark, raw_dir, "company_rounds")),
                        load(spark, raw_dir, "company_deals"))


def owners(deals: DataFrame) -> DataFrame:
    """The buyer in each bought company's latest deal; undated deals come first, purchases of oneself don't count."""
    when = F.struct(F.col("acquired_at").isNotNull(), "acquired_at", "acquisition_id")
    return (deals.where("acquiring_company_id != acquired_company_id").groupBy(F.col("acquired_company_id").alias("id"))
            .agg(F.max_by("acquiring_company_id", when).alias("next")))


def ownership_chains(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every bought company with its owner and, through later takeovers, the company that owns it today."""
    status = load(spark, raw_dir, "companies").select(F.col("company_id").alias("last"), F.col("status").alias("final_status"))
    return follow_links(owners(load(spark, raw_dir, "company_deals"))).join(status, "last", "left").select(
        F.col("id").alias("company_id"), F.col("next").alias("owner_id"), F.col("last").alias("final_owner_id"),
        F.col("steps").cast("int").alias("steps"), "circular", "final_status")
