"""Product A/B tests: designing a test from session history and reading out
its result, plus the app-usage reports the team watches around it.

Users are the unit of randomisation, so every test statistic is computed on
one row per enrolled user and test (``unit_metrics``), never on sessions.
Sessions arrive late and are re-delivered with updated counters; each job
first keeps the latest delivery of every session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketscope.functions.columns import join_on_keys, ratio, with_totals
from marketscope.functions.stats import (chi2_sf_udf, normal_cdf_udf, normal_p_udf, norm_ppf,
                                         t_p_udf, t_quantile_udf)
from marketscope.operators.calendar import date_spine
from marketscope.operators.ranking import top_k
from marketscope.operators.snapshots import latest_per_key
from marketscope.session import work_dir
from marketscope.sources.raw import load
from marketscope.sources.store import read_path, write_version

HISTORY = ("2025-08-11", "2025-10-19")
TEST_START, TEST_END = "2025-10-20", "2025-11-30"
ENGAGED_PAGES = 4
ALPHA, POWER = 0.05, 0.8
LIFT_ENGAGED = 0.03
LIFT_PAGES_PER_SESSION = 0.25
POWER_EFFECTS = (0.01, 0.02, 0.03, 0.05)
ARMS_SALT = "recsys_new_algo"
SRM_ALPHA = 0.01
CONTROL, TREATMENT = "A", "B"
TESTS = ("recsys_new_algo", "interface_refresh")
RETENTION_DAYS = (1, 7, 14)
# Registration is measured within a user's first 1, 3 and 7 days.
FUNNEL_DAYS = (1, 3, 7)
HEAVY_USERS = 10
# Columns of a session that user histories and test units are made from.
HISTORY_COLUMNS = ["user_id", "session_start_ts", "session_date", "region", "page_counter"]
UNIT_COLUMNS = [*HISTORY_COLUMNS, "device", "registration_flag"]


def _z(p: float) -> float:
    return norm_ppf(p)


# ---------------------------------------------------------------- building blocks

def latest_sessions(app_sessions: DataFrame, columns: list[str] | None = None, whole: bool = False) -> DataFrame:
    """The latest delivery of every session_id (see ``latest_per_key``)."""
    return latest_per_key(app_sessions, "session_id", "loaded_at", columns, whole)


def first_sessions(sessions: DataFrame, columns: tuple[str, ...] = ("region", "device"),
                   **measures: F.Column) -> DataFrame:
    """Per user: ``columns`` and date of their earliest session
    (session_start_ts, ties by the smaller session_id), and any ``measures``
    over all their sessions."""
    first = F.min(F.struct("session_start_ts", "session_id", *columns, "session_date")).alias("_f")
    return sessions.groupBy("user_id").agg(first, *[m.alias(name) for name, m in measures.items()]).select(
        "user_id", *[F.col(f"_f.{c}").alias(c) for c in columns],
        F.col("_f.session_date").alias("first_date"), *measures)


def daily_usage(sessions: DataFrame) -> DataFrame:
    """Per user and day: sessions, pages, an engaged flag (a session with at
    least ENGAGED_PAGES pages) and a registration flag. Joining this, not the
    sessions, to enrolment keeps a heavy account to one row per day."""
    return sessions.groupBy("user_id", "session_date").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("page_counter").alias("pages"),
        F.max((F.col("page_counter") >= ENGAGED_PAGES).cast("int")).alias("engaged"),
        F.max((F.col("registration_flag") == 1).cast("int")).alias("registered"))


def enrolments(ab_members: DataFrame) -> DataFrame:
    """One row per (user_id, test_name): the first and last of its groups by
    name and the earliest assigned_at."""
    return ab_members.groupBy("user_id", "test_name").agg(
        F.min("test_group").alias("test_group"), F.max("test_group").alias("last_group"),
        F.min("assigned_at").alias("assigned_at"))


def clean_members(ab_members: DataFrame) -> DataFrame:
    """One row per (user_id, test_name) whose rows all carry one group, with
    the earliest assigned_at and whether the user is also in another test."""
    tests = F.count("test_name").over(Window.partitionBy("user_id"))
    return (enrolments(ab_members).where(F.col("user_id").isNotNull()).withColumn("_tests", tests)
            .where(F.col("test_group") == F.col("last_group"))
            .select("user_id", "test_name", "test_group", "assigned_at",
                    (F.col("_tests") > 1).alias("in_other_test")))


def users_in_both_arms(ab_members: DataFrame) -> DataFrame:
    """(user_id, test_name) enrolled in more than one group of a test."""
    return (enrolments(ab_members).where(F.col("test_group") != F.col("last_group"))
            .select("user_id", "test_name"))


def member_days(members: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per clean member, test and day: usage from the day of assignment (from
    the start of the test where that is unknown) to the end of the test."""
    m = members.select("test_name", "user_id", "test_group",
                       F.to_date("assigned_at").alias("assigned_on"))
    since = F.coalesce(F.col("assigned_on"), F.lit(TEST_START).cast("date"))
    return m.join(daily_usage(sessions), "user_id").where(
        F.col("session_date").between(since, F.lit(TEST_END).cast("date")))


def units(members: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per clean member and test with test-period usage."""
    m = members.select("test_name", "user_id", "test_group",
                       F.to_date("assigned_at").alias("assigned_on"))
    in_test = (member_days(members, sessions).where(F.col("assigned_on").isNotNull())
               .groupBy("test_name", "user_id").agg(
                   F.sum("sessions").alias("_s"), F.sum("pages").alias("_p"),
                   F.max("engaged").alias("_e"), F.max("registered").alias("_r")))
    out = (m.join(in_test, ["test_name", "user_id"], "left")
           .join(first_sessions(sessions), "user_id", "left"))
    return out.select(
        "test_name", "user_id", "test_group", "assigned_on", "region", "device",
        F.coalesce(F.col("_s"), F.lit(0)).cast("long").alias("sessions"),
        F.coalesce(F.col("_p"), F.lit(0)).cast("long").alias("pages"),
        ratio("_p", "_s").alias("pages_per_session"),
        (F.coalesce(F.col("_e"), F.lit(0)) == 1).alias("engaged"),
        (F.coalesce(F.col("_r"), F.lit(0)) == 1).alias("registered"))


def user_histories(sessions: DataFrame) -> DataFrame:
    """Per user: region and date of their first session, and sessions, pages
    and an engaged flag of the pre-test period."""
    past = F.col("session_date").between(*[F.lit(d).cast("date") for d in HISTORY])
    return first_sessions(
        sessions, ("region",),
        past_sessions=F.count(F.when(past, 1)), past_pages=F.sum(F.when(past, F.col("page_counter"))),
        past_engaged=F.max(F.when(past, (F.col("page_counter") >= ENGAGED_PAGES).cast("int"))))


def history_users(sessions: DataFrame) -> DataFrame:
    """Per user with a pre-test session: region, engaged flag and pages per session."""
    return (user_histories(sessions).where(F.col("user_id").isNotNull() & (F.col("past_sessions") > 0))
            .select("user_id", "region", (F.col("past_engaged") == 1).alias("engaged"),
                    ratio("past_pages", "past_sessions").alias("pps")))


def n_for_proportion(p0: F.Column, lift: float, alpha: float = ALPHA,
                     power: float = POWER) -> F.Column:
    """Users per arm to detect an absolute lift in a proportion."""
    za, zb = _z(1 - alpha / 2), _z(power)
    p1 = p0 + lift
    pm = (p0 + p1) / 2
    root = za * F.sqrt(2 * pm * (1 - pm)) + zb * F.sqrt(p0 * (1 - p0) + p1 * (1 - p1))
    return F.when(p1.between(0, 1), F.ceil(root * root / (lift * lift)).cast("long"))


def n_for_mean(sd: F.Column, lift: float, alpha: float = ALPHA, power: float = POWER) -> F.Column:
    """Users per arm to detect an absolute lift in a mean."""
    za, zb = _z(1 - alpha / 2), _z(power)
    return F.ceil(2 * sd * sd * (za + zb) ** 2 / (lift * lift)).cast("long")


def sizes(sessions: DataFrame) -> DataFrame:
    """Per region: users, baseline engagement, spread of pages per session and
    the users needed per arm for each metric."""
    per_region = history_users(sessions).groupBy("region").agg(
        F.count(F.lit(1)).alias("users"),
        ratio(F.count_if("engaged"), F.count(F.lit(1))).alias("p0"),
        F.stddev_samp("pps").alias("sd_pps"))
    return per_region.select("region", "users", "p0", "sd_pps",
                             n_for_proportion(F.col("p0"), LIFT_ENGAGED).alias("n_prop"),
                             n_for_mean(F.col("sd_pps"), LIFT_PAGES_PER_SESSION).alias("n_mean"))


def arm_summary(unit_rows: DataFrame, value: F.Column, keep: F.Column | None = None,
                by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Per test (and segment of ``by``): count, mean and sample variance of
    the known ``value``s in each arm."""
    rows = unit_rows.where(keep) if keep is not None else unit_rows
    out = []
    for arm, tag in ((CONTROL, "a"), (TREATMENT, "b")):
        in_arm = F.col("test_group") == arm
        out += [F.count(F.when(in_arm, value)).alias(f"n_{tag}"),
                F.avg(F.when(in_arm, value)).alias(f"m_{tag}"),
                F.var_samp(F.when(in_arm, value)).alias(f"v_{tag}")]
    return rows.groupBy("test_name", *by).agg(*out)


def proportions_test(unit_rows: DataFrame, alpha: float = ALPHA,
                     metric: str = "engaged", by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Two-proportion z-test of a per-user flag (default: engaged) per test
    and segment of ``by``, A as control."""
    keys = ["test_name", *by]
    s = arm_summary(unit_rows, F.col(metric).cast("double"), by=by)
    pa, pb, na, nb = F.col("m_a"), F.col("m_b"), F.col("n_a"), F.col("n_b")
    lift = pb - pa
    pooled = (pa * na + pb * nb) / (na + nb)
    se_pooled = F.sqrt(pooled * (1 - pooled) * (1 / na + 1 / nb))
    se = F.sqrt(pa * (1 - pa) / na + pb * (1 - pb) / nb)
    z = F.try_divide(lift, se_pooled)
    za = _z(1 - alpha / 2)
    return s.select(
        *keys, "n_a", "n_b", pa.alias("p_a"), pb.alias("p_b"), lift.alias("lift_abs"),
        F.try_divide(lift, pa).alias("lift_rel"), z.alias("z"),
        (lift - za * se).alias("ci_low"), (lift + za * se).alias("ci_high")).withColumn(
        "p_value", normal_p_udf(F.col("z"))).select(
        *keys, "n_a", "n_b", "p_a", "p_b", "lift_abs", "lift_rel", "z", "p_value",
        "ci_low", "ci_high", (F.col("p_value") < alpha).alias("significant"))


def welch_test(unit_rows: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Welch's t-test of pages per session per test, A as control, over units
    with test sessions."""
    s = arm_summary(unit_rows, F.col("pages_per_session"), F.col("sessions") > 0)
    enough = (F.col("n_a") >= 2) & (F.col("n_b") >= 2)
    va, vb = F.col("v_a") / F.col("n_a"), F.col("v_b") / F.col("n_b")
    diff = F.col("m_b") - F.col("m_a")
    t = F.when(enough, F.try_divide(diff, F.sqrt(va + vb)))
    dof = F.when(enough, F.try_divide((va + vb) * (va + vb),
                                      va * va / (F.col("n_a") - 1) + vb * vb / (F.col("n_b") - 1)))
    return s.select("test_name", "n_a", "n_b", F.col("m_a").alias("mean_a"),
                    F.col("m_b").alias("mean_b"), diff.alias("diff"), t.alias("t"),
                    dof.alias("dof")).withColumn(
        "p_value", t_p_udf(F.col("t"), F.col("dof"))).withColumn(
        "significant", F.col("p_value") < alpha)


def one_sided_tests(unit_rows: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Per test and metric: is B higher than A? A z-test for the engaged share,
    Welch's test for pages per session, each with its one-sided lower bound."""
    long = unit_rows.select("test_name", "test_group", F.inline(F.array(
        F.struct(F.lit("engaged").alias("metric"), F.col("engaged").cast("double").alias("value")),
        F.struct(F.lit("pages_per_session").alias("metric"),
                 F.when(F.col("sessions") > 0, F.col("pages_per_session")).alias("value")))))
    s = arm_summary(long, F.col("value"), by=["metric"])
    is_share = F.col("metric") == "engaged"
    na, nb, ma, mb = (F.col(c) for c in ("n_a", "n_b", "m_a", "m_b"))
    va = F.when(is_share, ratio(ma * (1 - ma), na)).otherwise(ratio("v_a", "n_a"))
    vb = F.when(is_share, ratio(mb * (1 - mb), nb)).otherwise(ratio("v_b", "n_b"))
    pooled = ratio(ma * na + mb * nb, na + nb)
    pooled_se = F.sqrt(pooled * (1 - pooled) * (ratio(F.lit(1), na) + ratio(F.lit(1), nb)))
    s = s.withColumns({"diff": mb - ma, "_va": va, "_vb": vb, "_se": F.sqrt(va + vb)}).withColumns({
        "statistic": ratio(F.col("diff"), F.when(is_share, pooled_se).otherwise(F.col("_se"))),
        "dof": F.when(~is_share, ratio((F.col("_va") + F.col("_vb")) ** 2,
                                       ratio(F.col("_va") ** 2, na - 1) + ratio(F.col("_vb") ** 2, nb - 1)))})
    half = t_p_udf(F.col("statistic"), F.col("dof")) / 2
    s = s.withColumns({"_normal": normal_cdf_udf(-F.col("statistic")), "_half": half,
                       "_t": t_quantile_udf(F.lit(1 - alpha), F.col("dof"))})
    p_value = F.when(is_share, F.col("_normal")).when(F.col("statistic") < 0, 1 - F.col("_half")).otherwise(F.col("_half"))
    quantile = F.when(is_share, F.lit(_z(1 - alpha))).otherwise(F.col("_t"))
    return s.select("test_name", "metric", "n_a", "n_b", ma.alias("value_a"), mb.alias("value_b"), "diff",
                    "statistic", "dof", p_value.alias("p_value"),
                    (F.col("diff") - quantile * F.col("_se")).alias("lower"), (p_value < alpha).alias("better"))


def planned_split_check(users: DataFrame, share_a: float, share_b: float) -> DataFrame:
    """Per region: users per arm against the planned shares, with a
    chi-square test for a split that went wrong."""
    counts = users.groupBy("region").agg(*[F.count_if(F.col("arm") == arm).alias(n)
                                           for arm, n in ((CONTROL, "n_a"), (TREATMENT, "n_b"))])
    total = F.col("n_a") + F.col("n_b")
    counts = counts.withColumns({"planned_a": total * share_a, "planned_b": total * share_b})
    chi2 = sum(ratio((F.col(f"n_{x}") - F.col(f"planned_{x}")) ** 2, f"planned_{x}") for x in "ab")
    return counts.withColumn("chi2", chi2).withColumn("p_value", chi2_sf_udf(F.col("chi2"), F.lit(1.0))).withColumn(
        "srm", F.col("p_value") < SRM_ALPHA)


def split_check(ab_members: DataFrame) -> DataFrame:
    """Per test: users in both arms, clean arm sizes and a sample-ratio
    chi-square test against a 50/50 plan."""
    clean = clean_members(ab_members)
    both = users_in_both_arms(ab_members).groupBy("test_name").agg(
        F.count(F.lit(1)).alias("both_arms"))
    arms = clean.groupBy("test_name").agg(
        F.count_if(F.col("test_group") == CONTROL).alias("n_a"),
        F.count_if(F.col("test_group") == TREATMENT).alias("n_b"),
        F.count_if("in_other_test").alias("in_other_test"))
    tests = enrolments(ab_members).select("test_name").distinct()
    out = tests.join(arms, "test_name", "left").join(both, "test_name", "left").select(
        "test_name", F.coalesce(F.col("both_arms"), F.lit(0)).alias("both_arms"),
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("n_a", "n_b", "in_other_test")])
    e = (F.col("n_a") + F.col("n_b")) / 2
    chi2 = F.try_divide((F.col("n_a") - e) ** 2 + (F.col("n_b") - e) ** 2, e)
    return out.withColumn("chi2", chi2).withColumn(
        "p_value", chi2_sf_udf(F.col("chi2"), F.lit(1.0))).select(
        "test_name", "both_arms", "n_a", "n_b", "chi2", "p_value",
        (F.col("p_value") < SRM_ALPHA).alias("srm"), "in_other_test")


def daily_curves(members: DataFrame, sessions: DataFrame) -> DataFrame:
    """Daily and cumulative pages per session per test, arm and date."""
    days = (member_days(members, sessions)
            .where(F.col("session_date") >= F.lit(TEST_START).cast("date"))
            .groupBy("test_name", "test_group", "session_date")
            .agg(F.sum("sessions").alias("_s"), F.sum("pages").alias("_p")))
    spine = date_spine(members.select("test_name", "test_group"), TEST_START, TEST_END, "session_date")
    keys = ["test_name", "test_group", "session_date"]
    out = join_on_keys(spine, days, keys).select(
        *keys, F.coalesce(F.col("_s"), F.lit(0)).cast("long").alias("sessions"),
        F.coalesce(F.col("_p"), F.lit(0)).cast("long").alias("pages"))
    run = Window.partitionBy("test_name", "test_group").orderBy("session_date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (out.withColumn("daily_pps", ratio("pages", "sessions"))
            .withColumn("cum_sessions", F.sum("sessions").over(run))
            .withColumn("cum_pages", F.sum("pages").over(run))
            .withColumn("cum_pps", ratio("cum_pages", "cum_sessions")))


def _sessions(spark: SparkSession, raw_dir: str, columns: list[str] | None = None, whole: bool = False) -> DataFrame:
    return latest_sessions(load(spark, raw_dir, "app_sessions"), columns, whole)


def _units(spark: SparkSession, raw_dir: str) -> DataFrame:
    return units(clean_members(load(spark, raw_dir, "ab_members")), _sessions(spark, raw_dir))


# ---------------------------------------------------------------- jobs

def unit_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per enrolled user and test with test-period usage."""
    return _units(spark, raw_dir)


def sample_size(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per region, users needed per arm for an engagement and a pages-per-session test."""
    return sizes(_sessions(spark, raw_dir))


def experiment_duration(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per region, days from test start until new users fill both arms.

    Sizes and arrivals use different columns; with whole rows they share one
    scan and one reduction of the deliveries.
    """
    sessions = _sessions(spark, raw_dir, HISTORY_COLUMNS, whole=True)
    return fill_days(sessions, sizes(sessions))


def fill_days(sessions: DataFrame, region_sizes: DataFrame) -> DataFrame:
    """Days until new users fill both arms, from sessions and the per-region
    sizes of ``sizes`` (see ``experiment_duration``)."""
    need = region_sizes.select("region", "n_prop")
    arrivals = (user_histories(sessions)
                .where(F.col("first_date").between(F.lit(TEST_START).cast("date"),
                                                   F.lit(TEST_END).cast("date")))
                .groupBy("region", "first_date").agg(F.count(F.lit(1)).alias("_new")))
    spine = date_spine(need, TEST_START, TEST_END, "first_date")
    days = join_on_keys(spine, arrivals, ["region", "first_date"])
    run = Window.partitionBy("region").orderBy("first_date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = (days.withColumn("_cum", F.sum(F.coalesce(F.col("_new"), F.lit(0))).over(run))
            .withColumn("_day", F.datediff("first_date", F.lit(TEST_START).cast("date")) + 1))
    return days.groupBy("region", "n_prop").agg(
        F.max("_cum").cast("long").alias("arrivals_total"),
        F.min(F.when(F.col("_cum") >= 2 * F.col("n_prop"), F.col("_day"))).cast("int").alias("days_needed"))


def power_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per region and candidate lift: power of an engagement test that uses
    all of the region's users, split in two arms."""
    return power_rows(sizes(_sessions(spark, raw_dir)))


def power_rows(region_sizes: DataFrame) -> DataFrame:
    """Power per region and lift from the per-region sizes of ``sizes``."""
    base = region_sizes.select(
        "region", (F.floor(F.col("users") / 2)).cast("long").alias("n_per_arm"), "p0")
    za = _z(1 - ALPHA / 2)
    rows = base.select("region", F.explode(F.array(*[F.lit(e) for e in POWER_EFFECTS]))
                       .alias("effect"), "n_per_arm", "p0")
    p0, p1, n, d = F.col("p0"), F.col("p0") + F.col("effect"), F.col("n_per_arm"), F.col("effect")
    pm = (p0 + p1) / 2
    x = (d * F.sqrt(n) - za * F.sqrt(2 * pm * (1 - pm))) / F.sqrt(p0 * (1 - p0) + p1 * (1 - p1))
    valid = (p1 <= 1) & (n > 0)
    return rows.withColumn("_x", F.when(valid, x)).select(
        "region", "effect", "n_per_arm", "p0", normal_cdf_udf(F.col("_x")).alias("power"))


def arm_of(user_id: F.Column, salt: str, share_a: float = 0.5) -> tuple[F.Column, F.Column]:
    """(u, arm): u in [0, 1) from the first 8 hex digits of MD5(salt:user_id);
    arm 'A' when u < share_a. Depends only on the user, never on layout."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), user_id.cast("string")))
    u = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / float(2 ** 32)
    return u, F.when(u < share_a, F.lit(CONTROL)).otherwise(F.lit(TREATMENT))


def assign_arms(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reproducible 50/50 split of every user seen in the sessions."""
    users = load(spark, raw_dir, "app_sessions").select("user_id").distinct()
    u, arm = arm_of(F.col("user_id"), ARMS_SALT)
    return users.select("user_id", u.alias("u"), arm.alias("arm"))


def uneven_split(spark: SparkSession, raw_dir: str, share_a: float = 0.9, share_b: float = 0.1,
                 out_dir: str | None = None) -> DataFrame:
    """Split all users between control and new version by planned shares,
    store each user's arm and check the split per region."""
    out_dir = out_dir or work_dir(spark, "uneven_split", raw_dir)
    u, arm = arm_of(F.col("user_id"), ARMS_SALT, share_a)
    users = first_sessions(_sessions(spark, raw_dir)).select("user_id", "region", u.alias("u"), arm.alias("arm"))
    path = write_version(users, f"{out_dir}/arms")
    return planned_split_check(read_path(spark, path), share_a, share_b)


def superiority_tests(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per test and metric: one-sided test of whether B does better than A."""
    return one_sided_tests(_units(spark, raw_dir))


def split_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per test: users in both arms, clean arm sizes and a sample-ratio test."""
    return split_check(load(spark, raw_dir, "ab_members"))


def compare_proportions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per test: engagement per arm, lift, confidence interval and z-test."""
    return proportions_test(_units(spark, raw_dir))


def registration_guardrail(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per test: registration rate per arm with a two-proportion z-test, so a
    change that wins on engagement but costs sign-ups is caught."""
    return proportions_test(_units(spark, raw_dir), metric="registered")


def segment_effects(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per test and device: the engagement z-test of ``compare_proportions``
    within the segment, to see whether an effect holds on every device.

    Testing several segments raises the chance that one looks significant by
    luck, so ``significant_adjusted`` compares the p-value with alpha divided
    by the test's number of segments (Bonferroni).
    """
    return segment_tests(_units(spark, raw_dir), ["device"])


def segment_tests(unit_rows: DataFrame, by: list[str], alpha: float = ALPHA) -> DataFrame:
    """Per-segment engagement tests with a Bonferroni-adjusted decision (see
    ``segment_effects``). The segment count is a window over the test
    results, one row per test and segment; only segments with a test count."""
    tests = proportions_test(unit_rows, alpha, by=by)
    segments = F.count("p_value").over(Window.partitionBy("test_name"))
    return tests.withColumn("segments", segments).withColumn(
        "significant_adjusted", F.col("p_value") < alpha / F.col("segments"))


def compare_means(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per test: Welch's test of pages per session between arms."""
    return welch_test(_units(spark, raw_dir))


def metric_over_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily and cumulative pages per session per test arm (descriptive)."""
    return daily_curves(clean_members(load(spark, raw_dir, "ab_members")),
                        _sessions(spark, raw_dir))


def test_overlap(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Users enrolled in both tests by the group they got in each."""
    clean = clean_members(load(spark, raw_dir, "ab_members"))
    first, second = TESTS
    both = (clean.where(F.col("test_name") == first)
            .select("user_id", F.col("test_group").alias("recsys_group"))
            .join(clean.where(F.col("test_name") == second)
                  .select("user_id", F.col("test_group").alias("interface_group")), "user_id"))
    pairs = both.groupBy("recsys_group", "interface_group").agg(F.count(F.lit(1)).alias("users"))
    total = F.sum("users").over(Window.partitionBy())
    return pairs.select("recsys_group", "interface_group", "users",
                        ratio(F.col("users"), total).alias("share"))


def retention_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Day-1, day-7 and day-14 retention of users by install week (Monday)."""
    rows = load(spark, raw_dir, "app_sessions")
    installs = rows.groupBy("user_id").agg(F.min("install_date").alias("_install"))
    days = rows.select("user_id", "session_date").distinct().join(installs, "user_id")
    offset = F.datediff("session_date", "_install")
    returned = days.groupBy("user_id").agg(
        *[F.max((offset == d).cast("int")).alias(f"_d{d}") for d in RETENTION_DAYS])
    users = installs.join(returned, "user_id", "left").withColumn(
        "cohort", F.to_date(F.date_trunc("week", F.col("_install"))))
    return users.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("users"),
        *[ratio(F.count_if(F.col(f"_d{d}") == 1), F.count(F.lit(1))).alias(f"ret_d{d}")
          for d in RETENTION_DAYS])


def registration_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per install week (Monday) and region of the first session: new users
    and the share who register within their first 1, 3 and 7 days."""
    return funnel(_sessions(spark, raw_dir), FUNNEL_DAYS)


def funnel(sessions: DataFrame, horizons: tuple[int, ...] = FUNNEL_DAYS) -> DataFrame:
    """Registration funnel from latest session deliveries (see
    ``registration_funnel``).

    Day 0 is the install date (the user's earliest). The data ends on the
    newest session date, so horizon h counts only users whose first h days
    lie within the data (``users_<h>d``). Sessions are first reduced to one
    row per user and day, so a heavy account adds one row per day to the join.
    """
    end = sessions.agg(F.max("session_date").alias("_end"))
    installs = sessions.groupBy("user_id").agg(F.min("install_date").alias("_install"))
    signups = daily_usage(sessions).where(F.col("registered") == 1).select("user_id",
                                                                          "session_date")
    offset = F.datediff("session_date", "_install")
    first_signup = (signups.join(installs, "user_id")
                    .groupBy("user_id").agg(F.min(F.when(offset >= 0, offset)).alias("_signup")))
    users = (installs.join(first_sessions(sessions).select("user_id", "region"), "user_id")
             .join(first_signup, "user_id", "left"))

    def observed(h: int) -> F.Column:
        return F.date_add("_install", h - 1) <= F.col("_end")

    week = F.to_date(F.date_trunc("week", F.col("_install"))).alias("install_week")
    aggs = [F.count(F.lit(1)).alias("users")]
    cols = ["install_week", "region", "users"]
    for h in horizons:
        aggs += [F.count_if(observed(h)).alias(f"users_{h}d"),
                 F.count_if(observed(h) & (F.col("_signup") < h)).alias(f"registered_{h}d")]
        cols += [f"users_{h}d", f"registered_{h}d",
                 ratio(f"registered_{h}d", f"users_{h}d").alias(f"registration_rate_{h}d")]
    return with_totals(users, end).groupBy(week, "region").agg(*aggs).select(*cols)


def daily_active_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per day and region: active users, new users, sessions and pages per session."""
    sessions = _sessions(spark, raw_dir)
    first = sessions.groupBy("user_id").agg(F.min("session_date").alias("_first"))
    per_day = sessions.groupBy("session_date", "region", "user_id").agg(
        F.count(F.lit(1)).alias("_s"), F.sum("page_counter").alias("_p"))
    per_day = per_day.join(first, "user_id")
    return per_day.groupBy("session_date", "region").agg(
        F.count(F.lit(1)).alias("dau"),
        F.count_if(F.col("_first") == F.col("session_date")).alias("new_users"),
        F.sum("_s").alias("sessions"), ratio(F.sum("_p"), F.sum("_s")).alias("pages_per_session"))


def approx_daily_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per day and device: estimated distinct users (HyperLogLog++) and the
    exact count of distinct sessions."""
    rows = load(spark, raw_dir, "app_sessions").select("session_date", "device", "session_id",
                                                       "user_id")
    keys = ["session_date", "device"]
    # Two plain aggregates instead of one that mixes an exact distinct count
    # with a sketch (which Spark plans by expanding every row).
    users = rows.groupBy(*keys).agg(F.approx_count_distinct("user_id", 0.01).alias("users"))
    sessions = (rows.select(*keys, "session_id").distinct()
                .groupBy(*keys).agg(F.count(F.lit(1)).alias("sessions")))
    return join_on_keys(users, sessions, keys).select(
        *keys, F.col("users").cast("long"), "sessions")


def heavy_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 10 accounts with most sessions and their share of all sessions."""
    s = load(spark, raw_dir, "app_sessions").select("user_id", "session_id",
                                                    "session_date").distinct()
    per_user = s.groupBy("user_id").agg(F.count_distinct("session_id").alias("sessions"),
                                        F.count_distinct("session_date").alias("active_days"))
    total = s.agg(F.count_distinct("session_id").alias("_all"))
    best = top_k(per_user, [F.col("sessions").desc(), F.col("user_id").asc()], HEAVY_USERS)
    return with_totals(best, total).select(
        F.col("position").cast("int"), "user_id", "sessions", "active_days",
        ratio("sessions", "_all").alias("share"))


MEMBER_COLUMNS = ("user_id", "test_name", "test_group", "assigned_at", "in_other_test")


def curate_ab_members(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean enrolment: one arm per user and test; users in both arms of a
    test go to a side table."""
    out_dir = out_dir or work_dir(spark, "clean_members", raw_dir)
    members = load(spark, raw_dir, "ab_members")
    path = write_version(clean_members(members), f"{out_dir}/members")
    write_version(users_in_both_arms(members), f"{out_dir}/both_arms")
    return read_path(spark, path).select(*MEMBER_COLUMNS)


def history_adjusted_test(members: DataFrame, sessions: DataFrame) -> DataFrame:
    """Welch's test of pages per session after removing what the same ratio
    before the test explains; users without earlier sessions stay as they are."""
    rows = units(members, sessions).where("sessions > 0")
    before = (rows.select("test_name", "user_id", "assigned_on").join(daily_usage(sessions), "user_id")
              .where("session_date < assigned_on").groupBy("test_name", "user_id")
              .agg(ratio(F.sum("pages"), F.sum("sessions")).alias("earlier")))
    rows = rows.join(before, ["test_name", "user_id"], "left")
    y = F.col("pages_per_session")
    slope = F.try_divide(F.covar_samp("earlier", y), F.var_samp("earlier"))
    fit = rows.groupBy("test_name").agg(F.count("earlier").alias("with_history"), F.avg("earlier").alias("_mean"),
                                        F.coalesce(slope, F.lit(0.0)).alias("theta"), F.var_samp(y).alias("_before"))
    rows = rows.join(fit, "test_name").withColumn(
        "pages_per_session", y - F.coalesce(F.col("theta") * (F.col("earlier") - F.col("_mean")), F.lit(0.0)))
    spread = rows.groupBy("test_name").agg(F.var_samp("pages_per_session").alias("_after"))
    return welch_test(rows).join(fit, "test_name").join(spread, "test_name").select(
        "test_name", "with_history", "theta", "n_a", "n_b", "mean_a", "mean_b", "diff", "t", "dof", "p_value",
        "significant", ratio("_after", "_before").alias("variance_ratio"))


def history_adjusted_means(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pages per session between arms, adjusted for behaviour before the test."""
    return history_adjusted_test(clean_members(load(spark, raw_dir, "ab_members")), _sessions(spark, raw_dir))
