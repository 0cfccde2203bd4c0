"""Plan checks: fact-table jobs run without row-level Python and without
cartesian or nested-loop joins."""

import re

import pytest

from marketscope.plans import experiments, game, realty, startups, storage, venues

FACT_JOBS = [realty.listing_segments, realty.market_mart_table, experiments.unit_metrics,
             experiments.daily_active_users, game.purchase_activity, game.spend_concentration,
             startups.shortlist_startups, venues.opening_opportunities, game.cohort_spend,
             realty.amenity_prices, realty.weekday_prices, startups.nominal_acquisitions]


@pytest.mark.parametrize("job", FACT_JOBS, ids=[j.__name__ for j in FACT_JOBS])
def test_plan_is_jvm_only(spark, sf001, job):
    df = job(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas", plan)
    assert not re.search(r"CartesianProduct|BroadcastNestedLoopJoin", plan)


@pytest.mark.parametrize("job", [experiments.compare_proportions, venues.top_streets, venues.single_venue_streets],
                         ids=lambda j: j.__name__)
def test_python_runs_on_aggregates_only(spark, sf001, job):
    df = job(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    final = plan.split("Initial Plan")[0]
    python_at = final.find("ArrowEvalPython")
    assert python_at >= 0
    # Below the Python step there is an aggregate, so it sees one row per test or spelling.
    assert "HashAggregate" in final[python_at:]


def test_cohort_purchases_are_summed_before_the_player_join(spark, sf001):
    df = game.cohort_spend(spark, sf001)
    df.collect()
    # The explain text expands the adaptive query stages, unlike the plan's own
    # text; the join below holds in the initial and the final plan alike.
    text = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")
    join_at = re.search(r"(BroadcastHashJoin|SortMergeJoin) \[player_id", text).start()
    # The player join reads per-(player, day) sums, not purchase rows.
    assert re.search(r"HashAggregate\(keys=\[player_id#\d+L, _groupingexpression#\d+\], "
                     r"functions=\[sum\(amount", text[join_at:])


def test_activity_joins_players_to_sums_first(spark, sf001):
    """Single purchases meet the players once, for the median; everything else comes from sums per player."""
    plan = game.purchase_activity(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" not in plan and "avg(amount" not in plan


def test_cube_counts_are_rolled_up_from_the_finest_segments(spark, sf001):
    plan = realty.market_mart_table(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"sum\(listings#\d+L\)", plan)


def test_ad_hoc_answer_keeps_no_group_in_one_buffer(spark, sf001):
    plan = storage.ad_hoc_query(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"\b(median|percentile)\(", plan)
