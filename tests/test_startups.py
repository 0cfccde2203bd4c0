"""Startup jobs against their reference SQL on regular and odd data."""

import pytest

from marketscope.plans import reference_sql, startups
from tests.oracle import assert_matches

JOBS = ["funding_profile", "funding_trend", "exit_outcomes", "shortlist_startups",
        "round_type_mix", "funding_by_country", "company_name_duplicates",
        "acquirer_activity", "company_lifespan", "nominal_acquisitions",
        "round_progression", "resale_returns"]


def test_curate_company_rounds(spark, odd, tmp_path):
    from marketscope.sources.store import read_version
    out = str(tmp_path / "rounds")
    assert_matches(startups.curate_company_rounds(spark, odd, out), odd,
                   reference_sql("curate_company_rounds"))
    assert read_version(spark, f"{out}/rounds_quarantine").where("known").count() == 0
