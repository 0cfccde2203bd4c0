"""Following links, and the jobs built on it: final owners of companies and flats listed again."""

from __future__ import annotations

import datetime as dt
import random

from marketscope.operators.chains import follow_links
from marketscope.plans import relisting, startups
from tests.oracle import assert_job_matches


def test_long_ways_circles_and_shared_ends(spark):
    links = {i: i + 1 for i in range(1000)}                  # one long way to 1000
    links |= {2000 + i: 500 for i in range(300)}             # many ways into its middle
    links |= {5000: 5001, 5001: 5002, 5002: 5000, 5003: 5000, 6000: 6000}  # circles and a way into one
    got = {r.id: (r.next, r.last, r.steps, r.circular) for r in
           follow_links(spark.createDataFrame(list(links.items()), "id long, next long")).collect()}
    want = {i: (i + 1, 1000, 1000 - i, False) for i in range(1000)} | {2000 + i: (500, 1000, 501, False) for i in range(300)}
    want |= {i: (links[i], None, None, True) for i in (5000, 5001, 5002, 5003, 6000)}
    assert got == want
    assert follow_links(spark.createDataFrame([], "id long, next long")).count() == 0


def test_final_owners(spark, sf001, odd):
    for data in (sf001, odd):
        assert_job_matches(spark, startups.ownership_chains, "ownership_chains", data)


def test_owner_is_the_latest_buyer(spark):
    day = dt.date(2012, 1, 1)
    rows = [(1, 10, 20, day), (2, 11, 20, None), (9, 12, 20, day), (3, 20, 30, None), (8, 21, 30, None), (4, 40, 40, day)]
    deals = spark.createDataFrame(rows, "acquisition_id long, acquiring_company_id long, acquired_company_id long, acquired_at date")
    assert {tuple(r) for r in startups.owners(deals).collect()} == {(20, 12), (30, 21)}


def made_up_flats(n: int, again: int):
    """Random flats in few buildings; the first ``again`` are listed a second time with small errors and gaps."""
    rng = random.Random(6)
    day = dt.date(2016, 1, 1)
    flats = []
    for i in range(n):
        area = rng.randint(250, 1200) / 10
        building = rng.randrange(n // 20)
        flats.append(dict(place=1, published=day + dt.timedelta(rng.randrange(900)), rooms=rng.randint(1, 4), floor=rng.randint(1, 12),
                          floors_total=12, total_area=area, living_area=round(area * rng.uniform(.5, .7), 1),
                          kitchen_area=round(area * rng.uniform(.1, .25), 1), ceiling_height=rng.randint(245, 320) / 100,
                          airports_nearest=10_000. + 37 * building, city_centers_nearest=3_000. + 91 * building,
                          balcony=rng.randint(0, 2), text=str(rng.random()), price=rng.randint(30, 90) * 1e5))
    rows = []
    for i, flat in enumerate(flats + [dict(f) for f in flats[:again]]):
        if i >= n:
            flat["published"] += dt.timedelta(rng.randint(40, 150))
            flat["price"] *= 0.9
            flat["living_area"] = round(flat["living_area"] + rng.choice([0, 0, 0.2]), 1)
            if rng.random() < 0.7:
                flat["text"] = str(rng.random())
        flat = {k: None if k in ("living_area", "kitchen_area", "ceiling_height", "balcony") and rng.random() < 0.2 else v
                for k, v in flat.items()}
        ended = flat["published"] + dt.timedelta(30)
        rows.append((i, flat["place"], flat["published"], ended, flat["price"], flat["price"],
                     float(round(flat["airports_nearest"] / 200)), float(round(flat["city_centers_nearest"] / 200)),
                     flat["text"], flat["text"], *[flat[d] for d in relisting.DETAILS]))
    return rows


def test_planted_relistings_are_found(spark):
    schema = ("ad_id long, place int, published date, ended date, first_price double, last_price double, near_airport double, "
              "near_centre double, long_text string, text string, rooms int, floor int, floors_total int, total_area double, "
              "living_area double, kitchen_area double, ceiling_height double, airports_nearest double, "
              "city_centers_nearest double, balcony int")
    n, again = 6000, 400
    got = relisting.relistings(spark.createDataFrame(made_up_flats(n, again), schema)).collect()
    right = [r for r in got if r.ad_id == r.previous_ad_id + n]
    assert len(right) >= 0.9 * again and len(right) >= 0.9 * len(got)
    row = right[0]
    assert row.first_ad_id == row.previous_ad_id and row.listing_number == 2 and abs(row.price_change + 0.1) < 1e-9
    assert row.days_since_first == (row.published - row.first_published).days + 30


def test_no_listings_and_raw_tables(spark, tiny, odd):
    for data in (tiny, odd):
        found = relisting.relisted_flats(spark, data)
        assert found.where("published < first_published or listing_number < 2").count() == 0
