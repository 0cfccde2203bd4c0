"""Dense venue areas and linked groups against brute force; the extra venues are made up here."""

from __future__ import annotations

import random

import numpy as np
import pytest

from marketscope.operators.components import linked_groups
from marketscope.plans import quarters
from marketscope.plans.venues import venue_duplicates
from marketscope.sources.raw import load


def brute_force(venues):
    """Density clustering over all pairs."""
    venues = sorted(venues)
    ids = np.array([v[0] for v in venues])
    lat, lng = (np.radians([v[i] for v in venues]) for i in (1, 2))
    h = (np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lng[:, None] - lng) / 2) ** 2)
    metres = 2 * 6_371_000 * np.arcsin(np.sqrt(h))
    near = metres <= 300
    central = near.sum(1) >= 5
    label = np.where(central, np.arange(len(ids)), len(ids))
    while True:
        new = np.where(central, np.where(near & central, label, len(ids)).min(1), label)
        if (new == label).all():
            break
        label = new
    for i in np.flatnonzero(~central & (near & central).any(1)):
        label[i] = label[np.where(near[i] & central, metres[i], np.inf).argmin()]
    out = {}
    for i, v in enumerate(venues):
        inside = label == label[i]
        out[v[0]] = (bool(central[i]), *((int(ids[label[i]]), int(inside.sum()), sorted({w[3] for w, k in zip(venues, inside) if k}))
                                         if label[i] < len(ids) else (None, None, None)))
    return out


def rows_of(df):
    return {r.venue_id: (r.central, r.quarter_id, r.quarter_venues, r.districts) for r in df.collect()}


def test_quarters_equal_brute_force(spark, sf001, odd):
    for data in (sf001, odd):
        kept = venue_duplicates(spark, data).where("kept").select("venue_id")
        venues = load(spark, data, "eateries").join(kept, "venue_id", "left_semi").select("venue_id", "lat", "lng", "district")
        assert rows_of(quarters.venue_quarters(spark, data)) == brute_force([tuple(r) for r in venues.collect()])


def test_streets_of_venues_and_shared_spots(spark):
    """Long rows of venues make one quarter, and several venues may stand at one spot."""
    rng = random.Random(9)
    venues = [(1000 - i, 55.0 + i * 0.0006, 37.0, f"d{i // 50}") for i in range(150)]
    venues += [(2000 + i, 55.3, 37.0, "d9") for i in range(5)] + [(3000, 55.302, 37.0, "d8"), (3001, 55.4, 37.0, "d8")]
    venues += [(4000 + i, 55.6 + rng.random() / 40, 37.3 + rng.random() / 30, "mixed") for i in range(300)]
    df = spark.createDataFrame(venues + [(9999, None, None, "d1")], "venue_id long, lat double, lng double, district string")
    assert rows_of(quarters.quarters(df)) == brute_force(venues) | {9999: (False, None, None, None)}


@pytest.mark.parametrize("seed", [1, 2])
def test_linked_groups(spark, seed):
    rng = random.Random(seed)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(500 + i, 501 + i) for i in range(60)] + [(700, 700)]
    links += [(900, 901 + i) for i in range(80)]
    group = {i: i for link in links for i in link}
    for _ in group:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    got = linked_groups(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in got} == group and len(got) == len(group)
