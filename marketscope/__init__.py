"""marketscope: Spark jobs for market research and product experiments.

The library turns raw exports from five kinds of study into analysis tables:

* property listings: segments, seasonality, price structure, dashboard cubes;
* startups: funding profiles, trends, exits and an investment shortlist;
* food-service venues: market mix, bills, seating, top venues, chains;
* an online game: payer shares, attribute effects, purchase activity;
* a product A/B test: sample size, duration, power, split checks and readouts;

plus shared exploratory operators (profiling, deduplication, outlier trimming,
histograms, box plots, pivots, correlations, phi-K) and data-quality reports.

Everything is expressed with the DataFrame API so that Catalyst can push filters
and projections into the scans and the work is partitioned across executors.
"""

__version__ = "0.1.0"
