"""Record linkage without labels: how likely two records that agree on some details are one thing."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Iterations after which the estimates have settled.
STEPS = 500


def candidate_pairs(rows: DataFrame, key: str, blocks: dict[str, list[str]]) -> DataFrame:
    """Pairs of ``key`` (``a`` < ``b``) whose rows are equal in all columns of at least one of ``blocks``.

    A row with a null in a block's columns has no partner there. Each block's
    columns should tell things apart so well that few different ones share them.
    """
    keys = [F.when(F.forall(F.array(*[F.col(c).isNotNull() for c in columns]), lambda known: known),
                   F.struct(F.lit(name).alias("block"), F.md5(F.to_json(F.struct(*columns))).alias("value")))
            for name, columns in blocks.items()]
    keyed = rows.select(key, F.explode(F.array_compact(F.array(*keys))).alias("shared"))
    other = keyed.select(F.col(key).alias("b"), "shared")
    return (keyed.withColumnRenamed(key, "a").join(other, "shared").where("a < b").select("a", "b").distinct())


def match_chances(pairs: DataFrame, agreements: list[str], chance: str = "chance") -> DataFrame:
    """``pairs`` with the chance that both records are one thing.

    ``agreements`` are boolean columns, null where a detail is unknown. Pairs are
    taken as a mixture of matches and others, within which details agree
    independently; the shares are found by expectation maximisation on the
    counts of each pattern, of which there are at most 3 to the power of the
    number of details. With no pairs nothing is learned and none is returned.
    """
    codes = [F.coalesce(F.col(a).cast("int"), F.lit(-1)) for a in agreements]
    coded = pairs.withColumn("_pattern", F.array(*codes))
    counts = coded.groupBy("_pattern").agg(F.count(F.lit(1)).alias("n")).collect()
    if not counts:
        return pairs.withColumn(chance, F.lit(None).cast("double"))
    chances = fit_mixture(np.array([r["_pattern"] for r in counts]), np.array([r["n"] for r in counts], float))
    known = pairs.sparkSession.createDataFrame(
        [(r["_pattern"], float(c)) for r, c in zip(counts, chances)], f"_pattern array<int>, {chance} double")
    return coded.join(F.broadcast(known), "_pattern").drop("_pattern")


def fit_mixture(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The chance of a match for each pattern of agreement (1), difference (0) and unknown (-1)."""
    agree, differ = patterns == 1, patterns == 0
    share, match, other = 0.1, np.full(patterns.shape[1], 0.9), np.full(patterns.shape[1], 0.1)
    for _ in range(STEPS):
        log = lambda p: agree @ np.log(p) + differ @ np.log(1 - p)
        odds = np.log(share / (1 - share)) + log(match) - log(other)
        chances = 1 / (1 + np.exp(-np.clip(odds, -700, 700)))
        # Half a pair of either kind keeps shares away from 0 and 1.
        rate = lambda w: (w @ agree + 0.5) / (w @ (agree | differ) + 1)
        share = ((counts @ chances) + 0.5) / (counts.sum() + 1)
        match, other = rate(counts * chances), rate(counts * (1 - chances))
    return chances
