"""Least squares with indicator columns, fitted on sums instead of rows.

One factor may have any number of levels: its effects are eliminated first, so
only the other columns' small system is solved in one place.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscope.functions.columns import join_on_keys, ratio


def _level(factor: str) -> Column:
    """A factor's value as the name of its indicator column; null is a value like any other."""
    return F.coalesce(F.concat(F.lit(f"{factor}="), F.col(factor).cast("string")), F.lit(factor))


def fitted_values(df: DataFrame, target: str, number: str, factors: list[str], absorbed: str,
                  out: str = "fitted") -> DataFrame:
    """``df`` with the ordinary least-squares fit of ``target`` as column ``out``.

    The model has the numeric column ``number`` and one indicator per value of
    ``absorbed`` and of each of ``factors``, nulls included. ``factors`` should have
    few values together (their indicators make one dense system); ``absorbed`` may
    have very many. Fitted values don't depend on which redundant indicators
    are dropped. Rows must have a target and number.
    """
    centre = df.agg(F.avg(number).alias("x"), F.avg(target).alias("y")).first()
    if centre.x is None:
        return df.withColumn(out, F.lit(None).cast("double"))
    x, y = F.col(number) - centre.x, F.col(target) - centre.y
    cells = df.groupBy(absorbed, *factors).agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("x"), F.sum(y).alias("y"),
        F.sum(x * x).alias("xx"), F.sum(x * y).alias("xy")).persist()
    try:
        coefficients, groups = _solve(cells, factors, absorbed)
        effect = x * coefficients.get("", 0.0)
        for factor in factors:
            pairs = [F.lit(v) for k, c in coefficients.items() if k.partition("=")[0] == factor for v in (k, c)]
            effect = effect + F.create_map(*pairs)[_level(factor)]
        return (join_on_keys(df, groups, [absorbed]).withColumn(out, F.col("_group") + effect + centre.y)
                .drop("_group"))
    finally:
        cells.unpersist()


def _solve(cells: DataFrame, factors: list[str], absorbed: str) -> tuple[dict[str, float], DataFrame]:
    """Coefficients of the number ("") and each indicator, and every absorbed value's own effect."""
    columns = F.array(F.struct(F.lit("").alias("k"), F.col("x").alias("m"), F.col("xy").alias("t")),
                      *[F.struct(_level(f).alias("k"), F.col("n").cast("double").alias("m"), F.col("y").alias("t"))
                        for f in factors])
    entries = cells.withColumn("c", columns)
    # Products of two columns over all rows: those of the number with itself, with an indicator, and of two indicators.
    value = (F.when((F.col("a.k") == "") & (F.col("b.k") == ""), F.col("xx"))
             .when((F.col("a.k") == "") | (F.col("b.k") == ""), F.col("x")).otherwise(F.col("n").cast("double")))
    products = (entries.select("n", "x", "xx", "c", F.explode("c").alias("a"))
                .select("n", "x", "xx", "a", F.explode("c").alias("b"))
                .groupBy(F.col("a.k").alias("j"), F.col("b.k").alias("k")).agg(F.sum(value).alias("v")))
    targets = entries.select(F.inline("c")).groupBy("k").agg(F.sum("t").alias("t"))

    # What the absorbed factor explains of them, from each of its values' sums.
    totals = cells.groupBy(absorbed).agg(F.sum("n").alias("g_n"), F.sum("y").alias("g_y"))
    sums = entries.select(absorbed, F.inline("c")).groupBy(absorbed, "k").agg(F.sum("m").alias("m"))
    profile = join_on_keys(totals, sums.groupBy(absorbed).agg(F.collect_list(F.struct("k", "m")).alias("c")), [absorbed])
    explained = (profile.select("g_n", "c", F.explode("c").alias("a")).select("g_n", "a", F.explode("c").alias("b"))
                 .groupBy(F.col("a.k").alias("j"), F.col("b.k").alias("k"))
                 .agg(F.sum(F.col("a.m") * F.col("b.m") / F.col("g_n")).alias("v")))
    explained_targets = (profile.select("g_n", "g_y", F.inline("c")).groupBy("k")
                         .agg(F.sum(F.col("m") * F.col("g_y") / F.col("g_n")).alias("t")))

    rows = {r.k: r.t for r in targets.collect()}
    place = {k: i for i, k in enumerate(sorted(rows))}
    matrix, right = np.zeros((len(place), len(place))), np.array([rows[k] for k in place])
    for r in products.collect():
        matrix[place[r.j], place[r.k]] += r.v
    scale = np.sqrt(np.maximum(matrix.diagonal(), 1e-300))
    for r in explained.collect():
        matrix[place[r.j], place[r.k]] -= r.v
    for r in explained_targets.collect():
        right[place[r.k]] -= r.t
    solved = np.linalg.lstsq(matrix / np.outer(scale, scale), right / scale, rcond=1e-10)[0] / scale
    coefficients = {k: float(solved[i]) for k, i in place.items()}

    known = F.create_map(*[F.lit(v) for pair in coefficients.items() for v in pair])
    others = F.aggregate("c", F.lit(0.0), lambda total, c: total + c["m"] * known[c["k"]])
    return coefficients, profile.select(absorbed, ratio(F.col("g_y") - others, "g_n").alias("_group"))
