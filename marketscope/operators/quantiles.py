"""Exact grouped quantiles that do not gather a group into one task.

``percentile``/``median`` keep every distinct value of a group in one
aggregation buffer, which fails when one group holds a large share of all
rows. ``group_quantiles`` instead

1. sketches each group with ``percentile_approx`` (a mergeable summary built
   with map-side partial aggregation) to get, for each wanted probability p,
   a narrow value slab [lo, hi] that must contain the exact order statistics
   (the slab spans p ± 3/accuracy, three times the sketch's rank error;
   groups of at most 4 * accuracy rows are taken whole);
2. counts, in one pass with map-side combining, how many values fall below
   each slab and how often each distinct value inside it occurs;
3. runs a running sum over the slab's distinct values only, to read off the
   values at ranks floor((n - 1)p) and the next one, and interpolates
   linearly between them, as ``percentile`` does.

The slab holds about 6/accuracy of a group's rows (all rows of small groups),
so no task sees more than a thin slice of even the largest group. If a slab
ever missed its ranks the job fails loudly rather than return a wrong value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketscope.functions.columns import join_on_keys

DEFAULT_ACCURACY = 10_000


def group_quantiles(df: DataFrame, by: list[str] | tuple[str, ...], value: str,
                    probs: dict[str, float], exact: bool = True,
                    accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per group of ``by``.

    Returns one row per group with at least one non-null value: the ``by``
    columns plus one double column per entry of ``probs`` (name -> p).
    Nulls and NaN are skipped. A null key is a group of its own.
    With ``exact=False`` the sketch answer is returned directly.
    """
    by = list(by)
    names = list(probs)
    ps = [float(probs[n]) for n in names]
    base = (df.select(*by, F.col(value).cast("double").alias("_v"))
            .where(F.col("_v").isNotNull() & ~F.isnan("_v")))
    if not exact:
        return base.groupBy(*by).agg(
            *[F.percentile_approx("_v", p, accuracy).cast("double").alias(n)
              for n, p in zip(names, ps)])

    margin = 3.0 / accuracy
    lo_ps = [max(0.0, p - margin) for p in ps]
    hi_ps = [min(1.0, p + margin) for p in ps]
    sketch = base.groupBy(*by).agg(
        F.count("_v").alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        F.percentile_approx("_v", lo_ps, accuracy).alias("_lo"),
        F.percentile_approx("_v", hi_ps, accuracy).alias("_hi"))
    # The ends of the range are known exactly. A group of at most
    # 4 * accuracy rows is its own slab: a bounded amount of work, and below
    # that size the sketch margin can be narrower than the one or two ranks
    # interpolation needs. Above it the margin spans at least 8 ranks more
    # than the sketch error.
    small = F.col("_n") <= 4 * accuracy
    lo = F.array(*[F.col("_min") if lp == 0.0 else
                   F.when(small, F.col("_min")).otherwise(F.col("_lo")[i])
                   for i, lp in enumerate(lo_ps)])
    hi = F.array(*[F.col("_max") if hp == 1.0 else
                   F.when(small, F.col("_max")).otherwise(F.col("_hi")[i])
                   for i, hp in enumerate(hi_ps)])
    slabs = sketch.select(*by, "_n", lo.alias("_lo"), hi.alias("_hi"))

    # For each probability, a value below its slab becomes a null "below" mark,
    # a value inside it is kept, and a value above it is dropped.
    marks = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(len(ps) - 1)), lambda i: F.struct(
            i.alias("i"),
            F.when(F.col("_v") >= F.get(F.col("_lo"), i), F.col("_v")).alias("v"),
            (F.col("_v") <= F.get(F.col("_hi"), i)).alias("keep"))),
        lambda m: m["keep"])
    cells = (join_on_keys(base, slabs, by, "inner")
             .select(*by, "_n", F.explode(marks).alias("_m"))
             .groupBy(*by, "_n", F.col("_m.i").alias("_i"), F.col("_m.v").alias("_v"))
             .agg(F.count(F.lit(1)).alias("_c")))
    running = Window.partitionBy(*by, "_i").orderBy(F.col("_v").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cells = cells.withColumn("_cum", F.sum("_c").over(running))

    pos = (F.col("_n") - 1) * F.element_at(F.array(*[F.lit(p) for p in ps]), F.col("_i") + 1)
    k = F.floor(pos)
    frac = pos - k
    inside = F.col("_v").isNotNull()
    per_prob = cells.groupBy(*by, "_n", "_i").agg(
        F.coalesce(F.max(F.when(~inside, F.col("_cum"))), F.lit(0)).alias("_below"),
        F.max("_cum").alias("_seen"),
        F.min(F.when(inside & (F.col("_cum") >= k + 1), F.col("_v"))).alias("_vk"),
        F.min(F.when(inside & (F.col("_cum") >= k + 2), F.col("_v"))).alias("_vk1"),
        F.first(frac).alias("_frac"), F.first(k).alias("_k"))
    needed = F.when(F.col("_frac") > 0, F.col("_k") + 2).otherwise(F.col("_k") + 1)
    ok = (F.col("_below") <= F.col("_k")) & (F.col("_seen") >= needed)
    value_at = F.when(F.col("_frac") == 0, F.col("_vk")).otherwise(
        F.col("_vk") + F.col("_frac") * (F.col("_vk1") - F.col("_vk")))
    per_prob = per_prob.select(
        *by, "_i",
        F.when(ok, value_at).otherwise(F.raise_error(F.lit(
            "quantile slab missed its rank; raise the accuracy")).cast("double")).alias("_q"))
    return per_prob.groupBy(*by).agg(
        *[F.max(F.when(F.col("_i") == j, F.col("_q"))).alias(n) for j, n in enumerate(names)])


def median_of(df: DataFrame, by: list[str] | tuple[str, ...], value: str, name: str,
              exact: bool = True) -> DataFrame:
    """Per-group median of ``value`` as column ``name``."""
    return group_quantiles(df, by, value, {name: 0.5}, exact=exact)


def medians_of(df: DataFrame, by: list[str] | tuple[str, ...], columns: dict[str, str],
               exact: bool = True) -> DataFrame:
    """Per-group medians of several columns in one quantile pass.

    ``columns`` maps an output name to its input column. The columns are
    unpivoted to (measure, value) rows, so one sketch and one slab pass serve
    all of them instead of one pass (and one join) per column. A group gets a
    null median for a column without values there.
    """
    by = list(by)
    names = list(columns)
    if len(names) == 1:
        return median_of(df, by, columns[names[0]], names[0], exact)
    long = df.select(*by, F.inline(F.array(*[
        F.struct(F.lit(j).alias("_measure"), F.col(columns[n]).cast("double").alias("_x"))
        for j, n in enumerate(names)])))
    per = group_quantiles(long, [*by, "_measure"], "_x", {"_med": 0.5}, exact=exact)
    return per.groupBy(*by).agg(*[F.max(F.when(F.col("_measure") == j, F.col("_med"))).alias(n)
                                  for j, n in enumerate(names)])
