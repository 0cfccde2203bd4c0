"""Exploratory operators: profiles, cleaning, distributions and associations.

Chart-style outputs (histograms, box plots, heat maps) are returned as the
tables behind the charts, computed where the data lives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketscope.functions.columns import join_on_keys, null_if_nan, ratio, with_totals
from marketscope.functions.text import norm_name
from marketscope.operators.quantiles import group_quantiles, median_of

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
           T.DecimalType)
DIGEST_CHARS = 64


def profile(df: DataFrame, columns: list[str] | None = None, approx: bool = False,
            rsd: float = 0.01, numeric_stats: bool = True) -> DataFrame:
    """One row per column: rows, nulls, distinct non-null values and, for
    numeric columns, min, max, mean and sample standard deviation as double.

    Rows are unpivoted to (column, value) and aggregated per column, so the
    plan does not widen with the number of columns; with ``approx=True``
    distinct values are estimated with HyperLogLog++ at relative standard
    deviation ``rsd`` (one sketch per column) instead of counted exactly.
    Values are compared as their text form, which is exact per column type;
    texts longer than a SHA-256 digest are shuffled as that digest.
    """
    columns = list(columns or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    none = F.lit(None).cast("double")
    cells = F.array(*[F.struct(
        F.lit(i).alias("i"), F.col(c).cast("string").alias("v"),
        (F.col(c).cast("double") if numeric_stats and isinstance(types[c], NUMERIC)
         else none).alias("x")) for i, c in enumerate(columns)])
    long = df.select(F.inline(cells))
    value = F.when(F.length("v") > DIGEST_CHARS, F.sha2("v", 256)).otherwise(F.col("v"))
    distinct = F.approx_count_distinct("v", rsd) if approx else F.count_distinct(value)
    stats = long.groupBy("i").agg(
        F.count(F.lit(1)).alias("row_count"), F.count("v").alias("_nn"),
        distinct.cast("long").alias("distinct_count"), F.min("x").alias("min_value"),
        F.max("x").alias("max_value"), F.avg("x").alias("mean_value"),
        F.stddev_samp("x").alias("stddev_value"))
    # Every column gets a row, also when the table is empty.
    spine = df.sparkSession.range(len(columns)).select(F.col("id").cast("int").alias("i"))
    stats = spine.join(stats, "i", "left")
    names = F.element_at(F.array(*[F.lit(c) for c in columns]), F.col("i") + 1)
    zero = F.lit(0).cast("long")
    return stats.select(names.alias("column_name"),
                        F.coalesce(F.col("row_count"), zero).alias("row_count"),
                        F.coalesce(F.col("row_count") - F.col("_nn"), zero).alias("null_count"),
                        F.coalesce(F.col("distinct_count"), zero).alias("distinct_count"),
                        "min_value", "max_value", "mean_value",
                        null_if_nan(F.col("stddev_value")).alias("stddev_value"))


def fill_missing(df: DataFrame, col: str, by: list[str], out: str,
                 valid: tuple[float, float] | None = None) -> DataFrame:
    """Replace nulls in ``col`` by the median of its group (``by``, null keys
    their own groups) and flag filled rows in ``filled``.

    Only values within the inclusive ``valid`` range feed the medians.
    """
    source = df.where(F.col(col).between(*valid)) if valid else df
    medians = median_of(source, by, col, "_group_median")
    out_df = join_on_keys(df, medians, by, "left")
    return (out_df.withColumn(out, F.coalesce(F.col(col), F.col("_group_median")))
            .withColumn("filled", F.col(col).isNull() & F.col("_group_median").isNotNull())
            .drop("_group_median"))


def trim_outliers(df: DataFrame, col: str, by: list[str] = (), lower: float = 0.01,
                  upper: float = 0.99) -> DataFrame:
    """Keep rows whose ``col`` lies within the group's inclusive [lower, upper]
    quantiles (columns ``lo`` and ``hi``); rows with a null value are kept."""
    bounds = group_quantiles(df, list(by), col, {"lo": lower, "hi": upper})
    joined = join_on_keys(df, bounds, list(by), "left")
    return joined.where(F.col(col).isNull() | F.col(col).between(F.col("lo"), F.col("hi")))


def histogram(df: DataFrame, col: str, bins: int, by: list[str] | tuple[str, ...] = ()
              ) -> DataFrame:
    """Counts per equal-width bin over [min, max] (per group of ``by``), empty
    bins included; the last bin also holds the maximum, and a constant
    column gives one bin."""
    by = list(by)
    values = df.select(*by, F.col(col).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    rng = values.groupBy(*by).agg(F.min("_x").alias("lo"), F.max("_x").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    nbins = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.lit(bins))
    bin_of = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("_x") - F.col("lo")) / width).cast("int") + 1, F.lit(bins)))
    with_range = join_on_keys(values, rng, by, "inner") if by else with_totals(values, rng)
    counted = (with_range.select(*by, bin_of.alias("bin"))
               .groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("listings")))
    spine = rng.select(*by, "lo", "hi", F.explode(F.sequence(F.lit(1), nbins)).alias("bin"))
    low = F.col("lo") + (F.col("bin") - 1) * width
    return (join_on_keys(spine, counted, [*by, "bin"], "left")
            .select(*by, F.col("bin").cast("int"), low.alias("bin_low"),
                    (low + width).alias("bin_high"),
                    F.coalesce(F.col("listings"), F.lit(0)).cast("long").alias("listings")))


def box_summary(df: DataFrame, col: str, by: list[str]) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5·IQR of the quartiles)
    and outlier count per group."""
    q = group_quantiles(df, by, col, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    joined = join_on_keys(df.select(*by, col), q, by, "left")
    iqr = F.col("q3") - F.col("q1")
    lo_fence, hi_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    x = F.col(col)
    return joined.groupBy(*by).agg(
        F.count(F.lit(1)).alias("listings"), F.first("q1").alias("q1"),
        F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(x >= lo_fence, x)).cast("double").alias("whisker_low"),
        F.max(F.when(x <= hi_fence, x)).cast("double").alias("whisker_high"),
        F.count_if((x < lo_fence) | (x > hi_fence)).alias("outliers"))


def pivot_summary(df: DataFrame, rows: list[str], col: str, values: list,
                  agg: Column) -> DataFrame:
    """Two-way table of ``agg`` by ``rows`` and the listed values of ``col``
    (one output column per value). Listing the values keeps the plan to one
    aggregation, without a pass to discover them."""
    return df.groupBy(*rows).pivot(col, values).agg(agg)


def deduplicate(df: DataFrame, keys: list[str], order_by: list[str],
                normalize: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Keep the first row (smallest ``order_by``) per key, after folding case
    and white space in the ``normalize`` key columns.

    An aggregate over a struct led by the ordering columns, so rows sharing a
    key are reduced on every map task before the shuffle.
    """
    folded = df
    for c in normalize:
        folded = folded.withColumn(f"_k_{c}", norm_name(F.col(c)))
    group = [f"_k_{c}" if c in normalize else c for c in keys]
    rest = [c for c in df.columns if c not in order_by]
    first = F.min(F.struct(*order_by, *rest)).alias("_first")
    return folded.groupBy(*group).agg(first).select(*[f"_first.{c}" for c in df.columns])


def pivot_medians(df: DataFrame, rows: list[str], col: str, values: list, measure: str,
                  prefix: str) -> DataFrame:
    """Two-way table of the median of ``measure`` by ``rows`` and the listed
    values of ``col`` (one output column per value, named prefix + value)."""
    med = median_of(df.where(F.col(col).isin(values)), rows + [col], measure, "_m")
    wide = med.groupBy(*rows).pivot(col, values).agg(F.first("_m"))
    keys = df.select(*rows).distinct()
    out = join_on_keys(keys, wide, rows, "left")
    return out.select(*rows, *[F.col(f"`{v}`").cast("double").alias(f"{prefix}{v}")
                               for v in values])


def correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r and pair count for every ordered pair (a before b) of
    ``columns``, over rows where both are present: each row is unpivoted into
    its pairs, which are then grouped."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(a).cast("double").alias("x"),
                 F.col(b).cast("double").alias("y")) for a, b in pairs])).alias("pair")).select("pair.*")
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    # r = Sxy / sqrt(Sxx * Syy); a constant column gives 0 / 0, hence null.
    r = F.try_divide(F.regr_sxy("y", "x"), F.sqrt(F.regr_sxx("y", "x") * F.regr_syy("y", "x")))
    return (values.groupBy("col_a", "col_b").agg(F.count_if(both).alias("n"), r.alias("r"))
            .withColumn("r", F.when(F.col("n") >= 2, null_if_nan(F.col("r")))))


def duplicate_groups(df: DataFrame, key: str, parts: list[Column]) -> DataFrame:
    """Per row: the size of its group of rows equal on ``parts`` and the
    smallest ``key`` of the group, which is the one to keep."""
    keyed = df.select(key, *[p.alias(f"_p{i}") for i, p in enumerate(parts)])
    cols = [f"_p{i}" for i in range(len(parts))]
    groups = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("group_size"),
                                      F.min(key).alias("keep_id"))
    return join_on_keys(keyed, groups, cols, "inner").select(
        key, "group_size", "keep_id", (F.col(key) == F.col("keep_id")).alias("kept"))


def fold_name(col: str) -> Column:
    """Name key in which case and spacing do not matter."""
    return norm_name(F.col(col))


__all__ = ["profile", "fill_missing", "trim_outliers", "histogram", "box_summary",
           "pivot_medians", "correlations", "duplicate_groups", "fold_name", "ratio"]
