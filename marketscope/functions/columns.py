"""Column helpers: safe ratios, null-safe joins and one-row totals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ratio(num, den) -> Column:
    """num / den as double; null when either side is null or den is 0."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.try_divide(num.cast("double"), den.cast("double"))


def share(flag: Column) -> Column:
    """Share of rows where ``flag`` is true, as an aggregate (nulls count as false)."""
    return ratio(F.count_if(flag), F.count(F.lit(1)))


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str] | tuple[str, ...],
                 how: str = "left") -> DataFrame:
    """Join two tables on ``keys`` where a null key matches a null key.

    Group keys are nullable (a null zone is its own segment), so aggregates
    computed separately are joined with null-safe equality. The right side's
    copies of the keys are dropped.
    """
    keys = list(keys)
    if not keys:
        return with_totals(left, right)
    renamed = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(renamed[f"_rk_{k}"]) for k in keys])
    joined = left.join(renamed, cond, how)
    if how in ("full", "outer", "full_outer", "fullouter"):
        # Rows found only on the right side carry their keys in the right copy.
        rest = [c for c in left.columns if c not in keys]
        right_rest = [c for c in right.columns if c not in keys]
        return joined.select(*[F.coalesce(left[k], renamed[f"_rk_{k}"]).alias(k) for k in keys],
                             *[left[c] for c in rest], *[renamed[c] for c in right_rest])
    return joined.drop(*[f"_rk_{k}" for k in keys])


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a table of totals with at most one row (a global
    aggregate) to every row; they are null when it has no row.

    The totals become an uncorrelated scalar subquery: Spark computes the one
    row in a job of its own and substitutes it into the plan as a value, so
    no join is involved.
    """
    cols = totals.columns
    packed = totals.select(F.struct(*cols).alias("_totals")).scalar()
    return df.withColumn("_totals", packed).select(
        *df.columns, *[F.col(f"_totals.{c}").alias(c) for c in cols])


def null_if_nan(col: Column) -> Column:
    """Undefined numeric results are null, never NaN."""
    return F.when(~F.isnan(col), col)


def seconds_between(start: str, end: str):
    """Seconds from ``start`` to ``end`` with fractions. Zone-less times are
    subtracted as they are, so the session's time zone has no effect."""
    return (F.col(end) - F.col(start)).cast("interval second").cast("decimal(20, 6)")
