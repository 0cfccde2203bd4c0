"""Reducing repeated deliveries of a record to its newest version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], order_by: str | list[str],
                   columns: list[str] | None = None, whole: bool = False) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` value(s).

    An aggregate per column with a partial (map-side) step: a key repeated in
    a third of all rows is reduced on every map task before the shuffle instead
    of being sorted in one task, and columns that are not used later are not
    read. Rows that tie on the ordering columns must be copies. Only ``columns``
    (default: all) are returned.

    With ``whole`` the columns are aggregated together, as one struct. Rows are
    narrower then (one ordering value, not one per column), and branches of a
    query that use different columns share one shuffle; but all ``columns`` are
    read, so name only those needed. It suits tables with text columns, which
    Spark aggregates by sorting in any case.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    rest = [c for c in (columns if columns is not None else df.columns)
            if c not in keys and c not in order]
    if whole:
        rows = df.select(*keys, *order, F.struct(*rest).alias("_row"))
        return _best_rows(rows, keys, order, ["_row"], F.max, F.max_by).select(*keys, *order, "_row.*")
    return _best_rows(df, keys, order, rest, F.max, F.max_by)


def first_per_key(df: DataFrame, key: str | list[str], order_by: str | list[str],
                  columns: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the smallest ``order_by`` value(s)."""
    keys = [key] if isinstance(key, str) else list(key)
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    rest = [c for c in (columns if columns is not None else df.columns)
            if c not in keys and c not in order]
    return _best_rows(df, keys, order, rest, F.min, F.min_by)


def _best_rows(df, keys, order, rest, best, best_by) -> DataFrame:
    if len(order) == 1:
        return df.groupBy(*keys).agg(best(order[0]).alias(order[0]), *[best_by(c, order[0]).alias(c) for c in rest])
    place = F.struct(*order)
    return df.groupBy(*keys).agg(*[best_by(c, place).alias(c) for c in order + rest])


def distinct_by_key(df: DataFrame, key: str | list[str],
                    columns: list[str] | None = None) -> DataFrame:
    """One row per key for tables whose rows sharing a key are exact copies."""
    keys = [key] if isinstance(key, str) else list(key)
    cols = columns if columns is not None else df.columns
    rest = [c for c in cols if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    return df.groupBy(*keys).agg(*[F.min(c).alias(c) for c in rest])
