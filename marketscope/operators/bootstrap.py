"""Bootstrap confidence intervals in one pass: each unit's weights come from a hash of its id."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Resamples are made in ``HASHES`` times ``PARTS``: each hash gives one weight to each part.
HASHES, PARTS = 125, 8
_POISSON = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(20)])


def resample_weights(name: str, unit: str) -> np.ndarray:
    """How often ``unit`` counts in each resample (parts x hashes): Poisson numbers of mean 1."""
    digests = b"".join(hashlib.md5(f"{name}:{j}:{unit}".encode()).digest() for j in range(HASHES))
    shares = np.frombuffer(digests, ">u2").reshape(HASHES, PARTS).T / 65536
    return np.searchsorted(_POISSON, shares, side="right")


def resampled_counts(units: DataFrame, group: str, arm: str, unit: str, value: str, size: str) -> DataFrame:
    """Per group, arm, ``value`` and part of the resamples: ``n`` and ``total``, arrays over the resamples
    with the units that count there and the sum of their ``size``.

    Tasks add up their own units first, so what is shuffled depends on the number of distinct values.
    """
    keys = [group, arm, value]
    rows = units.select(group, arm, F.col(value).cast("long").alias(value), F.col(unit).cast("string").alias("_unit"),
                        F.col(size).cast("double").alias("_size"))
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = ", ".join(f"{k} {types[k]}" for k in keys) + ", part int, n array<double>, total array<double>"

    def add_up(batches):
        for batch in batches:
            frame = batch.to_pandas()
            for key, rows in frame.groupby(keys, dropna=False):
                weights = np.stack([resample_weights(key[0], u) for u in rows["_unit"]])
                n, total = weights.sum(axis=0, dtype=float), np.tensordot(rows["_size"].to_numpy(), weights, 1)
                known = [pa.array([None if pd.isna(k) else k] * PARTS, batch.schema.field(c).type) for c, k in zip(keys, key)]
                sums = [pa.array(s.tolist(), pa.list_(pa.float64())) for s in (n, total)]
                yield pa.RecordBatch.from_arrays([*known, pa.array(range(PARTS), pa.int32()), *sums], names=[*keys, "part", "n", "total"])

    sums = rows.mapInArrow(add_up, schema).groupBy(*keys, "part").agg(
        *[Summarizer.sum(array_to_vector(F.col(c))).alias(c) for c in ("n", "total")])
    return sums.select(*keys, "part", *[vector_to_array(c).alias(c) for c in ("n", "total")])


def weighted_medians(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each column of ``counts``, the median of ``values`` (ascending) that occur so often; NaN for none."""
    below = np.cumsum(counts, axis=0)
    n = below[-1]
    at = lambda rank: values[np.minimum((below <= rank).sum(axis=0), len(values) - 1)]
    return np.where(n > 0, (at(np.floor((n - 1) / 2)) + at(np.ceil((n - 1) / 2))) / 2, np.nan)
