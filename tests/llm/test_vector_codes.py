"""Vector codes against plain Lloyd's method; all vectors are made up here."""

from __future__ import annotations

import numpy as np
import pytest

from marketscope.llm.vector_codes import compress_vectors, reassign

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, vector int"


def plain_lloyd(vectors, parts, entries, rounds, scale=4096.0):
    whole = np.floor(np.array(vectors, np.float32).astype(float) * scale).astype(np.int64).reshape(len(vectors), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()
    nearest = lambda: ((whole[:, :, None] - books[None]) ** 2).sum(-1)
    for _ in range(rounds):
        codes = nearest().argmin(2)
        for p in range(parts):
            for e in range(books.shape[1]):
                if (codes[:, p] == e).any():
                    books[p, e] = whole[codes[:, p] == e, p].sum(0) // (codes[:, p] == e).sum()
    return nearest().argmin(2), nearest().min(2).sum(1), books


@pytest.mark.parametrize("n", [3, 700])
def test_codes_equal_plain_lloyd(spark, n):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 12))
    vectors = (np.round(centres[rng.integers(0, 20, n)] + rng.normal(size=(n, 12)) / 3, 1)).astype(np.float32)
    vectors[n // 3: n // 2] = vectors[0]  # many copies and many ties
    rows = [(i, v.tolist(), i % 3 or None, "x", 1) for i, v in enumerate(vectors)]
    broken = [(-5, None, 1, "x", 1), (-4, [], 1, "x", 1), (-3, [None] * 12, 1, "x", 1), (-2, [float("nan")] * 12, 1, "x", 1),
              (-1, [float("inf")] * 12, 1, "x", 1), (n, [1.0] * 8, 1, "x", 1)]
    df = spark.createDataFrame(rows + broken, SCHEMA).repartition(5)
    got, books = compress_vectors(df, parts=4, entries=8, rounds=5)
    codes, errors, want_books = plain_lloyd(vectors, 4, 8, 5)
    assert np.array_equal(books, want_books)
    assert {r.vec_id: (tuple(r.codes), r.error, r.label) for r in got.collect()} == {
        i: (tuple(c), e, i % 3 or None) for i, (c, e) in enumerate(zip(codes, errors))}


def test_active_entries_keep_ties_at_the_lower_index():
    rng = np.random.default_rng(2)
    vectors = rng.integers(0, 4, (500, 2))
    books = rng.integers(0, 4, (6, 2))
    codes, distances = reassign(vectors, books, np.ones(6, bool), np.zeros(500, int), np.zeros(500, int))
    for _ in range(20):
        moved = rng.random(6) < 0.4
        new = np.where(moved[:, None], rng.integers(0, 4, (6, 2)), books)
        codes, distances = reassign(vectors, new, moved, codes, distances)
        books, gaps = new, ((vectors[:, None] - new[None]) ** 2).sum(-1)
        assert np.array_equal(codes, gaps.argmin(1)) and np.array_equal(distances, gaps.min(1))


def test_no_vectors_and_parts_that_do_not_fit(spark):
    codes, books = compress_vectors(spark.createDataFrame([(1, None, 1, "x", 1)], SCHEMA))
    assert codes.count() == 0 and books.size == 0
    with pytest.raises(ValueError):
        compress_vectors(spark.createDataFrame([(1, [1.0] * 9, 1, "x", 1)], SCHEMA))
    huge = compress_vectors(spark.createDataFrame([(1, [3e38] * 8, 1, "x", 1), (2, [-3e38] * 8, 1, "x", 1)], SCHEMA))
    assert [r.error for r in huge.codes.collect()] == [0, 0]
