"""The pipeline's stages on repeated rows and rows without an id; all texts are made up here."""

from __future__ import annotations

import random

import corpus_pipeline as pipeline


def test_repeated_rows_and_rows_without_an_id(spark, tmp_path):
    rng = random.Random(4)
    text = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))
    plain, other, passage, item = text(150), text(150), text(60), text(30)
    rows = [(1, plain), (1, plain), (2, plain), (None, plain), (None, other), (None, other), (3, text(100) + " " + passage),
            (None, f"{passage} {other[::-1]}"), (None, f"{text(90)} {item}")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    spark.createDataFrame([(1, None)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    folder = str(tmp_path)

    assert pipeline.keep_good_quality(spark, docs, folder).count() == len(rows)
    docs = pipeline.keep_one_of_each_group(spark, docs, folder)
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == sorted(
        (i or 0, t) for i, t in [rows[0], rows[4], *rows[6:]])
    docs = pipeline.cut_repeated_passages(spark, docs, folder)
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == sorted(
        (i or 0, t) for i, t in [rows[0], rows[4], rows[6], (None, other[::-1]), rows[8]])
    docs = pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert sorted(r.doc_id or 0 for r in docs.collect()) == [0, 0, 1, 3]
