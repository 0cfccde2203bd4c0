"""Unicode composition of names, and how long texts are counted."""

import re
import unicodedata

from pyspark.sql import functions as F

from marketscope.functions import text
from marketscope.operators.explore import profile


def test_texts_that_skip_python_are_composed_already():
    plain = re.compile(text._COMPOSED)
    for code in (c for c in range(0x10000) if not 0xD800 <= c < 0xE000):
        letter = chr(code)
        if plain.match(letter):
            assert unicodedata.is_normalized("NFC", "a" + letter) and unicodedata.combining(letter) == 0


def test_composed_names(spark):
    names = ["Йод", unicodedata.normalize("NFD", "Йод"), "café", "Åre", "two\nlines\n", "", None, "각", "가"]
    rows = spark.createDataFrame(list(enumerate(names)), "i int, name string")
    got = {r.i: r.out for r in rows.select("i", text.nfc(F.col("name")).alias("out")).collect()}
    assert got == {i: n and unicodedata.normalize("NFC", n) for i, n in enumerate(names)}


def test_long_texts_are_counted_by_digest(spark):
    long = "x" * 5000
    rows = spark.createDataFrame([(long + "a",), (long + "b",), (long + "a",), ("short",), (None,), ("",)], "t string")
    got = profile(rows).first()
    assert (got.row_count, got.null_count, got.distinct_count) == (6, 1, 4)
