"""Venue jobs against their reference SQL on regular and odd data."""

import pytest

JOBS = ["venue_mix", "average_bill", "seating_capacity", "top_venues", "top_venues_by_category",
        "opening_opportunities", "chain_share", "largest_chains", "cappuccino_price",
        "round_the_clock", "price_band_mix", "venue_duplicates", "top_streets",
        "single_venue_streets"]


def test_bill_parsing(spark):
    from pyspark.sql import functions as F
    from marketscope.functions.text import average_bill, cup_price
    texts = ["Средний счёт:1200–1700 ₽", "Средний счёт:от 500 ₽", "Средний счёт:350 ₽",
             "Средний счёт:100-300 ₽", "Цена чашки капучино:150–250 ₽", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(average_bill(F.col("t")).alias("b"), cup_price(F.col("t")).alias("c")).collect()
    assert [r["b"] for r in got] == [1450.0, 500.0, 350.0, 200.0, None, None]
    assert [r["c"] for r in got] == [None, None, None, None, 200.0, None]


def test_street_key(spark):
    from pyspark.sql import functions as F
    from marketscope.plans.venues import street_key
    addresses = ["Город, Лесная улица, 5", "город,  лесная   УЛИЦА ,7, корп. 2",
                 "Город, Ёлкская улица, 1", "Город, Елкская улица, 2",
                 "Город, Е\u0308лкская улица, 3", "Город без улицы", "Город, , 4"]
    df = spark.createDataFrame([(a,) for a in addresses], "address string")
    got = [r[0] for r in df.select(street_key(F.col("address"))).collect()]
    assert got == ["лесная улица", "лесная улица", "елкская улица", "елкская улица",
                   "елкская улица", None, None]
