"""Expected prices: worked examples, independence of the own price, and quality."""

from __future__ import annotations

import statistics
from collections import defaultdict

from pyspark.sql import functions as F

from lotscope import schemas
from lotscope.operators.clean import cleaned_listings
from lotscope.operators.fair_price import fair_price
from lotscope.sources.tables import read_table


def _listings(spark, rows):
    blank = dict.fromkeys(schemas.LISTING_COLUMNS)
    return spark.createDataFrame([tuple((blank | r)[c] for c in schemas.LISTING_COLUMNS) for r in rows], schemas.LISTINGS)


def _expected(df):
    return {r.vin: (r.expected_price, r.saving) for r in fair_price(df).collect()}


def test_worked_example(spark):
    # A and B ask 90 % and 80 % of their MSRP.  C has no MSRP and takes that of its title.
    a = {"vin": "A", "title": "2025 Kia Sportage LX", "msrp": 30000, "price": 27000, "dealer": "x"}
    b = {"vin": "B", "title": "2025 Kia Sportage EX", "msrp": 40000, "price": 32000, "dealer": "y"}
    c = {"vin": "C", "title": " 2025  kia sportage EX", "dealer": None}
    got = _expected(_listings(spark, [a, b, c]))
    assert got == {"A": (24000.0, -3000.0), "B": (36000.0, 4000.0), "C": (34000.0, None)}
    # Of the same dealer, B's share counts once more beside the five of all others.
    d = {"vin": "D", "title": "x", "msrp": 10000, "price": 10000, "dealer": "y"}
    assert _expected(_listings(spark, [a, b, d]))["D"] == (round(10000 * (0.8 + 5 * 0.85) / 6, 2), round(10000 * (0.8 + 5 * 0.85) / 6, 2) - 10000)


def test_few_prices_and_no_msrp(spark):
    alone = {"vin": "A", "title": None, "price": 20000}
    assert _expected(_listings(spark, [alone])) == {"A": (None, None)}
    assert _expected(_listings(spark, [alone, {"vin": "B", "msrp": 0}])) == {"A": (None, None), "B": (20000.0, None)}
    assert _expected(_listings(spark, [])) == {}


def test_own_price_has_no_influence_and_errors_are_small(spark, data_dir):
    listings = read_table(spark, f"{data_dir}/sf0.01", "listings")
    before = _expected(listings)
    vin = listings.filter("price is not null and msrp is null").first().vin
    other = _expected(listings.withColumn("price", F.when(F.col("vin") == vin, 1).otherwise(F.col("price"))))
    assert other[vin][0] == before[vin][0] and len(before) == listings.count()

    cohorts = defaultdict(list)
    for r in cleaned_listings(listings).dropna(subset=["year", "model", "trim", "price"]).collect():
        cohorts[r.year, r.model, r.trim].append((r.vin, r.price))
    ours, plain = [], []
    for rows in cohorts.values():
        for vin, price in rows if len(rows) > 1 else []:
            ours.append(abs(before[vin][1]))
            plain.append(abs(price - (sum(p for _, p in rows) - price) / (len(rows) - 1)))
    assert len(ours) > 900
    assert statistics.median(ours) <= 0.85 * statistics.median(plain), (statistics.median(ours), statistics.median(plain))
