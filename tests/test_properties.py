"""Property tests: numbers survive being written as page text and read again, and
results do not depend on how the input is partitioned or ordered."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotscope.functions import parsing
from lotscope.operators import ingest
from lotscope.sources.tables import read_table
from tests.helpers import spark_rows


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(0, 10**12), min_size=1, max_size=40))
def test_written_numbers_are_read_back(spark, numbers):
    rows = [(n, f"${n:,}", f"MSRP ${n:,}", f"{n:,} mi.", f"Town (West), TX ({n:,} mi.)") for n in numbers]
    df = spark.createDataFrame(rows, "n long, price string, msrp string, mileage string, location string")
    got = df.select(
        "n",
        parsing.parse_price(F.col("price")),
        parsing.parse_msrp(F.col("msrp")),
        parsing.parse_mileage(F.col("mileage")),
        parsing.parse_distance(F.col("location")),
    ).collect()
    assert all(set(row) == {row.n} for row in got)


def test_malformed_texts_are_null(spark):
    cases = [
        (parsing.parse_price, ["31,500", "$31,500.50", "Not Priced", "$", "$1 2", None]),
        (parsing.parse_msrp, ["$33,900", "MSRP n/a", "MSRP", None]),
        (parsing.parse_mileage, ["n/a", "-3 mi.", "1012\n mi.", "12\n", "", None]),
        (parsing.parse_distance, ["Town, TX", "(12\n, mi.)", "(-4 mi.)", "", None]),
    ]
    for parse, texts in cases:
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        assert [r[0] for r in df.select(parse(F.col("t"))).collect()] == [None] * len(texts), parse.__name__


def test_listing_date_covers_all_dates(spark):
    days = [1, -1, 0, None, 739431, 739432, -2912627, -2912628, 2**62, -(2**62)]
    df = spark.createDataFrame([(d,) for d in days], "d long").select(
        parsing.listed_on(F.col("d"), F.lit("2025-06-30").cast("date")).cast("string")
    )
    expected = ["2025-06-29", "2025-07-01", None, None, "0001-01-01", None, "9999-12-31", None, None, None]
    assert [r[0] for r in df.collect()] == expected


def test_ingest_does_not_depend_on_partitioning(spark, data_dir):
    root = f"{data_dir}/odd"
    listings = read_table(spark, root, "listings")
    history = read_table(spark, root, "price_history")
    obs = read_table(spark, root, "observations")
    reshuffled = obs.repartition(13).orderBy(F.rand(seed=5))
    for build in (
        lambda o: ingest.upsert_listings(listings, o),
        lambda o: ingest.append_price_history(history, o),
        lambda o: ingest.conform_observations(o),
    ):
        assert spark_rows(build(obs.coalesce(1))) == spark_rows(build(reshuffled))
