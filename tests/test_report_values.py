"""Report values worked out by hand for five made-up vehicles and their prices.

Four are of one cohort with list prices of 30,000 and discounts of 4,000, 3,500, 0 and
500, so the mean discount is 2,000.  The fifth has no title and no prices.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lotscope import schemas
from lotscope.operators import clean, reports

from tests.helpers import canon_rows, spark_rows

DAY = dt.date(2025, 6, 30)
TITLE = "2025 Kia Sportage LX"


def ago(days: int | None) -> dt.date | None:
    return None if days is None else DAY - dt.timedelta(days=days)


@pytest.fixture(scope="module")
def cleaned(spark):
    # vin, title, msrp, price, reported days, days since first and last seen
    vehicles = [
        ("v1", TITLE, 30000, 26000, 0, 0, 0),
        ("v2", TITLE, 30000, 26500, None, 10, 1),
        ("v3", TITLE, 30000, 30000, 7, 20, 1),
        ("v4", TITLE, 30000, 29500, None, None, 5),
        ("v5", None, None, None, None, 0, None),
    ]
    names = ("vin", "title", "msrp", "price", "days_on_market", "first_seen", "last_seen")
    rows = [dict(zip(names, (*v[:5], ago(v[5]), ago(v[6])))) for v in vehicles]
    table = [tuple(r.get(c) for c in schemas.LISTING_COLUMNS) for r in rows]
    return clean.cleaned_listings(spark.createDataFrame(table, schemas.LISTINGS)).cache()


@pytest.fixture(scope="module")
def history(spark):
    rows = [
        (1, "v1", ago(2), 27000), (2, "v1", ago(0), 26000),
        (3, "v2", ago(1), 28000), (5, "v2", ago(1), 26500),  # twice on one day: the higher id is newer
        (4, "v3", ago(3), 29000), (6, "v3", ago(1), 30000),
        (7, "v4", ago(0), 29500),
        (9, "gone", ago(1), 200), (8, "gone", ago(0), 100),  # the date counts before the id
    ]
    return spark.createDataFrame(rows, "id long, vin string, date date, price long")


def rows_of(df, *columns):
    return spark_rows(df.select(*columns) if columns else df)


def test_newest_and_previous_prices(history):
    assert [r[3] for r in rows_of(reports.latest_prices(history))] == [8, 2, 5, 6, 7]
    assert [r[3] for r in rows_of(reports.previous_prices(history))] == [9, 1, 3, 4]


def test_price_drops_carry_the_vehicle(history, cleaned):
    drops = reports.enrich_price_drops(reports.price_drops(history), cleaned)
    assert rows_of(drops, "vin", "price_prev", "price_latest", "year", "discount", "msrp") == canon_rows(
        [("gone", 200, 100, None, None, None), ("v1", 27000, 26000, "2025", 4000.0, 30000), ("v2", 28000, 26500, "2025", 3500.0, 30000)]
    )


def test_a_new_listing_wins_over_its_price_drop(history, cleaned):
    drops = reports.price_drop_alerts(
        reports.enrich_price_drops(reports.price_drops(history), cleaned), cleaned
    )
    assert rows_of(drops, "vin", "avg_discount", "alert_type") == [("v1", 2000.0, "price drop"), ("v2", 2000.0, "price drop")]
    both = reports.combined_alerts(reports.new_listing_alerts(cleaned, DAY), drops)
    assert rows_of(both, "vin", "alert_type") == [("v1", "new listing"), ("v2", "price drop")]


def test_days_on_market(cleaned):
    got = rows_of(cleaned, "vin", "implied_days_on_market", "calculated_days_on_market")
    assert got == [("v1", None, 0), ("v2", 9, 9), ("v3", None, 7), ("v4", None, None), ("v5", None, None)]


def test_cohorts_without_a_title_form_their_own_group(cleaned):
    got = rows_of(clean.cohort_avg_msrp(cleaned.select("year", "model", "trim", "msrp")), "year", "avg_msrp", "n_listings")
    assert got == [("2025", 30000.0, 4), (None, None, 1)]


def test_arrivals_and_sales(cleaned):
    assert rows_of(reports.vin_last_seen(cleaned, DAY), "vin", "days_since_seen") == [
        ("v1", 0), ("v2", 1), ("v3", 1), ("v4", 5), ("v5", None)
    ]
    sold = reports.sold_yesterday(cleaned, DAY)
    assert rows_of(sold, "vehicles_sold", "avg_discount", "avg_price") == [(2, 1750.0, 28250.0)]
    added = reports.added_today(cleaned, DAY)
    assert rows_of(added, "vehicles_added", "avg_discount", "avg_price") == [(1, 4000.0, 26000.0)]
    presence = reports.vin_presence(cleaned, DAY)
    assert rows_of(presence, "vin", "days_since_cutoff", "presence", "added_today") == [
        ("v1", 0, "active", True), ("v2", 1, "active", False), ("v3", 1, "active", False),
        ("v4", 5, "removed", False), ("v5", None, "active", True),
    ]


def test_summaries(cleaned):
    year = reports.model_year_summary(cleaned)
    assert rows_of(year, "avg_price", "avg_discount", "avg_implied_days", "avg_actual_days") == [(28000.0, 2000.0, 9.0, 3.5)]
    assert reports.model_year_summary(cleaned, "2024").count() == 0
    trims = reports.model_trim_summary(cleaned)
    assert rows_of(trims, "vehicles_seen", "avg_days_on_lot", "avg_price", "avg_discount", "avg_discount_rate") == canon_rows(
        [(4, 16 / 3, 28000.0, 2000.0, 1 / 15)]
    )


def test_price_trend_leaves_out_unlisted_vehicles(history, cleaned):
    assert rows_of(reports.price_trend(history, cleaned), "date", "avg_price", "n_rows") == canon_rows(
        [(ago(3), 29000.0, 1), (ago(2), 27000.0, 1), (ago(1), 84500 / 3, 3), (ago(0), 27750.0, 2)]
    )


def test_filter_options_are_ranked_by_code_point(spark):
    rows = [("b", "2025"), ("A", "2024"), ("é", None), ("2x", "2025"), ("c", "2025"), (None, "2025"), ("b", "2024")]
    got = reports.filter_options(spark.createDataFrame(rows, "model string, year string")).collect()
    assert sorted((r.option, r["rank"], r.value, r.is_default) for r in got) == [
        ("model", 1, "2x", True), ("model", 2, "A", True), ("model", 3, "b", True), ("model", 4, "c", True),
        ("model", 5, "é", False), ("year", 1, "2024", True), ("year", 2, "2025", True),
    ]


def test_dealers_and_their_alerts(spark):
    view = spark.createDataFrame(
        [("a", "North", 1000.0, 0.1), ("b", "North", 3000.0, 0.2), ("c", "North", None, None), ("d", "South", 0.0, 0.0), ("e", None, 9.0, 0.9)],
        "vin string, dealer string, discount double, discount_rate double",
    )
    alerts = view.filter("vin IN ('b', 'e')")
    assert rows_of(reports.dealer_deal_summary(view, alerts)) == canon_rows(
        [("North", 3, 2000.0, 0.15, 1, 1 / 3), ("South", 1, 0.0, 0.0, 0, 0.0)]
    )


def test_shipping_lowers_the_discount(spark):
    rows = [
        ("far", 1000, 800.0, 20000.0, 18000.0, 2000.0),
        ("here", 0, None, 20000.0, 19000.0, 1000.0),
        ("unknown", None, None, 20000.0, 19000.0, 1000.0),
        ("free", 10, 5.0, 0.0, 0.0, 0.0),
    ]
    cars = spark.createDataFrame(rows, "vin string, distance long, shipping_cost double, implied_msrp double, implied_price double, discount double")
    other = {c: F.lit(None).cast("string") for c in ("year", "make", "model", "trim", "dealer", "search_scope")}
    got = reports.shipping_adjusted_discounts(cars.withColumns(other))
    assert rows_of(got, "vin", "landed_price", "landed_discount", "landed_discount_rate") == canon_rows(
        [("far", 18800.0, 1200.0, 0.06), ("here", 19000.0, 1000.0, 0.05), ("unknown", None, None, None), ("free", 5.0, -5.0, None)]
    )
