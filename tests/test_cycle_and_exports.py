"""The daily cycle over stored tables, export formats, time to sale and extraction checks."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lotscope import schemas
from lotscope.operators import extract, reports
from lotscope.plans import cycle, ingest_runs, reporting
from lotscope.sources.tables import TableStore, read_table
from lotscope.streaming import prices
from tests.helpers import spark_rows

DAY = dt.date(2025, 6, 30)


def test_split_runs_go_on_from_the_stored_tables(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    pages, listings, history = (read_table(spark, root, t) for t in ("raw_pages", "listings", "price_history"))
    whole, split = (TableStore(spark, f"{scratch_dir}/{name}") for name in ("whole", "split"))
    assert cycle.run_days(pages, listings, history, whole) == "2025-06-30"
    for day in ("2025-06-29", "2025-06-30"):
        cycle.run_days(pages.filter(F.col("observed_on") == day), listings, history, split)

    def tables(store):
        recorded = cycle.stored_history(store, history)
        assert recorded.select("id").distinct().count() == recorded.count()
        return spark_rows(cycle.stored_listings(store, listings)), spark_rows(recorded.drop("id"))

    stored, recorded = tables(whole)
    assert tables(split) == (stored, recorded)
    assert len(stored) >= listings.count()
    assert len(recorded) > history.count()


def test_interrupted_step_is_repeated(spark, data_dir, scratch_dir, monkeypatch):
    root = f"{data_dir}/sf0.001"
    pages, listings, history = (read_table(spark, root, t) for t in ("raw_pages", "listings", "price_history"))
    pages = pages.filter(F.col("observed_on") == "2025-06-30")
    whole, broken = (TableStore(spark, f"{scratch_dir}/{name}") for name in ("whole", "broken"))
    cycle.run_days(pages, listings, history, whole)

    def fail_at_listings(table, *args, **options):
        if table == "listings":
            raise RuntimeError("stopped between the prices and the listings")
        return TableStore.write(broken, table, *args, **options)

    monkeypatch.setattr(broken, "write", fail_at_listings)
    with pytest.raises(RuntimeError):
        cycle.run_days(pages, listings, history, broken)
    monkeypatch.undo()
    for _ in range(2):  # the second time, nothing is left to do
        cycle.run_days(pages, listings, history, broken)
        for read in (
            lambda store: cycle.stored_listings(store, listings),
            lambda store: cycle.stored_history(store, history).drop("id"),
            lambda store: prices.price_facts(prices.price_summary(store).read()),
        ):
            assert spark_rows(read(broken)) == spark_rows(read(whole))
    assert len(broken.versions("listings")) == 2
    summary = prices.price_summary(whole).read()
    assert spark_rows(prices.price_drops(summary)) == spark_rows(reports.price_drops(cycle.stored_history(whole, history)))


def test_single_jobs_go_on_from_a_folder(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    assert ingest_runs.append_price_history(spark, root, scratch_dir).count() > 0
    assert ingest_runs.append_price_history(spark, root, scratch_dir).count() == 0
    crawled = ingest_runs.scrape_run_listings(spark, root, scratch_dir)
    cleaned = reporting.refresh_cleaned_table(spark, root, scratch_dir)
    assert cleaned.count() == crawled.count() > read_table(spark, root, "listings").count()
    reporting.refresh_cleaned_table(spark, root, scratch_dir)
    stored = TableStore(spark, scratch_dir).read("cleaned_listings", schemas.CLEANED_LISTINGS)
    assert stored.count() == crawled.count()
    verified = ingest_runs.verify_run_listings(spark, root, scratch_dir)
    assert verified.filter("status = 'inactive'").count() >= crawled.filter("status = 'inactive'").count()


def test_reports_of_another_day(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    earlier = reporting.deal_alerts(spark, root, as_of="2025-06-20").filter("alert_type = 'new listing'")
    first_seen = read_table(spark, root, "listings").select("vin", "first_seen")
    days = {r.first_seen for r in earlier.join(first_seen, "vin").collect()}
    assert days == {dt.date(2025, 6, 20)}
    stale = ingest_runs.stale_listings(spark, root, "2025-06-20").count()
    assert stale < ingest_runs.stale_listings(spark, root).count()


def test_display_formats(spark):
    numbers = [1234.5, -1234.0, -0.4, 2.5, None]
    rows = spark.createDataFrame([(x,) for x in numbers], "x double")
    assert [r[0] for r in rows.select(reports.dollars(F.col("x"))).collect()] == ["$1,234", "$-1,234", "$0", "$2", None]
    rates = spark.createDataFrame([(0.125,), (-0.003,), (None,)], "x double")
    assert [r[0] for r in rates.select(reports.percent(F.col("x"))).collect()] == ["12%", "0%", None]
    ratios = [a / b for a in range(45) for b in range(1, 90)] + [-0.001, -1.5]
    text = spark.createDataFrame([(x,) for x in ratios], "x double").select(reports.two_decimals(F.col("x")))
    assert [r[0] for r in text.collect()] == [f"{x:.2f}".replace("-0.00", "0.00") for x in ratios]


def test_exported_fields_keep_rows_without_a_value(spark):
    table = spark.createDataFrame([("RAV", "LE", 3, None)], "model string, trim string, vehicles_sold long, avg_price double")
    shown = reports.display_fields("sold_yesterday", reports.display_text(table))
    assert [tuple(r) for r in shown.collect()] == [("sold_yesterday", None, None, "RAV", "LE", "avg_price", None)]


def test_time_to_sale_counts_unfinished_vehicles(spark):
    draw = random.Random(7)
    # Last seen over a day before the latest sighting means sold.
    cars = [(draw.randrange(12), draw.random() < 0.6) for _ in range(60)] + [(0, False)]
    rows = []
    for i, (age, sold) in enumerate(cars):
        last = DAY - dt.timedelta(days=5 if sold else 0)
        rows.append((str(i), "2025", "M", "T", last - dt.timedelta(days=age), last))
    rows.append(("late", "2025", "M", "T", DAY, DAY - dt.timedelta(days=9)))
    view = spark.createDataFrame(rows, "vin string, year string, model string, trim string, first_seen date, last_seen date")
    expected, left = [], 1.0
    for age in sorted({a for a, sold in cars if sold}):
        at_risk = sum(a >= age for a, _ in cars)
        sold = sum(a == age and s for a, s in cars)
        left *= 1 - sold / at_risk
        expected.append((age, at_risk, sold, round(left, 6)))
    got = reports.time_to_sale(view).orderBy("days").collect()
    assert [(r.days, r.at_risk, r.sold, round(r.survival, 6)) for r in got] == expected
    assert {r.median_days for r in got} == {min((e[0] for e in expected if e[3] <= 0.5), default=None)}


def test_extraction_health(spark):
    pages = spark.createDataFrame(
        [(1, DAY, "search"), (2, DAY, "search"), (3, DAY, "detail")], "page_id long, observed_on date, kind string"
    )
    blank = dict.fromkeys(schemas.CARDS.fieldNames())
    cards = [
        dict(blank, page_id=1, observed_on=DAY, title="a", price_text="$21,000"),
        dict(blank, page_id=1, observed_on=DAY, title="", price_text="Not Priced"),
    ]
    cards = spark.createDataFrame([tuple(c.values()) for c in cards], schemas.CARDS)
    details = spark.createDataFrame([], schemas.DETAIL_FIELDS)
    health = extract.extraction_health(pages, cards, details)
    got = {(r.kind, r.field): (r.n_records, r.n_missing, r.n_unreadable, r.n_values) for r in health.collect()}
    assert got["search", "page"] == (2, 1, 0, 1)
    assert got["detail", "page"] == (1, 1, 0, 0)
    assert got["search", "price"] == (2, 0, 1, 1)
    assert got["search", "title"] == (2, 1, 0, 1)
    assert ("detail", "vin") not in got
