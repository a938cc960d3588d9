"""Past deal alerts against the tables of each day, rebuilt one by one."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lotscope import schemas
from lotscope.operators import backfill, clean, ingest, reports
from lotscope.plans import reporting
from lotscope.sources.tables import read_table
from tests.helpers import spark_rows

DAY = dt.date(2025, 6, 10)


def rebuilt(observations, day, factor=1.1, **filters):
    """The deal alerts of ``day`` from listings and prices merged into empty tables."""
    spark = observations.sparkSession
    upto = ingest.conform_observations(observations.filter(F.col("observed_on") <= F.lit(day)))
    listings = ingest.upsert_listings(spark.createDataFrame([], schemas.LISTINGS), upto)
    history = ingest.append_price_history(spark.createDataFrame([], schemas.PRICE_HISTORY), upto)
    tables = reporting.report_tables(clean.cleaned_listings(listings), history, day, factor, **filters)
    return tables["deal_alerts"].select(F.lit(day).alias("as_of"), *reports.DEAL_COLUMNS)


@pytest.mark.parametrize("filters", [{}, {"models": ["Rav4", "CRV", "Sportage"], "scope": "local", "years": ["2025"]}])
def test_backfill_equals_each_day_rebuilt(spark, data_dir, filters):
    observations = read_table(spark, f"{data_dir}/odd", "observations").checkpoint()
    got = spark_rows(backfill.past_deal_alerts(observations, **filters))
    days = [r[0] for r in observations.filter("vin <> ''").select("observed_on").distinct().orderBy("observed_on").collect()]
    some = [days[0], days[1], days[len(days) // 2], days[-1]]
    expected = [row for day in some for row in spark_rows(rebuilt(observations, day, **filters))]
    assert sorted(map(str, (r for r in got if r[0] in some))) == sorted(map(str, expected))
    assert got


def _observations(spark, rows):
    blank = dict.fromkeys(schemas.OBSERVATION_COLUMNS)
    full = [blank | {"seq": i, "listing_id": "x", "title": "2025 Kia Sportage LX", "msrp": 30000} | r for i, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r[c] for c in schemas.OBSERVATION_COLUMNS) for r in full], schemas.OBSERVATIONS)


def test_later_days_change_no_earlier_alert(spark):
    # A (discount 1,000) is alone on day 0.  On day 1, B arrives 5,000 off (mean 3,000).  On
    # day 2, A falls to 24,000 (6,000 off, mean 5,500, 1.05 times is beaten).
    rows = [
        {"vin": "A", "observed_on": DAY, "price": 29000},
        {"vin": "B", "observed_on": DAY + dt.timedelta(1), "price": 25000},
        {"vin": "A", "observed_on": DAY + dt.timedelta(2), "price": 24000, "title": None, "msrp": None},
    ]
    found = []
    for n in (1, 2, 3):
        alerts = backfill.past_deal_alerts(_observations(spark, rows[:n]), factor=1.05)
        found.append(sorted(((r.as_of - DAY).days, r.vin, r.alert_type, r.discount, r.avg_discount) for r in alerts.collect()))
    second = (1, "B", "new listing", 5000.0, 3000.0)
    assert found == [[], [second], [second, (2, "A", "price drop", 6000.0, 5500.0)]]
