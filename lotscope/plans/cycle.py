"""The whole daily cycle, with tables that last from one run to the next.

A cycle folder holds the listings as its newest version, the price rows that each step
added, and a summary of each vehicle's prices.  The base tables are read until the first
day is stored, and are never copied or changed.

Each day has two steps, ingest and verification.  A step is done once its listings are
stored, which comes last.  A run that was interrupted repeats only the open step, from the
tables before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotscope import schemas
from lotscope.plans import REPORT_DAY, ingest_runs, reporting
from lotscope.plans.ingest_runs import stored_history, stored_listings
from lotscope.sources.tables import TableStore, read_table, run_folder
from lotscope.streaming import prices


def run_days(raw_pages: DataFrame, listings: DataFrame, history: DataFrame, store: TableStore) -> str:
    """Ingest and verify each crawled day in turn; returns the last day.

    Each step reads what the one before stored, so an advert that is new on one day is
    known on the next.  A later run with the same folder goes on from there: steps that
    are done are left out.
    """
    days = [r[0] for r in raw_pages.select("observed_on").distinct().orderBy("observed_on").collect()]
    summary = prices.price_summary(store)
    if 0 not in store.versions(summary.table):
        summary.add(prices.summarize_prices(history), 0)
    for day in days:
        pages = raw_pages.filter(F.col("observed_on") == F.lit(day))
        for step, run, options in (
            (2 * day.toordinal(), ingest_runs.run_crawl_ingest, {}),
            (2 * day.toordinal() + 1, ingest_runs.run_verification, {"as_of": str(day)}),
        ):
            if step not in store.steps("listings"):
                known = stored_history(store, history, without=step)
                run(pages, stored_listings(store, listings), known, store, step=step, summary=summary, **options)
    return str(days[-1]) if days else REPORT_DAY


def crawl_cycle_run(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Run all crawled days, publish the last day's reports and return every vehicle's state.

    ``folder`` keeps the tables for the next run to go on from; without one, the run
    starts from the base tables in a new folder.
    """
    store = TableStore(spark, folder or run_folder(spark, "cycle"))
    base_listings, base_history = (read_table(spark, root, t) for t in ("listings", "price_history"))
    day = run_days(read_table(spark, root, "raw_pages"), base_listings, base_history, store)
    history = stored_history(store, base_history)
    summary = prices.price_summary(store).read()
    alerts = reporting.publish_daily_reports(
        stored_listings(store, base_listings), history, store, day, drops=prices.price_drops(summary)
    )
    return (
        store.read("cleaned_listings", schemas.CLEANED_LISTINGS)
        .join(summary.select("vin", "n_prices"), "vin", "left")
        .join(alerts.select("vin", "alert_type"), "vin", "left")
        .select(
            "vin", "price", "first_seen", "last_seen", "status",
            F.coalesce("n_prices", F.lit(0)).alias("n_prices"), "discount", "alert_type",
        )
    )
