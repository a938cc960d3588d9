"""Pages to tables to reports: a crawl run, a verification run and the daily
report chained over one table folder."""

from __future__ import annotations

from pyspark.sql import functions as F

from lotscope import schemas
from lotscope.plans import ingest_runs, reporting
from lotscope.sources.tables import TableStore, read_table


def test_crawl_then_verify_then_report(spark, data_dir, scratch_dir):
    src = f"{data_dir}/odd"
    raw = read_table(spark, src, "raw_pages")
    listings = read_table(spark, src, "listings")
    history = read_table(spark, src, "price_history")

    crawl_store = TableStore(spark, f"{scratch_dir}/crawl")
    crawled, crawl_prices = ingest_runs.run_crawl_ingest(raw, listings, history, crawl_store)
    assert crawled.count() == crawled.select("vin").distinct().count()
    assert crawled.join(listings.select("vin"), "vin", "left_anti").filter(
        F.col("status") != "active").count() == 0
    history_1 = history.unionByName(crawl_prices.select(*schemas.PRICE_HISTORY.fieldNames()))
    assert history_1.select("id").distinct().count() == history_1.count()

    verify_store = TableStore(spark, f"{scratch_dir}/verify")
    verified, verify_prices = ingest_runs.run_verification(raw, crawled, history_1, verify_store)
    assert verified.count() == crawled.count()
    changed = verified.exceptAll(crawled)
    stale_vins = crawled.filter(
        (F.col("status") == "active") & (F.col("last_seen") < F.lit(reporting.REPORT_DAY).cast("date"))
    ).select("vin")
    assert changed.join(stale_vins, "vin", "left_anti").count() == 0
    history_2 = history_1.unionByName(verify_prices.select(*schemas.PRICE_HISTORY.fieldNames()))
    assert history_2.groupBy("vin", "date").count().filter("count > 1").join(
        history.groupBy("vin", "date").count().filter("count > 1"), ["vin", "date"], "left_anti"
    ).count() == 0

    report_store = TableStore(spark, f"{scratch_dir}/report")
    alerts = reporting.publish_daily_reports(verified, history_2, report_store)
    assert alerts.join(verified.select("vin"), "vin", "left_anti").count() == 0
    assert alerts.count() == alerts.select("vin").distinct().count()
    for table in ("cleaned_listings", "sold_yesterday", "added_today", "model_year_summary",
                  "model_trim_summary", "removal_ratio", "price_trend", "deal_alerts"):
        assert report_store.latest_version(table) is not None
