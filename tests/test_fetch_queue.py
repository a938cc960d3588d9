"""The fetch queue: a worked example, and the run on a dirty table folder."""

from __future__ import annotations

import datetime as dt

from lotscope import schemas
from lotscope.operators import crawl_log, extract, ingest
from lotscope.plans import REPORT_DAY, ingest_runs
from lotscope.sources.tables import read_table


def test_each_reason_and_the_most_urgent_one(spark):
    urls = lambda *listed: spark.createDataFrame([(u,) for u in listed], "url string")
    pages = [("search", "s1", "<p>"), ("search", "s2", " \u00a0"), ("detail", "s3", "<p>"), ("detail", "v1", "<p>"), ("detail", "v2", ""), ("search", "v3", "<p>")]
    day_pages = spark.createDataFrame(pages, "kind string, url string, html string")
    details = spark.createDataFrame([("d1", "VIN1"), ("d2", ""), ("d3", None)], "url string, vin string")
    queue = crawl_log.fetch_queue(
        urls("s1", "s2", "s3", "s3"), urls("d1", "d2", "d3", "s2", None), urls("v1", "v2", "v3", "d2"), day_pages, details
    )
    got = {r.url: (r.reason, r.priority) for r in queue.collect()}
    search, detail, verify = ("search", 1), ("detail", 3), ("verify", 10)
    assert got == {"s2": search, "s3": search, "d2": detail, "d3": detail, "v2": verify, "v3": verify}
    assert queue.count() == len(got)


def test_queue_of_a_crawl(spark, data_dir):
    root = f"{data_dir}/odd"
    got = {r.url: r.reason for r in ingest_runs.fetch_queue(spark, root).collect()}
    day = dt.date.fromisoformat(REPORT_DAY)
    pages = [r for r in read_table(spark, root, "raw_pages").collect() if r.observed_on == day]
    full = {kind: {r.url for r in pages if r.kind == kind and r.html.strip()} for kind in ("search", "detail")}
    listings = ingest_runs.scrape_run_listings(spark, root)
    plan = crawl_log.search_plan(read_table(spark, root, "search_targets"), zip_code="73301", radius=250)
    searches = {r.url for r in plan.collect()} - full["search"]
    assert {u for u, reason in got.items() if reason == "search"} == searches

    known = {r.listing_id for r in listings.collect()}
    raw = read_table(spark, root, "raw_pages")
    cards = extract.extract_cards(extract.search_pages(raw)).collect()
    named = {r.url for r in extract.detail_fields(extract.detail_pages(raw)).collect() if r.observed_on == day and r.vin}
    # One card per advert and day counts: local pages first, then page and position.
    first = {}
    for c in sorted(cards, key=lambda c: (c.search_scope != "local", c.page_id, c.position)):
        if c.observed_on == day:
            first.setdefault(c.listing_id, c.url)
    details = {url for i, url in first.items() if i not in known and url} - named - searches
    assert {u for u, reason in got.items() if reason == "detail"} == details
    stale = {r.url for r in ingest.stale_listings(listings, REPORT_DAY).collect()}
    assert {u for u, reason in got.items() if reason == "verify"} == stale - full["detail"] - searches - details - {None}
