"""Ingest properties and streaming jobs equal to their batch results.

Streams read a folder of Parquet files that the test fills in several steps,
with late rows and repeated deliveries, and restart from their checkpoint.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from lotscope import schemas
from lotscope.operators import crawl_log, ingest, reports
from lotscope.plans import streams
from lotscope.sources.tables import TableStore, read_table
from lotscope.streaming import ingest as stream_ingest
from lotscope.streaming import prices
from lotscope.streaming.parts import MergedParts
from tests.helpers import canon_rows, spark_rows


def _copy_table(spark, src_root, name, dst_root):
    read_table(spark, src_root, name).write.parquet(f"{dst_root}/{name}.parquet")


def _split_into_files(df, folder, parts, key):
    """Write ``df`` as ``parts`` files of one table folder, returning the writers."""
    bucketed = df.withColumn("_part", F.pmod(F.hash(key), F.lit(parts)))
    return [
        bucketed.filter(F.col("_part") == i).drop("_part") for i in range(parts)
    ]


def test_upsert_is_idempotent(spark, data_dir):
    root = f"{data_dir}/odd"
    listings = read_table(spark, root, "listings")
    obs = ingest.conform_observations(read_table(spark, root, "observations"))
    once = ingest.upsert_listings(listings, obs).cache()
    twice = ingest.upsert_listings(once, obs)
    assert spark_rows(once) == spark_rows(twice)
    assert once.count() == once.select("vin").distinct().count()


def test_history_append_replay_adds_nothing(spark, data_dir):
    root = f"{data_dir}/odd"
    history = read_table(spark, root, "price_history")
    obs = read_table(spark, root, "observations")
    added = ingest.append_price_history(history, obs)
    grown = history.unionByName(added.select("id", "vin", "date", "price"))
    assert ingest.append_price_history(grown, obs).count() == 0
    assert added.count() == added.select("vin", "date").distinct().count()


def test_stream_ingest_equals_batch_after_restart(spark, data_dir, scratch_dir):
    src = f"{data_dir}/odd"
    root = f"{scratch_dir}/tables"
    _copy_table(spark, src, "listings", root)
    _copy_table(spark, src, "price_history", root)
    observations = read_table(spark, src, "observations")
    # Files arrive in an order unrelated to observed_on, so later files
    # carry earlier days; every file also repeats a slice of another.
    parts = _split_into_files(observations, root, 4, "listing_id")
    folder = f"{root}/observations.parquet"
    for i in (0, 1):
        parts[i].unionByName(parts[3].limit(20)).write.mode("append").parquet(folder)
    job = f"{scratch_dir}/job"
    streams.ingest_job(spark, root, job, max_files_per_trigger=1)
    for i in (2, 3):
        parts[i].write.mode("append").parquet(folder)
    store = streams.ingest_job(spark, root, job, max_files_per_trigger=1)

    listings = read_table(spark, src, "listings")
    history = read_table(spark, src, "price_history")
    conformed = ingest.conform_observations(observations)
    expected_listings = ingest.upsert_listings(listings, conformed)
    expected_prices = ingest.append_price_history(history, conformed)
    assert spark_rows(stream_ingest.current_listings(store, listings)) == spark_rows(expected_listings)
    got_prices = stream_ingest.current_added_prices(store, history).select("vin", "date", "price", "id")
    assert spark_rows(got_prices) == spark_rows(expected_prices)
    quarantined = stream_ingest.current_quarantine(store)
    assert spark_rows(quarantined) == spark_rows(ingest.rejected_observations(observations))


def test_price_summary_equals_history_after_restart(spark, data_dir, scratch_dir):
    root, job = f"{scratch_dir}/tables", f"{scratch_dir}/job"
    history = read_table(spark, f"{data_dir}/odd", "price_history")
    # Files hold all days mixed.  With 10 batches, the first eight are also merged into one part.
    files = _split_into_files(history, root, 10, "id")
    for some in (files[:3], files[3:]):
        for rows in some:
            rows.coalesce(1).write.mode("append").parquet(f"{root}/price_history.parquet")
        summary = streams.price_summary_job(spark, root, job, max_files_per_trigger=1)
    parts = prices.price_summary(TableStore(spark, f"{job}/tables"))
    assert [path.split("/")[-2] for path in parts.paths()] == ["price_summary"] * 2 + ["price_summary-merged-1"]

    by_vin = {}
    for r in history.collect():
        by_vin.setdefault(r.vin, []).append(r)
    expected = []
    for vin, rows in by_vin.items():
        rows.sort(key=lambda r: (r.date, r.id), reverse=True)
        lowest = min((r.price, r.date) for r in rows)
        before = (rows[1].date, rows[1].price) if len(rows) > 1 else (None, None)
        dropped = len(rows) > 1 and rows[0].price < rows[1].price
        expected.append((vin, len(rows), rows[0].date, rows[0].price, *before, *lowest, max(r.price for r in rows), dropped))
    assert spark_rows(summary) == canon_rows(expected)
    assert spark_rows(prices.price_drops(parts.read())) == spark_rows(reports.price_drops(history))


def test_parts_cover_every_batch_once(spark, scratch_dir):
    def merge(rows):
        return rows.groupBy("key").agg(F.sum("n").alias("n"))

    schema = spark.createDataFrame([], "key long, n long").schema
    parts = MergedParts(TableStore(spark, scratch_dir), "sums", schema, merge, fan=2)
    assert parts.read().count() == 0
    for batch in range(7):
        for _ in range(1 + (batch == 3)):  # one batch is replayed
            parts.add(spark.createDataFrame([(0, 10**batch)], schema), batch)
        assert parts.read().first().n == int("1" * (batch + 1))
    assert len(parts.paths()) == 3  # of four, two and one batches
    assert parts.read(upto=4).first().n == 11111


def test_stream_page_cards_equals_batch(spark, data_dir, scratch_dir):
    src = f"{data_dir}/odd"
    root = f"{scratch_dir}/tables"
    pages = read_table(spark, src, "raw_pages")
    parts = _split_into_files(pages, root, 3, "page_id")
    folder = f"{root}/raw_pages.parquet"
    parts[0].write.mode("append").parquet(folder)
    job = f"{scratch_dir}/job"
    streams.page_cards_job(spark, root, job, max_files_per_trigger=1)
    for part in parts[1:]:
        part.write.mode("append").parquet(folder)
    got = streams.page_cards_job(spark, root, job, max_files_per_trigger=1)
    from lotscope.operators import extract

    expected = extract.extract_cards(extract.search_pages(pages))
    assert spark_rows(got) == spark_rows(expected)


def test_stream_log_jobs_equal_batch(spark, data_dir, scratch_dir):
    src = f"{data_dir}/odd"
    root = f"{scratch_dir}/tables"
    fetch_log = read_table(spark, src, "fetch_log")
    events = read_table(spark, src, "job_events")
    for name, df, key in (("fetch_log", fetch_log, "attempt_id"), ("job_events", events, "seq")):
        parts = _split_into_files(df, root, 3, key)
        parts[0].write.mode("append").parquet(f"{root}/{name}.parquet")
    streams.fetch_totals_job(spark, root, f"{scratch_dir}/totals", max_files_per_trigger=1)
    streams.job_stats_job(spark, root, f"{scratch_dir}/stats", max_files_per_trigger=1)
    for name, df, key in (("fetch_log", fetch_log, "attempt_id"), ("job_events", events, "seq")):
        for part in _split_into_files(df, root, 3, key)[1:]:
            part.write.mode("append").parquet(f"{root}/{name}.parquet")
    totals = streams.fetch_totals_job(spark, root, f"{scratch_dir}/totals", max_files_per_trigger=1)
    stats = streams.job_stats_job(spark, root, f"{scratch_dir}/stats", max_files_per_trigger=1)
    assert spark_rows(totals) == spark_rows(crawl_log.fetch_totals(fetch_log))
    assert spark_rows(stats) == spark_rows(crawl_log.job_stats(events))


def test_streamed_job_times_pair_over_files(spark, scratch_dir):
    # Starts at 0, 2 and 3 s, completions at 1, 1 and 5 s, arriving one event at a time.
    base = dt.datetime(2025, 6, 24, 6, 0, 0)
    events = [(5, "complete"), (1, "complete"), (0, "start"), (3, "start"), (1, "complete"), (2, "start")]
    folder = f"{scratch_dir}/tables/job_events.parquet"
    for seq, (at, kind) in enumerate(events):
        row = ("r", "fetch", kind, base + dt.timedelta(seconds=at), seq)
        spark.createDataFrame([row], schemas.JOB_EVENTS).coalesce(1).write.mode("append").parquet(folder)
    stats = streams.job_stats_job(spark, f"{scratch_dir}/tables", f"{scratch_dir}/stats", max_files_per_trigger=2)
    (row,) = stats.collect()
    assert (row.created, row.completed, round(row.avg_time, 9)) == (3, 3, round(4 / 3, 9))


def test_upsert_rules_on_small_rows(spark):
    day = dt.date(2025, 6, 10)
    listing = {c: None for c in schemas.LISTING_COLUMNS}
    stored = [
        dict(listing, vin="A", listing_id="la", price=100, last_seen=day, status="inactive", url="u"),
        dict(listing, vin="B", listing_id="lb", price=200, last_seen=None, status="active", url="v"),
    ]
    listings = spark.createDataFrame([tuple(r.values()) for r in stored], schemas.LISTINGS)
    obs_cols = schemas.OBSERVATION_COLUMNS
    base = {c: None for c in obs_cols}
    rows = [
        # A: the last observation is older than the stored sighting, so the price stays.
        dict(base, seq=5, observed_on=day - dt.timedelta(days=1), vin="A", listing_id="new", price=90),
        # B: NULL stored last_seen counts as earlier; the last price wins even when NULL.
        dict(base, seq=6, observed_on=day, vin="B", listing_id="lb", price=150),
        dict(base, seq=7, observed_on=day, vin="B", listing_id="lb", price=None),
        # C: new VIN; attributes from the first observation, price from the last.
        dict(base, seq=9, observed_on=day, vin="C", listing_id="lc", title="late", price=300),
        dict(base, seq=8, observed_on=day - dt.timedelta(days=2), vin="C", listing_id="lc0",
             title="first", price=None),
        dict(base, seq=8, observed_on=day - dt.timedelta(days=2), vin="C", listing_id="lc0",
             title="first", price=None),
        dict(base, seq=10, observed_on=day, vin="", listing_id="x", price=1),
    ]
    obs = spark.createDataFrame([tuple(r[c] for c in obs_cols) for r in rows], schemas.OBSERVATIONS)
    got = {r.vin: r for r in ingest.upsert_listings(listings, obs).collect()}
    assert set(got) == {"A", "B", "C"}
    assert (got["A"].price, got["A"].last_seen, got["A"].listing_id, got["A"].status) == (
        100, day, "la", "inactive")
    assert (got["B"].price, got["B"].last_seen) == (None, day)
    c = got["C"]
    assert (c.listing_id, c.title, c.price, c.first_seen, c.last_seen, c.status) == (
        "lc0", "first", 300, day - dt.timedelta(days=2), day, "active")
    prices = {(r.vin, r.date): (r.price, r.id) for r in ingest.append_price_history(
        spark.createDataFrame([], schemas.PRICE_HISTORY), obs).collect()}
    assert prices == {
        ("A", day - dt.timedelta(days=1)): (90, 5),
        ("B", day): (150, 6),
        ("C", day): (300, 9),
    }


def test_table_store_versions(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    first = spark.createDataFrame([(1,)], "x int")
    second = spark.createDataFrame([(2,)], "x int")
    store.write("t", first)
    store.write("t", second)
    assert [r.x for r in store.read("t", first.schema).collect()] == [2]
    assert [r.x for r in store.read("t", first.schema, before=1).collect()] == [1]
    assert sorted(r.x for r in store.read_parts("t", first.schema).collect()) == [1, 2]
    assert store.read("missing", first.schema).count() == 0


def test_replayed_micro_batch_counts_once(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    listings = read_table(spark, root, "listings")
    history = read_table(spark, root, "price_history")
    observations = read_table(spark, root, "observations")
    first, second = _split_into_files(observations, scratch_dir, 2, "seq")
    store = TableStore(spark, f"{scratch_dir}/state")
    stream_ingest.fold_batch(first, 0, store)
    stream_ingest.fold_batch(second, 1, store)
    # A restart re-runs batch 1 after it had already written its state.
    stream_ingest.fold_batch(second, 1, store)
    # An interrupted later attempt leaves a folder without a commit marker.
    partial = f"{scratch_dir}/state/obs_summary/version-000000000002-deadbeef"
    second.limit(5).write.parquet(partial)
    os.remove(f"{partial}/_SUCCESS")
    conformed = ingest.conform_observations(observations)
    assert spark_rows(stream_ingest.current_listings(store, listings)) == spark_rows(
        ingest.upsert_listings(listings, conformed)
    )
