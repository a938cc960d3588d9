"""Physical plan checks: native expressions, pushed filters, partial limits."""

from __future__ import annotations

import pytest

from lotscope.plans import crawl, ingest_runs, reporting
from lotscope.sources.key_files import read_key_set, write_key_set

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn",
    [reporting.cleaned_listings, reporting.deal_alerts, reporting.price_trend,
     reporting.removal_ratio, ingest_runs.upsert_listings, ingest_runs.append_price_history,
     crawl.job_stats, crawl.key_outcomes, crawl.search_coverage],
)
def test_no_python_outside_page_parsing(spark, data_dir, fn):
    plan = _plan(fn(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)


def test_page_parsing_is_the_only_python_and_filters_reach_the_scan(spark, data_dir):
    plan = _plan(ingest_runs.extract_cards(spark, f"{data_dir}/sf0.001"))
    assert "MapInArrow" in plan
    assert "EqualTo(kind,search)" in plan


def test_first_row_filters_limit_before_the_shuffle(spark, data_dir):
    for fn in (ingest_runs.dedupe_cards, crawl.usable_pages, reporting.latest_prices):
        plan = _plan(fn(spark, f"{data_dir}/sf0.001"))
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_stale_listings_prunes_columns_and_pushes_filters(spark, data_dir):
    plan = _plan(ingest_runs.stale_listings(spark, f"{data_dir}/sf0.001"))
    assert "EqualTo(status,active)" in plan
    assert "title" not in plan


def test_key_file_round_trip(spark, scratch_dir):
    assert read_key_set(spark, f"{scratch_dir}/missing.txt").count() == 0
    # Made-up client keys for the test.
    keys = spark.createDataFrame([("b-key",), ("A-key",), ("é-key",)], "client_key string")
    write_key_set(keys, f"{scratch_dir}/keys.txt")
    lines = [r.value for r in spark.read.text(f"{scratch_dir}/keys.txt").collect()]
    assert lines == ["A-key", "b-key", "é-key"]
    assert sorted(r.client_key for r in read_key_set(spark, f"{scratch_dir}/keys.txt").collect()) == lines


def test_missing_tables_read_as_empty_and_typed(spark, data_dir, scratch_dir):
    from lotscope import schemas
    from lotscope.sources.tables import scan_tables

    tables = scan_tables(spark, scratch_dir)
    assert tables["listings"].count() == 0
    assert tables["listings"].schema == schemas.LISTINGS
    assert tables["cleaned_listings"].schema == schemas.CLEANED_LISTINGS
    present = scan_tables(spark, f"{data_dir}/sf0.001", ("listings",))
    assert present["listings"].count() > 0


def test_key_file_refresh(spark, scratch_dir):
    import datetime as dt

    from lotscope import schemas
    from lotscope.plans.crawl import refresh_key_file

    # Made-up client keys for the test.
    log = spark.createDataFrame(
        [(1, "u", "key-a", 503, dt.datetime(2025, 6, 1), "x", 1)], schemas.FETCH_LOG
    )
    got = refresh_key_file(log, f"{scratch_dir}/none.txt", f"{scratch_dir}/out.txt")
    assert got.count() == 0
    write_key_set(spark.createDataFrame([("key-b",)], "client_key string"), f"{scratch_dir}/prev.txt")
    got = refresh_key_file(log, f"{scratch_dir}/prev.txt", f"{scratch_dir}/out2.txt")
    assert [tuple(r) for r in got.collect()] == [("key-b", "previous")]
    good = spark.createDataFrame(
        [(2, "u", "key-c", 200, dt.datetime(2025, 6, 1), "ok", 2)], schemas.FETCH_LOG
    )
    got = refresh_key_file(good, f"{scratch_dir}/prev.txt", f"{scratch_dir}/out3.txt")
    assert [tuple(r) for r in got.collect()] == [("key-c", "log")]
    assert [r.value for r in spark.read.text(f"{scratch_dir}/out3.txt").collect()] == ["key-c"]
