"""Streaming jobs run over a table folder until every file present is processed.

Each run gets its own folder (under the session's shared folder) for the
checkpoint and the output tables.  ``trigger(availableNow=True)`` processes
all available files in micro-batches and stops; running the same job again
with the same folder resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotscope import schemas
from lotscope.operators import crawl_log
from lotscope.sources.tables import TableStore, read_table, run_folder, stream_table
from lotscope.streaming import crawl_logs, ingest, pages, prices


def page_cards_job(
    spark: SparkSession, root: str, folder: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Run the card stream over ``root``'s raw pages into ``folder``; return the cards."""
    query = pages.stream_page_cards(
        stream_table(spark, root, "raw_pages", max_files_per_trigger=max_files_per_trigger), f"{folder}/cards", f"{folder}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.schema(schemas.CARDS).parquet(f"{folder}/cards")


def stream_page_cards(spark: SparkSession, root: str) -> DataFrame:
    """Cards extracted by the streaming job from all search pages."""
    return page_cards_job(spark, root, run_folder(spark, "stream-cards"))


def ingest_job(
    spark: SparkSession, root: str, folder: str, max_files_per_trigger: int = 1000
) -> TableStore:
    """Run the continuous ingest over ``root``'s observations into ``folder``."""
    store = TableStore(spark, f"{folder}/tables")
    query = ingest.stream_ingest(
        stream_table(spark, root, "observations", max_files_per_trigger=max_files_per_trigger), store, f"{folder}/checkpoint"
    )
    query.awaitTermination()
    return store


def stream_ingest_listings(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Listings after all observations that have arrived; with a ``folder``, runs go on from the last one."""
    store = ingest_job(spark, root, folder or run_folder(spark, "stream-ingest"))
    return ingest.current_listings(store, read_table(spark, root, "listings"))


def stream_ingest_price_history(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Daily price rows that the observations add; with a ``folder``, runs go on from the last one."""
    store = ingest_job(spark, root, folder or run_folder(spark, "stream-ingest"))
    return ingest.current_added_prices(store, read_table(spark, root, "price_history"))


def price_summary_job(spark: SparkSession, root: str, folder: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Fold ``root``'s new price rows into the summary kept in ``folder``; return the summary."""
    store = TableStore(spark, f"{folder}/tables")
    rows = stream_table(spark, root, "price_history", max_files_per_trigger=max_files_per_trigger)
    prices.stream_price_summary(rows, store, f"{folder}/checkpoint").awaitTermination()
    return prices.price_facts(prices.price_summary(store).read())


def stream_price_summary(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Each vehicle's newest, lowest and highest prices, kept up to date from new rows alone."""
    return price_summary_job(spark, root, folder or run_folder(spark, "stream-prices"))


def fetch_totals_job(
    spark: SparkSession, root: str, folder: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    store = TableStore(spark, f"{folder}/tables")
    query = crawl_logs.stream_fetch_totals(
        stream_table(spark, root, "fetch_log", max_files_per_trigger=max_files_per_trigger), store, f"{folder}/checkpoint"
    )
    query.awaitTermination()
    if store.latest_version("fetch_totals") is None:  # no attempts yet: the totals are 0
        store.write("fetch_totals", crawl_log.fetch_totals(read_table(spark, root, "fetch_log")))
    return store.read("fetch_totals", schemas.FETCH_TOTALS)


def stream_fetch_totals(spark: SparkSession, root: str) -> DataFrame:
    """Request and byte totals kept by the streaming job."""
    return fetch_totals_job(spark, root, run_folder(spark, "stream-fetch-totals"))


def job_stats_job(
    spark: SparkSession, root: str, folder: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    store = TableStore(spark, f"{folder}/tables")
    query = crawl_logs.stream_job_stats(
        stream_table(spark, root, "job_events", max_files_per_trigger=max_files_per_trigger), store, f"{folder}/checkpoint"
    )
    query.awaitTermination()
    return store.read("job_stats", schemas.JOB_STATS)


def stream_job_stats(spark: SparkSession, root: str) -> DataFrame:
    """Job statistics kept by the streaming job after all events."""
    return job_stats_job(spark, root, run_folder(spark, "stream-job-stats"))
