"""Crawl planning and crawl-log queries over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotscope.operators import crawl_log
from lotscope.plans import CRAWL_RADIUS, CRAWL_ZIP
from lotscope.sources.key_files import read_key_set, write_key_set
from lotscope.sources.tables import read_table, run_folder, shared_folder


def search_plan(spark: SparkSession, root: str) -> DataFrame:
    """Every search request of the default plan."""
    return crawl_log.search_plan(read_table(spark, root, "search_targets"))


def search_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Planned, fetched and missing search pages per target and scope."""
    plan = crawl_log.search_plan(
        read_table(spark, root, "search_targets"), zip_code=CRAWL_ZIP, radius=CRAWL_RADIUS
    )
    return crawl_log.search_coverage(plan, read_table(spark, root, "raw_pages"))


def usable_pages(spark: SparkSession, root: str) -> DataFrame:
    """First usable attempt per URL."""
    return crawl_log.usable_pages(read_table(spark, root, "fetch_log"))


def fetch_totals(spark: SparkSession, root: str) -> DataFrame:
    """Requests answered and bytes downloaded."""
    return crawl_log.fetch_totals(read_table(spark, root, "fetch_log"))


def key_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Successes and failures per client key."""
    return crawl_log.key_outcomes(read_table(spark, root, "fetch_log"))


def client_key_set(spark: SparkSession, root: str) -> DataFrame:
    """The previous healthy key set, cleaned, ranked and written back sorted."""
    keys = crawl_log.client_key_set(read_table(spark, root, "client_keys"))
    write_key_set(keys, f"{run_folder(spark, 'client-keys')}/healthy_keys.txt")
    return keys


def refresh_healthy_keys(
    fetch_log: DataFrame, previous: DataFrame, out_path: str
) -> DataFrame:
    """Healthy keys from the log, or the previous set; written only when found."""
    shared_folder(fetch_log.sparkSession)
    # One row per key; kept, as three steps use it and the log holds whole page bodies.
    outcomes = crawl_log.key_outcomes(fetch_log).checkpoint()
    if not crawl_log.healthy_candidates(outcomes).isEmpty():
        write_key_set(crawl_log.healthy_candidates(outcomes), out_path)
    return crawl_log.healthy_keys(outcomes, previous)


def refresh_key_file(fetch_log: DataFrame, previous_path: str, out_path: str) -> DataFrame:
    """The line-file form: read the previous set (missing = empty), write the new one."""
    previous = read_key_set(fetch_log.sparkSession, previous_path)
    return refresh_healthy_keys(fetch_log, previous, out_path)


def healthy_keys(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the healthy client key set from the fetch log."""
    previous = crawl_log.client_key_set(read_table(spark, root, "client_keys"))
    return refresh_healthy_keys(
        read_table(spark, root, "fetch_log"),
        previous,
        f"{run_folder(spark, 'healthy-keys')}/healthy_keys.txt",
    )


def job_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per run and job type: created, completed, mean time and ETA."""
    return crawl_log.job_stats(read_table(spark, root, "job_events"))
