"""Crawl ingest and verification jobs, and the queries on their steps.

A crawl run turns the fetched search and detail pages of a day into
observations and merges them into the stored tables:

1. split search pages into advert cards and keep one card per advert and
   day, local pages first;
2. cards of stored adverts become price-only observations; the others form
   the frontier, and only the detail pages of frontier adverts are parsed;
3. observations without a VIN go to quarantine, the rest are upserted into
   ``listings`` (written as a new version) and their first daily prices are
   appended to ``price_history``.

A verification run re-checks active listings that were not seen on the
report day against that day's detail pages, and marks them inactive or
refreshes their last sighting and price.

Intermediate tables that feed several steps (the cards, the observations,
the outcomes) are written once to the run's folder and read back, which
keeps the Python extraction to a single pass and cuts lineage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotscope import schemas
from lotscope.operators import crawl_log, extract, graph, ingest
from lotscope.plans import CRAWL_RADIUS, CRAWL_ZIP, REPORT_DAY
from lotscope.sources.tables import (
    TableStore,
    read_table,
    run_folder,
    shared_folder,
)
from lotscope.streaming.parts import MergedParts
from lotscope.streaming.prices import summarize_prices

# Ordering of a crawl run's observations: day, then the card's page and position.
RUN_ORDER = ("observed_on", "card_page_id", "card_position")


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _cards(spark: SparkSession, root: str) -> DataFrame:
    return extract.extract_cards(extract.search_pages(_table(spark, root, "raw_pages")))


def _deduped(spark: SparkSession, root: str) -> DataFrame:
    return extract.dedupe_cards(_cards(spark, root))


def _details(spark: SparkSession, root: str) -> DataFrame:
    return extract.detail_fields(extract.detail_pages(_table(spark, root, "raw_pages")))


def _conformed(spark: SparkSession, root: str) -> DataFrame:
    return ingest.conform_observations(_table(spark, root, "observations"))


def stored_listings(store: TableStore, base: DataFrame) -> DataFrame:
    """The listings as the last step left them, or the base table before any."""
    if store.version_path("listings") is None:
        return base
    return store.read("listings", schemas.LISTINGS)


def stored_history(store: TableStore, base: DataFrame, without: int | None = None) -> DataFrame:
    """The base price history and every row added since, but for those of one step."""
    return base.unionByName(store.read_parts("price_history_added", schemas.PRICE_HISTORY, without=without))


def next_step(store: TableStore) -> int:
    """A number for one more step or addition of prices after those in the store."""
    return 1 + max([*store.steps("listings"), *store.versions("price_history_added")], default=-1)


def with_new_ids(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Give new history rows ids above every stored id.

    The stored maximum is a one-row aggregate; the per-row part is
    ``monotonically_increasing_id``, unique across tasks without a sort.
    """
    top = history.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    return (
        rows.crossJoin(F.broadcast(top))
        .withColumn("id", F.col("_top") + F.lit(1) + F.monotonically_increasing_id())
        .drop("_top")
    )


# -- step queries -------------------------------------------------------------


def extract_cards(spark: SparkSession, root: str) -> DataFrame:
    """Advert cards of every search page with their raw field texts."""
    return _cards(spark, root)


def detail_fields(spark: SparkSession, root: str) -> DataFrame:
    """VIN, mileage, days, price text and liveness of every detail page."""
    return _details(spark, root)


def parse_card_values(spark: SparkSession, root: str) -> DataFrame:
    """Typed price, MSRP, distance and shipping cost of every card."""
    return extract.parse_card_values(_cards(spark, root)).select(
        "page_id", "position", "listing_id", "price", "msrp", "distance", "shipping_cost"
    )


def parse_detail_values(spark: SparkSession, root: str) -> DataFrame:
    """Typed VIN, mileage, days, price and listing date of every detail page."""
    return extract.parse_detail_values(_details(spark, root))


def dedupe_cards(spark: SparkSession, root: str) -> DataFrame:
    """One card per advert and day, local pages first."""
    return _deduped(spark, root).select(
        "listing_id", "observed_on", "page_id", "position", "search_scope", "title", "dealer",
        "location", "price_text", "msrp_text", "url", "image_url",
    )


def seen_listing_ids(spark: SparkSession, root: str) -> DataFrame:
    """Advert ids seen on any search page."""
    return extract.seen_listing_ids(_cards(spark, root))


def resolve_listing_ids(spark: SparkSession, root: str) -> DataFrame:
    """Stored VIN of each advert id on the deduplicated cards."""
    return extract.resolve_listing_ids(_deduped(spark, root), _table(spark, root, "listings"))


def known_listing_updates(spark: SparkSession, root: str) -> DataFrame:
    """Price-only observations from cards of stored adverts."""
    return extract.known_listing_updates(
        _deduped(spark, root), _table(spark, root, "listings")
    ).select("listing_id", "observed_on", "vin", "price", "search_scope", "distance",
             "shipping_cost")


def new_listing_frontier(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated cards of adverts not stored yet."""
    return extract.new_listing_frontier(
        _deduped(spark, root), _table(spark, root, "listings")
    ).select("listing_id", "observed_on", "url")


def _frontier_details(raw_pages: DataFrame, frontier: DataFrame) -> DataFrame:
    """Parsed detail pages of the frontier's URLs and days only."""
    wanted = frontier.select("url", "observed_on").distinct()
    pages = extract.detail_pages(raw_pages).join(wanted, on=["url", "observed_on"], how="left_semi")
    return extract.parse_detail_values(extract.detail_fields(pages))


def _assembled(raw_pages: DataFrame, deduped: DataFrame, listings: DataFrame) -> DataFrame:
    frontier = extract.parse_card_values(extract.new_listing_frontier(deduped, listings))
    return extract.assemble_listings(frontier, _frontier_details(raw_pages, frontier))


def assemble_listings(spark: SparkSession, root: str) -> DataFrame:
    """Full listing records of new adverts from card and detail page."""
    raw = _table(spark, root, "raw_pages")
    assembled = _assembled(raw, extract.dedupe_cards(extract.extract_cards(
        extract.search_pages(raw))), _table(spark, root, "listings"))
    return assembled.select("listing_id", "observed_on", *[
        c for c in schemas.RECORD_COLUMNS if c != "listing_id"])


def conform_observations(spark: SparkSession, root: str) -> DataFrame:
    """Observations with a VIN, one per observation number."""
    return _conformed(spark, root)


def rejected_observations(spark: SparkSession, root: str) -> DataFrame:
    """Observations without a VIN, written to a quarantine table and returned."""
    store = TableStore(spark, run_folder(spark, "quarantine"))
    rejected = ingest.rejected_observations(_table(spark, root, "observations"))
    store.write("quarantine", rejected)
    return store.read("quarantine", rejected.schema)


def upsert_listings(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Listings after merging every observation, written as a new version.

    With a ``folder``, the observations are merged into the listings stored there, if any.
    """
    store = TableStore(spark, folder or run_folder(spark, "upsert"))
    merged = ingest.upsert_listings(stored_listings(store, _table(spark, root, "listings")), _conformed(spark, root))
    return spark.read.schema(schemas.LISTINGS).parquet(store.write("listings", merged))


def append_price_history(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Daily price rows the observations add to the history, stored beside it.

    With a ``folder``, rows that earlier runs added there count as history.
    """
    store = TableStore(spark, folder or run_folder(spark, "history-append"))
    history = stored_history(store, _table(spark, root, "price_history"))
    rows = ingest.append_price_history(history, _table(spark, root, "observations"))
    path = store.write("price_history_added", rows.select(*schemas.PRICE_HISTORY.fieldNames()), version=next_step(store))
    return spark.read.schema(schemas.PRICE_HISTORY).parquet(path).select("vin", "date", "price", "id")


def stale_listings(spark: SparkSession, root: str, as_of: str = REPORT_DAY) -> DataFrame:
    """Active listings not seen on the report day."""
    return ingest.stale_listings(_table(spark, root, "listings"), as_of)


def extraction_health(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl day, how often each field of the fetched pages is missing or unreadable."""
    store = TableStore(spark, run_folder(spark, "extraction-health"))
    paths = store.write_all({"cards": _cards(spark, root), "details": _details(spark, root)})
    return extract.extraction_health(
        _table(spark, root, "raw_pages"),
        spark.read.schema(schemas.CARDS).parquet(paths["cards"]),
        spark.read.schema(schemas.DETAIL_FIELDS).parquet(paths["details"]),
    )


def history_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Price history with one row per vehicle and day, written to a new location."""
    store = TableStore(spark, run_folder(spark, "history-compaction"))
    store.write(
        "price_history",
        ingest.history_compaction(_table(spark, root, "price_history")),
        partition_by=["date"],
    )
    return store.read("price_history", schemas.PRICE_HISTORY)


def listing_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Advert ids stored for more than one VIN."""
    return ingest.listing_id_conflicts(_table(spark, root, "listings"))


def vin_listing_components(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles grouped through shared advert ids."""
    listings = _table(spark, root, "listings")
    observed = _table(spark, root, "observations")
    edges = graph.link_edges(listings, observed)
    vins = listings.select("vin").unionByName(observed.select("vin")).filter(
        F.col("vin").isNotNull() & (F.col("vin") != "")
    )
    return graph.vin_components(edges, vins)


# -- crawl run ------------------------------------------------------------------


def run_crawl_ingest(
    raw_pages: DataFrame,
    listings: DataFrame,
    history: DataFrame,
    store: TableStore,
    site_root: str = extract.DEFAULT_SITE_ROOT,
    step: int = 0,
    summary: MergedParts | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Merge one crawl's pages into the tables; returns (listings, added prices).

    Writes ``cards``, ``observations``, ``quarantine``, the added prices and, last of all, a
    new ``listings`` version under ``store``.  The prices are kept by ``step``, so a step
    that was interrupted can be repeated: until its listings are stored, nothing counts.
    """
    spark = raw_pages.sparkSession
    cards_path = store.write(
        "cards", extract.extract_cards(extract.search_pages(raw_pages), site_root)
    )
    deduped = extract.dedupe_cards(spark.read.schema(schemas.CARDS).parquet(cards_path))
    known = extract.known_listing_updates(deduped, listings)
    assembled = _assembled(raw_pages, deduped, listings)
    observations = assembled.unionByName(known, allowMissingColumns=True)
    obs_path = store.write("observations", observations)
    observed = spark.read.parquet(obs_path)

    quarantine = observed.filter(F.col("vin").isNull() | (F.col("vin") == "")).select(
        "listing_id", "observed_on", "card_page_id", "card_position",
        F.when(F.col("vin").isNull(), "null_vin").otherwise("empty_vin").alias("reason"),
    )
    days = ingest.daily_first_prices(observed, RUN_ORDER[1:])
    added = with_new_ids(
        days.join(history.select("vin", "date"), on=["vin", "date"], how="left_anti"), history
    ).select("vin", "date", "price", "id")
    store.write("quarantine", quarantine)
    return store_step(store, step, added, ingest.upsert_listings(listings, observed, RUN_ORDER), summary)


def store_step(
    store: TableStore, step: int, added: DataFrame, listings: DataFrame, summary: MergedParts | None
) -> tuple[DataFrame, DataFrame]:
    """Store the price rows that a step adds, then the listings it leaves; returns (listings, prices).

    A running price ``summary`` gets the new rows as its next part.
    """
    prices_path = store.write("price_history_added", added.select(*schemas.PRICE_HISTORY.fieldNames()), version=step)
    new_prices = store.spark.read.schema(schemas.PRICE_HISTORY).parquet(prices_path)
    if summary:
        summary.add(summarize_prices(new_prices), 1 + len(store.steps("listings")))
    listings_path = store.write("listings", listings, step=step)
    return store.spark.read.schema(schemas.LISTINGS).parquet(listings_path), new_prices.select("vin", "date", "price", "id")


def _run(spark: SparkSession, root: str, folder: str | None, job: Callable) -> tuple[DataFrame, DataFrame]:
    """One ingest or verification over all pages, on the tables stored in ``folder`` or else the base tables."""
    store = TableStore(spark, folder or run_folder(spark, job.__name__))
    listings = stored_listings(store, _table(spark, root, "listings"))
    history = stored_history(store, _table(spark, root, "price_history"))
    return job(_table(spark, root, "raw_pages"), listings, history, store, step=next_step(store))


def scrape_run_listings(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The listings table after one crawl ingest run; with a ``folder``, later runs go on from it."""
    return _run(spark, root, folder, run_crawl_ingest)[0]


def scrape_run_price_history(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The price history rows one crawl ingest run adds; with a ``folder``, later runs go on from them."""
    return _run(spark, root, folder, run_crawl_ingest)[1]


def fetch_queue(
    spark: SparkSession,
    root: str,
    as_of: str = REPORT_DAY,
    zip_code: str = CRAWL_ZIP,
    radius: int = CRAWL_RADIUS,
    folder: str | None = None,
) -> DataFrame:
    """The pages that the day's crawl still has to fetch, after ingesting what it has.

    With the ``folder`` of a running cycle, the listings are those stored there, and
    nothing is ingested anew.
    """
    shared_folder(spark)
    raw = _table(spark, root, "raw_pages")
    listings = TableStore(spark, folder).read("listings", schemas.LISTINGS) if folder else scrape_run_listings(spark, root)
    day_pages = raw.filter(F.col("observed_on") == F.lit(as_of).cast("date"))
    cards = extract.dedupe_cards(extract.extract_cards(extract.search_pages(day_pages)))
    frontier = extract.new_listing_frontier(cards, listings).select("url").checkpoint()
    # Only the detail pages of new adverts are parsed, to see whether they tell a VIN.
    details = extract.detail_pages(day_pages).join(frontier.distinct(), "url", "left_semi")
    plan = crawl_log.search_plan(_table(spark, root, "search_targets"), zip_code=zip_code, radius=radius)
    stale = ingest.stale_listings(listings, as_of)
    return crawl_log.fetch_queue(plan, frontier, stale, day_pages, extract.detail_fields(details))


# -- verification run -------------------------------------------------------------


def _outcomes(raw_pages: DataFrame, listings: DataFrame, as_of: str) -> DataFrame:
    stale = ingest.stale_listings(listings, as_of)
    day_pages = extract.detail_pages(raw_pages).filter(
        F.col("observed_on") == F.lit(as_of).cast("date")
    )
    wanted = day_pages.join(stale.select("url").distinct(), on="url", how="left_semi")
    first = extract.first_page_per_url(wanted, ["url"])
    values = extract.parse_detail_values(extract.detail_fields(first))
    return ingest.verification_outcomes(stale, values, as_of)


def verification_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Live or unlisted, and price, for each stale listing with a page today."""
    return _outcomes(_table(spark, root, "raw_pages"), _table(spark, root, "listings"), REPORT_DAY)


def apply_verification(spark: SparkSession, root: str) -> DataFrame:
    """Stored listings with the day's verification outcomes applied."""
    listings = _table(spark, root, "listings")
    outcomes = _outcomes(_table(spark, root, "raw_pages"), listings, REPORT_DAY)
    return ingest.apply_verification(listings, outcomes)


def run_verification(
    raw_pages: DataFrame,
    listings: DataFrame,
    history: DataFrame,
    store: TableStore,
    as_of: str = REPORT_DAY,
    step: int = 1,
    summary: MergedParts | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Re-check stale listings; returns (new listings, appended price rows), stored as by an ingest."""
    spark = raw_pages.sparkSession
    outcomes_path = store.write("outcomes", _outcomes(raw_pages, listings, as_of))
    outcomes = spark.read.parquet(outcomes_path)
    added = with_new_ids(ingest.verified_price_rows(outcomes, history, as_of), history)
    return store_step(store, step, added, ingest.apply_verification(listings, outcomes), summary)


def verify_run_listings(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The listings table after one verification run; with a ``folder``, later runs go on from it."""
    return _run(spark, root, folder, run_verification)[0]


def verify_run_price_history(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The price history rows one verification run adds; with a ``folder``, later runs go on from them."""
    return _run(spark, root, folder, run_verification)[1]
