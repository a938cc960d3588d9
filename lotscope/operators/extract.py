"""From fetched pages to typed listing records.

``extract_cards`` and ``detail_fields`` are the two Python steps: each runs
``mapInArrow`` over Arrow batches of pages, so pages are parsed where they
are stored and no page crosses the network.  Callers narrow the pages first
(kind, day, URLs still needed) because Catalyst cannot push a filter through
a Python function.  Everything after them is native column work.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotscope import schemas
from lotscope.functions import html_fields
from lotscope.functions.text import is_blank
from lotscope.session import ship_package
from lotscope.functions.parsing import (
    listed_on,
    parse_days,
    parse_distance,
    parse_mileage,
    parse_msrp,
    parse_price,
    shipping_cost,
)

# The marketplace's site root; card links are relative to it.
DEFAULT_SITE_ROOT = "https://www.autolot.example"

_CARDS_ARROW = pa.schema(
    [
        ("page_id", pa.int64()),
        ("position", pa.int32()),
        ("observed_on", pa.date32()),
        ("search_scope", pa.string()),
        ("listing_id", pa.string()),
        ("title", pa.string()),
        ("dealer", pa.string()),
        ("location", pa.string()),
        ("price_text", pa.string()),
        ("msrp_text", pa.string()),
        ("url", pa.string()),
        ("image_url", pa.string()),
    ]
)

_DETAIL_ARROW = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("observed_on", pa.date32()),
        ("vin", pa.string()),
        ("mileage_text", pa.string()),
        ("days_text", pa.string()),
        ("price_text", pa.string()),
        ("is_active", pa.bool_()),
    ]
)


#: Records that a parse task holds before it hands them on.
RECORDS_HELD = 2_000


def _read_pages(records_of, schema: pa.Schema):
    """Read pages one by one into records of ``schema``, which leave in small batches.

    So a task's memory depends on neither the number of its pages nor that of their records.
    """

    def read(batches):
        held = []
        for batch in batches:
            for at in range(batch.num_rows):
                held.extend(records_of(*(column[at].as_py() for column in batch.columns)))
                if len(held) >= RECORDS_HELD:
                    yield _record_batch(held, schema)
                    held = []
        yield _record_batch(held, schema)

    return read


def _record_batch(records: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*records) if records else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _cards_of_page(site_root: str):
    def cards(page_id, observed_on, search_scope, html):
        for position, card in enumerate(html_fields.card_fields(html, site_root), 1):
            yield page_id, position, observed_on, search_scope, *card

    return cards


def _details_of_page(page_id, url, observed_on, html):
    fields = html_fields.detail_fields(html)
    return [] if fields is None else [(page_id, url, observed_on, *fields)]


#: Input bytes for which one more parse task is worth its start, and those of an ordinary scan task.
LEAST_TASK_BYTES = 100_000
SCAN_TASK_BYTES = 128 << 20


def _spread(pages: DataFrame, partitions: int | None) -> DataFrame:
    """The pages as they are read, or hashed on their unique ``page_id``.

    Parsing where pages are read keeps them off the network, and the number of tasks
    follows the size of the input.  Only an input too small to give every core a scan task
    is dealt out to all cores, as parsing takes far longer than moving so few pages.
    """
    if partitions is None and not pages.isStreaming:
        cores = pages.sparkSession.sparkContext.defaultParallelism
        size = int(pages._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        if size < cores * SCAN_TASK_BYTES:
            partitions = min(cores, size // LEAST_TASK_BYTES)
    return pages.repartition(partitions, "page_id") if partitions else pages


def search_pages(raw_pages: DataFrame) -> DataFrame:
    return raw_pages.filter(F.col("kind") == "search")


def detail_pages(raw_pages: DataFrame) -> DataFrame:
    return raw_pages.filter(F.col("kind") == "detail")


def extract_cards(
    pages: DataFrame, site_root: str = DEFAULT_SITE_ROOT, partitions: int | None = None
) -> DataFrame:
    """One row per advert card on the given search pages (see ``schemas.CARDS``).

    Pass search pages only; blank pages yield no cards.  ``partitions`` sets the number of
    parse tasks, which moves all pages.
    """
    ship_package(pages.sparkSession)
    narrow = _spread(pages.select("page_id", "observed_on", "search_scope", "html"), partitions)
    return narrow.mapInArrow(_read_pages(_cards_of_page(site_root), _CARDS_ARROW), schemas.CARDS)


def detail_fields(pages: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per non-blank detail page: VIN, mileage, days and price texts, liveness."""
    ship_package(pages.sparkSession)
    narrow = _spread(pages.select("page_id", "url", "observed_on", "html"), partitions)
    return narrow.mapInArrow(_read_pages(_details_of_page, _DETAIL_ARROW), schemas.DETAIL_FIELDS)


def parse_card_values(cards: DataFrame) -> DataFrame:
    """Typed ``price``, ``msrp``, ``distance`` and ``shipping_cost`` of each card."""
    return cards.withColumns(
        {
            "price": parse_price(F.col("price_text")),
            "msrp": parse_msrp(F.col("msrp_text")),
            "distance": parse_distance(F.col("location")),
        }
    ).withColumn("shipping_cost", shipping_cost(F.col("distance")))


def _typed_details(details: DataFrame) -> DataFrame:
    return details.withColumns(
        {
            "mileage": parse_mileage(F.col("mileage_text")),
            "days_on_market": parse_days(F.col("days_text")),
            "price": parse_price(F.col("price_text")),
        }
    )


def parse_detail_values(details: DataFrame) -> DataFrame:
    """Typed ``mileage``, ``days_on_market``, ``price`` and ``date_added`` of each page."""
    return _typed_details(details).withColumn(
        "date_added", listed_on(F.col("days_on_market"), F.col("observed_on"))
    ).select(
        "page_id", "url", "observed_on", "vin", "mileage", "days_on_market", "price",
        "date_added", "is_active",
    )


def dedupe_cards(cards: DataFrame, local_first: bool = True) -> DataFrame:
    """One card per ``(listing_id, observed_on)``.

    Local search pages win over national ones (when ``local_first``), then
    the lowest page id, then the card's position on the page.  The
    ``row_number() == 1`` filter becomes a partial group limit before the
    shuffle, so a listing repeated on many pages ships one row per task.
    """
    order = [F.col("page_id"), F.col("position")]
    if local_first:
        order.insert(0, F.when(F.col("search_scope") == "local", 0).otherwise(1))
    window = Window.partitionBy("listing_id", "observed_on").orderBy(*order)
    return (
        cards.withColumn("_rank", F.row_number().over(window))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def seen_listing_ids(cards: DataFrame) -> DataFrame:
    """Distinct advert ids on search pages, with card count and first day seen."""
    return cards.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("n_cards"), F.min("observed_on").alias("first_seen_on")
    )


def resolve_listing_ids(cards: DataFrame, listings: DataFrame) -> DataFrame:
    """Stored VIN of each distinct card advert id: the greatest VIN holding it."""
    stored = (
        listings.filter(F.col("listing_id").isNotNull())
        .groupBy("listing_id")
        .agg(F.max("vin").alias("vin"))
    )
    ids = cards.select("listing_id").distinct()
    return ids.join(stored, on="listing_id", how="left")


def known_listing_updates(deduped: DataFrame, listings: DataFrame) -> DataFrame:
    """Cards of stored adverts as price-only observations, priced from the card.

    Keeps the card's ``page_id`` and ``position`` as ``card_page_id`` and
    ``card_position`` so a run can order its observations.
    """
    resolved = resolve_listing_ids(deduped, listings).filter(F.col("vin").isNotNull())
    priced = parse_card_values(deduped)
    return priced.join(resolved, on="listing_id", how="inner").select(
        "listing_id",
        "observed_on",
        "vin",
        "price",
        "search_scope",
        F.lit(None).cast("bigint").alias("distance"),
        F.lit(None).cast("double").alias("shipping_cost"),
        F.col("page_id").alias("card_page_id"),
        F.col("position").alias("card_position"),
    )


def new_listing_frontier(deduped: DataFrame, listings: DataFrame) -> DataFrame:
    """Cards whose advert id is not stored yet: the detail pages still needed."""
    stored = listings.select("listing_id").filter(F.col("listing_id").isNotNull())
    return deduped.join(stored, on="listing_id", how="left_anti")


def first_page_per_url(pages: DataFrame, keys: list[str]) -> DataFrame:
    """Lowest-``page_id`` non-blank page per key (e.g. URL, or URL and day)."""
    window = Window.partitionBy(*keys).orderBy("page_id")
    non_blank = pages.filter(~is_blank(F.col("html")))
    return (
        non_blank.withColumn("_rank", F.row_number().over(window))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def assemble_listings(frontier_cards: DataFrame, details: DataFrame) -> DataFrame:
    """Full listing records for new adverts: card attributes plus detail fields.

    ``frontier_cards`` are deduplicated cards with ``parse_card_values``;
    ``details`` are ``parse_detail_values`` rows.  A card matches the
    lowest-``page_id`` detail page of the same URL and day; a card without
    one yields nothing.
    """
    window = Window.partitionBy("url", "observed_on").orderBy("page_id")
    best = (
        details.withColumn("_rank", F.row_number().over(window))
        .filter(F.col("_rank") == 1)
        .select(
            "url", "observed_on", "vin", "price", "mileage", "days_on_market", "date_added"
        )
    )
    cards = frontier_cards.select(
        "listing_id", "observed_on", "page_id", "position", "title", "msrp", "dealer",
        "location", "distance", "shipping_cost", "search_scope", "url", "image_url",
    ).withColumnsRenamed({"page_id": "card_page_id", "position": "card_position"})
    record = [c for c in schemas.RECORD_COLUMNS if c != "listing_id"]
    return cards.join(best, on=["url", "observed_on"], how="inner").select(
        "listing_id", "observed_on", "card_page_id", "card_position", *record
    )


# The text that each checked field is read from.
CARD_SOURCES = {
    "title": "title",
    "dealer": "dealer",
    "location": "location",
    "url": "url",
    "image_url": "image_url",
    "price": "price_text",
    "msrp": "msrp_text",
    "distance": "location",
}
DETAIL_SOURCES = {
    "vin": "vin",
    "mileage": "mileage_text",
    "days_on_market": "days_text",
    "price": "price_text",
}


def _field_states(records: DataFrame, kind: str, sources: dict[str, str]) -> DataFrame:
    states = [
        F.struct(
            F.lit(field).alias("field"),
            F.when(F.coalesce(F.col(source), F.lit("")) == "", "missing")
            .when(F.col(field).isNull(), "unreadable")
            .otherwise("value")
            .alias("state"),
        )
        for field, source in sources.items()
    ]
    rows = records.select("observed_on", F.lit(kind).alias("kind"), F.explode(F.array(*states)).alias("s"))
    return rows.select("observed_on", "kind", "s.field", "s.state")


def extraction_health(pages: DataFrame, cards: DataFrame, details: DataFrame) -> DataFrame:
    """Per day, kind of page and field: records, missing texts, unreadable texts and values.

    A day on which many pages yield nothing hints at blocked requests; a field that is
    suddenly missing or unreadable hints at changed markup.  Field ``page`` counts the
    pages themselves, missing when no ``cards`` or ``details`` row came from them.
    """
    read = cards.select(F.lit("search").alias("kind"), "page_id").unionByName(
        details.select(F.lit("detail").alias("kind"), "page_id")
    )
    page_states = (
        pages.filter(F.col("kind").isin("search", "detail"))
        .select("kind", "page_id", "observed_on")
        .join(read.distinct().withColumn("read", F.lit(True)), ["kind", "page_id"], "left")
        .select(
            "observed_on",
            "kind",
            F.lit("page").alias("field"),
            F.when(F.col("read"), "value").otherwise("missing").alias("state"),
        )
    )
    states = (
        page_states.unionByName(_field_states(parse_card_values(cards), "search", CARD_SOURCES))
        .unionByName(_field_states(_typed_details(details), "detail", DETAIL_SOURCES))
    )
    return states.groupBy("observed_on", "kind", "field").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("state") == "missing").alias("n_missing"),
        F.count_if(F.col("state") == "unreadable").alias("n_unreadable"),
        F.count_if(F.col("state") == "value").alias("n_values"),
    )
