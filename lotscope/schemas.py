"""Explicit schemas for every stored and derived table.

Reads always pass one of these, so a missing column, a type drift or an empty
folder never changes the shape a job sees.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The 15 attributes an extracted listing record carries, in stored order.
RECORD_FIELDS = [
    ("vin", StringType()),
    ("listing_id", StringType()),
    ("title", StringType()),
    ("price", LongType()),
    ("msrp", LongType()),
    ("mileage", LongType()),
    ("dealer", StringType()),
    ("location", StringType()),
    ("distance", LongType()),
    ("shipping_cost", DoubleType()),
    ("search_scope", StringType()),
    ("url", StringType()),
    ("image_url", StringType()),
    ("days_on_market", LongType()),
    ("date_added", DateType()),
]
RECORD_COLUMNS = [name for name, _ in RECORD_FIELDS]

LISTINGS = _struct(
    *RECORD_FIELDS,
    ("first_seen", DateType()),
    ("last_seen", DateType()),
    ("status", StringType()),
)
LISTING_COLUMNS = LISTINGS.fieldNames()

PRICE_HISTORY = _struct(
    ("id", LongType()),
    ("vin", StringType()),
    ("date", DateType()),
    ("price", LongType()),
)

OBSERVATIONS = _struct(("seq", LongType()), ("observed_on", DateType()), *RECORD_FIELDS)
OBSERVATION_COLUMNS = OBSERVATIONS.fieldNames()

RAW_PAGES = _struct(
    ("page_id", LongType()),
    ("url", StringType()),
    ("kind", StringType()),
    ("search_scope", StringType()),
    ("observed_on", DateType()),
    ("html", StringType()),
)

FETCH_LOG = _struct(
    ("attempt_id", LongType()),
    ("url", StringType()),
    ("client_key", StringType()),
    ("status_code", IntegerType()),
    ("fetched_at", TimestampType()),
    ("body", StringType()),
    ("n_bytes", LongType()),
)

JOB_EVENTS = _struct(
    ("run_id", StringType()),
    ("job_type", StringType()),
    ("kind", StringType()),
    ("ts", TimestampType()),
    ("seq", LongType()),
)

SEARCH_TARGETS = _struct(("make", StringType()), ("model", StringType()))

CLIENT_KEYS = _struct(("line_no", LongType()), ("client_key", StringType()))

# One row per advert card found on a search page, with raw field texts.
CARDS = _struct(
    ("page_id", LongType()),
    ("position", IntegerType()),
    ("observed_on", DateType()),
    ("search_scope", StringType()),
    ("listing_id", StringType()),
    ("title", StringType()),
    ("dealer", StringType()),
    ("location", StringType()),
    ("price_text", StringType()),
    ("msrp_text", StringType()),
    ("url", StringType()),
    ("image_url", StringType()),
)

# One row per fetched detail page, with raw field texts and liveness.
DETAIL_FIELDS = _struct(
    ("page_id", LongType()),
    ("url", StringType()),
    ("observed_on", DateType()),
    ("vin", StringType()),
    ("mileage_text", StringType()),
    ("days_text", StringType()),
    ("price_text", StringType()),
    ("is_active", BooleanType()),
)

# Published report tables kept by the streaming crawl-log jobs.
FETCH_TOTALS = _struct(("requests", LongType()), ("bytes_downloaded", LongType()))
JOB_STATS = _struct(
    ("run_id", StringType()),
    ("job_type", StringType()),
    ("created", LongType()),
    ("completed", LongType()),
    ("avg_time", DoubleType()),
    ("eta", DoubleType()),
    ("eta_label", StringType()),
)

CLEANED_EXTRA_FRONT = [
    ("year", StringType()),
    ("make", StringType()),
    ("model", StringType()),
    ("trim", StringType()),
    ("implied_days_on_market", LongType()),
    ("calculated_days_on_market", LongType()),
]
CLEANED_EXTRA_BACK = [
    ("avg_msrp", DoubleType()),
    ("implied_msrp", DoubleType()),
    ("implied_price", DoubleType()),
    ("discount", DoubleType()),
    ("discount_rate", DoubleType()),
]
CLEANED_LISTINGS = StructType(
    [StructField(n, t, True) for n, t in CLEANED_EXTRA_FRONT]
    + list(LISTINGS.fields)
    + [StructField(n, t, True) for n, t in CLEANED_EXTRA_BACK]
)
CLEANED_COLUMNS = CLEANED_LISTINGS.fieldNames()

# Base tables a folder may hold, by file name.
BASE_TABLES = {
    "listings": LISTINGS,
    "price_history": PRICE_HISTORY,
    "observations": OBSERVATIONS,
    "raw_pages": RAW_PAGES,
    "fetch_log": FETCH_LOG,
    "job_events": JOB_EVENTS,
    "search_targets": SEARCH_TARGETS,
    "client_keys": CLIENT_KEYS,
    "cleaned_listings": CLEANED_LISTINGS,
}

STRING_ARRAY = ArrayType(StringType())
