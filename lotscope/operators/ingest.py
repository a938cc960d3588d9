"""Ingest: validate observations, upsert listings, append daily prices,
select stale listings and apply verification outcomes.

Observations are combined per VIN with aggregates (``min``/``max`` of an
ordering struct) rather than windows: aggregation runs a partial step on
every task before the shuffle, so a VIN that holds a large share of all
observations costs one row per task on the network instead of one hot task.
Because a repeated delivery is an identical row, these aggregates already
count it once; no extra de-duplication shuffle is needed on the hot path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotscope import schemas

DEFAULT_ORDER = ("observed_on", "seq")


def _has_vin() -> F.Column:
    return F.col("vin").isNotNull() & (F.col("vin") != "")


def conform_observations(observations: DataFrame) -> DataFrame:
    """Observations with a VIN, one row per ``seq`` (repeated deliveries once).

    A repeated delivery is an exact copy of its row, so whole-row
    ``distinct`` keeps one per ``seq``; it is a hash aggregation on the row,
    which plans cheaper than keeping the first value of every column per
    ``seq``.
    """
    return (
        observations.filter(_has_vin()).select(*schemas.OBSERVATION_COLUMNS).distinct()
    )


def rejected_observations(observations: DataFrame) -> DataFrame:
    """Observations validation rejects, one per ``seq``, with the reason."""
    reason = F.when(F.col("vin").isNull(), "null_vin").otherwise("empty_vin")
    return (
        observations.filter(F.col("vin").isNull() | (F.col("vin") == ""))
        .select("seq", "observed_on", "listing_id", reason.alias("reason"))
        .distinct()
    )


def summarize_observations(
    observations: DataFrame, order: tuple[str, ...] = DEFAULT_ORDER
) -> DataFrame:
    """Per VIN: the first full record, the last price and the first/last day.

    ``order`` lists the columns that order a VIN's observations (the first
    is always the observation day).  The summary is associative: summaries
    of parts merge with ``merge_summaries`` into the summary of the whole.
    """
    record = [c for c in schemas.RECORD_COLUMNS if c != "vin"]
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in record]))
    last = F.max(F.struct(*[F.col(c) for c in order], F.col("price")))
    return (
        observations.filter(_has_vin())
        .groupBy("vin")
        .agg(
            first.alias("first_obs"),
            last.alias("last_obs"),
            F.min("observed_on").alias("first_day"),
            F.max("observed_on").alias("last_day"),
        )
    )


def merge_summaries(parts: DataFrame) -> DataFrame:
    """The summary of all observations behind the summaries in ``parts``."""
    return (
        parts.groupBy("vin")
        .agg(
            F.min("first_obs").alias("first_obs"),
            F.max("last_obs").alias("last_obs"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
    )


def apply_summary(listings: DataFrame, summary: DataFrame) -> DataFrame:
    """Merge per-VIN observation summaries into the stored listings.

    A new VIN takes its first observation's record, its last observation's
    price, first and last day as ``first_seen``/``last_seen`` and status
    ``active``.  A stored VIN only moves ``last_seen`` forward and takes the
    last observed price, unless that observation is older than the stored
    ``last_seen``.  Every other stored column is kept.
    """
    stored = listings.select(*schemas.LISTING_COLUMNS).alias("s")
    obs = summary.alias("o")
    joined = stored.join(obs, F.col("s.vin") == F.col("o.vin"), "full_outer")
    is_new = F.col("s.vin").isNull()
    last_price = F.col("o.last_obs.price")
    stored_last = F.col("s.last_seen")
    has_obs = F.col("o.vin").isNotNull()
    keep_price = stored_last.isNotNull() & (F.col("o.last_obs.observed_on") < stored_last)

    out = {}
    for name in schemas.LISTING_COLUMNS:
        if name == "vin":
            out[name] = F.coalesce(F.col("s.vin"), F.col("o.vin"))
        elif name == "price":
            out[name] = (
                F.when(is_new, last_price)
                .when(has_obs & ~keep_price, last_price)
                .otherwise(F.col("s.price"))
            )
        elif name == "first_seen":
            out[name] = F.when(is_new, F.col("o.first_day")).otherwise(F.col("s.first_seen"))
        elif name == "last_seen":
            out[name] = F.when(is_new, F.col("o.last_day")).otherwise(
                F.greatest(stored_last, F.col("o.last_day"))
            )
        elif name == "status":
            out[name] = F.when(is_new, F.lit("active")).otherwise(F.col("s.status"))
        else:
            out[name] = F.when(is_new, F.col(f"o.first_obs.{name}")).otherwise(
                F.col(f"s.{name}")
            )
    return joined.select(*[col.alias(name) for name, col in out.items()])


def upsert_listings(
    listings: DataFrame, observations: DataFrame, order: tuple[str, ...] = DEFAULT_ORDER
) -> DataFrame:
    """The new listings table after merging ``observations`` (one row per VIN)."""
    return apply_summary(listings, summarize_observations(observations, order))


def daily_first_prices(observations: DataFrame, order: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Per ``(vin, observed_on)`` with a priced observation: the day's first price.

    Returns ``vin, date, price`` and ``first_key``, the ordering value of the
    chosen observation (its ``seq`` for a single ordering column).
    """
    priced = observations.filter(_has_vin() & F.col("price").isNotNull())
    if len(order) == 1:
        key = F.col(order[0])
        aggs = [F.min(key).alias("first_key"), F.min_by("price", key).alias("price")]
    else:
        pick = F.min(F.struct(*[F.col(c) for c in order], F.col("price")))
        aggs = [pick.alias("_first")]
    days = priced.groupBy("vin", F.col("observed_on").alias("date")).agg(*aggs)
    if len(order) > 1:
        days = days.select(
            "vin", "date", F.col("_first.price").alias("price"), F.col("_first").alias("first_key")
        )
    return days


def append_price_history(history: DataFrame, observations: DataFrame) -> DataFrame:
    """New daily price rows: one per priced ``(vin, day)`` not yet in the history.

    The day's lowest-``seq`` priced observation wins and its ``seq`` is the
    row's ``id``.  Applying the rows and replaying the input adds nothing.
    """
    days = daily_first_prices(observations, ("seq",))
    stored = history.select("vin", "date")
    return days.join(stored, on=["vin", "date"], how="left_anti").select(
        "vin", "date", "price", F.col("first_key").alias("id")
    )


def stale_listings(listings: DataFrame, as_of) -> DataFrame:
    """``(vin, url)`` of active listings last seen before ``as_of``."""
    return listings.filter(
        (F.col("status") == "active") & (F.col("last_seen") < F.lit(as_of).cast("date"))
    ).select("vin", "url")


def verification_outcomes(stale: DataFrame, page_values: DataFrame, as_of) -> DataFrame:
    """Outcome per stale VIN with a matching detail page of the day.

    ``page_values`` are ``parse_detail_values`` rows; the lowest page id per
    URL is used.  An unlisted page gives ``inactive``; a live one gives
    ``active`` with ``last_seen = as_of`` and its price when non-zero.
    """
    day = F.lit(as_of).cast("date")
    window = Window.partitionBy("url").orderBy("page_id")
    best = (
        page_values.filter(F.col("observed_on") == day)
        .withColumn("_rank", F.row_number().over(window))
        .filter(F.col("_rank") == 1)
        .select("url", "is_active", F.col("price").alias("page_price"))
    )
    active = F.col("is_active")
    return stale.join(best, on="url", how="inner").select(
        "vin",
        F.when(active, "active").otherwise("inactive").alias("status"),
        F.when(active, day).alias("last_seen"),
        F.when(active & (F.col("page_price") != 0), F.col("page_price")).alias("price"),
    )


def apply_verification(listings: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Stored listings with verification outcomes applied (one row per VIN)."""
    o = outcomes.select(
        "vin",
        F.col("status").alias("o_status"),
        F.col("last_seen").alias("o_last_seen"),
        F.col("price").alias("o_price"),
    )
    joined = listings.select(*schemas.LISTING_COLUMNS).join(o, on="vin", how="left")
    inactive = F.col("o_status") == "inactive"
    active = F.col("o_status") == "active"
    changed = {
        "status": F.when(inactive, F.lit("inactive")).otherwise(F.col("status")),
        "last_seen": F.when(active, F.greatest("last_seen", "o_last_seen")).otherwise(
            F.col("last_seen")
        ),
        "price": F.when(active & F.col("o_price").isNotNull(), F.col("o_price")).otherwise(
            F.col("price")
        ),
    }
    return joined.select(
        *[changed.get(c, F.col(c)).alias(c) for c in schemas.LISTING_COLUMNS]
    )


def verified_price_rows(outcomes: DataFrame, history: DataFrame, as_of) -> DataFrame:
    """Verified prices for ``as_of`` that the history has no row for yet."""
    day = F.lit(as_of).cast("date")
    priced = outcomes.filter((F.col("status") == "active") & F.col("price").isNotNull())
    stored = history.filter(F.col("date") == day).select("vin")
    return priced.join(stored, on="vin", how="left_anti").select(
        "vin", day.alias("date"), "price"
    )


def history_compaction(history: DataFrame) -> DataFrame:
    """One history row per ``(vin, date)``: the one with the lowest id."""
    return history.groupBy("vin", "date").agg(
        F.min("id").alias("id"), F.min_by("price", "id").alias("price")
    ).select("id", "vin", "date", "price")


def listing_id_conflicts(listings: DataFrame) -> DataFrame:
    """Advert ids held by two or more VINs, with the VIN lookups resolve to."""
    pairs = listings.filter(F.col("listing_id").isNotNull()).select("listing_id", "vin").distinct()
    counts = pairs.groupBy("listing_id").agg(F.count("vin").alias("n_vins"))
    shared = pairs.join(counts.filter(F.col("n_vins") >= 2), on="listing_id")
    return shared.groupBy("listing_id").agg(
        F.max("n_vins").alias("n_vins"),
        F.sort_array(F.collect_list("vin")).alias("vins"),
        F.max("vin").alias("resolved_vin"),
    )
