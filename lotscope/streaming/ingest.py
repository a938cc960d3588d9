"""Continuous ingest: listings and daily prices kept current from an
observation stream.

Each micro-batch adds its own summary to two tables kept in parts (``MergedParts``):

* ``obs_summary``: per VIN, the first full record, the last price and the
  first and last day, ordered by ``(observed_on, seq)``;
* ``daily_prices``: per ``(vin, date)``, the lowest-``seq`` priced observation.

Both can be merged in any grouping, so the parts after any batching equal the summary
of all observations so far: late rows and repeated deliveries fold in exactly as in one
batch run.  What a batch writes grows with the batch, not with the tables.  The current
``listings`` (the starting ones with the summary applied) and the added prices are put
together when they are read.  A replayed batch repeats its own part, which readers take
once, so replays never double-count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lotscope import schemas
from lotscope.operators import ingest
from lotscope.sources.tables import TableStore
from lotscope.streaming.parts import MergedParts


def _summary_schema(spark) -> StructType:
    empty = spark.createDataFrame([], schemas.OBSERVATIONS)
    return ingest.summarize_observations(empty).schema


DAILY_PRICES = StructType(
    [
        StructField("vin", schemas.OBSERVATIONS["vin"].dataType, True),
        StructField("date", schemas.OBSERVATIONS["observed_on"].dataType, True),
        StructField("price", LongType(), True),
        StructField("first_key", LongType(), True),
    ]
)

QUARANTINE = StructType(
    [
        StructField("seq", LongType(), True),
        StructField("observed_on", schemas.OBSERVATIONS["observed_on"].dataType, True),
        StructField("listing_id", schemas.OBSERVATIONS["listing_id"].dataType, True),
        StructField("reason", schemas.OBSERVATIONS["vin"].dataType, True),
    ]
)


def _merge_days(days: DataFrame) -> DataFrame:
    """Of several first prices of a day, the first."""
    return (
        days.groupBy("vin", "date")
        .agg(F.min("first_key").alias("first_key"), F.min_by("price", "first_key").alias("price"))
        .select("vin", "date", "price", "first_key")
    )


def observation_summary(store: TableStore) -> MergedParts:
    return MergedParts(store, "obs_summary", _summary_schema(store.spark), ingest.merge_summaries)


def daily_prices(store: TableStore) -> MergedParts:
    return MergedParts(store, "daily_prices", DAILY_PRICES, _merge_days)


def fold_batch(batch: DataFrame, batch_id: int, store: TableStore) -> None:
    """Add the summaries of one micro-batch of observations to the stored ones."""
    # The batch feeds three writes; keep it instead of re-reading its files.
    batch = batch.select(*schemas.OBSERVATION_COLUMNS).persist()
    try:
        store.write_all(
            {
                "quarantine": ingest.rejected_observations(batch),
                "obs_summary": ingest.summarize_observations(batch),
                "daily_prices": ingest.daily_first_prices(batch, ("seq",)).select(*DAILY_PRICES.fieldNames()),
            },
            version=batch_id,
        )
    finally:
        batch.unpersist()
    observation_summary(store).merge_levels(batch_id)
    daily_prices(store).merge_levels(batch_id)


def stream_ingest(
    observations: DataFrame, store: TableStore, checkpoint: str, available_now: bool = True
):
    """Start the continuous ingest of a streaming observations DataFrame."""
    writer = (
        observations.writeStream.foreachBatch(
            lambda df, batch_id: fold_batch(df, batch_id, store)
        )
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_listings(store: TableStore, start: DataFrame) -> DataFrame:
    """The listings ``start`` with every observation so far merged in."""
    return ingest.apply_summary(start, observation_summary(store).read())


def current_added_prices(store: TableStore, start: DataFrame) -> DataFrame:
    """The daily prices so far that the history ``start`` has no row for."""
    added = daily_prices(store).read().join(start.select("vin", "date"), on=["vin", "date"], how="left_anti")
    return added.select("vin", "date", "price", F.col("first_key").alias("id"))


def current_quarantine(store: TableStore) -> DataFrame:
    """Every rejected observation so far, once per ``seq``."""
    return store.read_parts("quarantine", QUARANTINE).dropDuplicates(["seq"])
