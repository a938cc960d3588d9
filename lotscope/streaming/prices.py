"""A summary of each vehicle's recorded prices, kept current from new price rows alone.

Daily reports need a vehicle's newest prices, not its history.  The summary holds the two
newest rows, the lowest and highest price and the number of rows, all of which can be
merged, so it is kept in parts like the other running summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotscope import schemas
from lotscope.operators.reports import newest_prices
from lotscope.sources.tables import TableStore
from lotscope.streaming.parts import MergedParts


def summarize_prices(history: DataFrame) -> DataFrame:
    """Per VIN: ``n_prices``, the ``newest`` two rows, and the ``lowest`` and ``highest`` price.

    The newest rows are cut out before the shuffle, so a vehicle with a very long history
    stays cheap.  Rows without a price count, but are neither lowest nor highest.
    """
    newest = newest_prices(history, 2).groupBy("vin").agg(F.collect_list(F.struct("date", "id", "price")).alias("newest"))
    facts = history.groupBy("vin").agg(
        F.count(F.lit(1)).alias("n_prices"),
        F.min(F.when(F.col("price").isNotNull(), F.struct("price", "date"))).alias("lowest"),
        F.max("price").alias("highest"),
    )
    return facts.join(newest, "vin").select("vin", "n_prices", "newest", "lowest", "highest")


def merge_price_summaries(parts: DataFrame) -> DataFrame:
    """The summary of all price rows behind the summaries in ``parts``, which hold two rows per VIN each."""
    newest = F.slice(F.sort_array(F.flatten(F.collect_list("newest")), asc=False), 1, 2)
    return parts.groupBy("vin").agg(
        F.sum("n_prices").alias("n_prices"),
        newest.alias("newest"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )


def price_facts(summary: DataFrame) -> DataFrame:
    """The summary as columns; ``dropped`` tells whether the latest price is below the previous one."""
    latest, previous = (F.get("newest", F.lit(i)) for i in (0, 1))
    rows = summary.withColumn("newest", F.sort_array("newest", asc=False)).select(
        "vin",
        "n_prices",
        latest["date"].alias("latest_date"),
        latest["price"].alias("latest_price"),
        previous["date"].alias("previous_date"),
        previous["price"].alias("previous_price"),
        F.col("lowest.price").alias("lowest_price"),
        F.col("lowest.date").alias("lowest_date"),
        F.col("highest").alias("highest_price"),
    )
    return rows.withColumn("dropped", F.coalesce(F.col("latest_price") < F.col("previous_price"), F.lit(False)))


def price_drops(summary: DataFrame) -> DataFrame:
    """What ``reports.price_drops`` finds in the whole history, from its summary."""
    return price_facts(summary).filter("dropped").select(
        "vin",
        F.col("latest_date").alias("date_latest"),
        F.col("latest_price").alias("price_latest"),
        F.col("previous_date").alias("date_prev"),
        F.col("previous_price").alias("price_prev"),
    )


def _schema(spark) -> StructType:
    return summarize_prices(spark.createDataFrame([], schemas.PRICE_HISTORY)).schema


def price_summary(store: TableStore) -> MergedParts:
    return MergedParts(store, "price_summary", _schema(store.spark), merge_price_summaries)


def stream_price_summary(history: DataFrame, store: TableStore, checkpoint: str, available_now: bool = True):
    """Start folding arriving price rows into the stored summary."""
    summary = price_summary(store)
    writer = history.writeStream.foreachBatch(
        lambda rows, batch_id: summary.add(summarize_prices(rows), batch_id)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
