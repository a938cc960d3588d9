"""Live crawl-log reports: request totals and job progress from file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotscope import schemas
from lotscope.operators import crawl_log
from lotscope.sources.tables import TableStore


def stream_fetch_totals(
    fetch_log: DataFrame, store: TableStore, checkpoint: str, available_now: bool = True
):
    """Keep ``requests`` and ``bytes_downloaded`` current as attempts arrive.

    A streaming aggregation holds the running totals in the state store;
    every batch publishes the one-row table as a new version.
    """
    totals = fetch_log.filter(F.col("status_code").isNotNull()).agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("n_bytes"), F.lit(0)).cast("bigint").alias("bytes_downloaded"),
    )
    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(lambda df, batch_id: store.write("fetch_totals", df, version=batch_id))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _fold_job_events(batch: DataFrame, batch_id: int, store: TableStore) -> None:
    """Store the batch's events and refresh the stats of the groups it touched."""
    group = ["run_id", "job_type"]
    store.write("job_events", batch.select(*schemas.JOB_EVENTS.fieldNames()), version=batch_id)
    events = store.read_parts("job_events", schemas.JOB_EVENTS, upto=batch_id)
    touched = batch.select(*group).distinct()
    fresh = crawl_log.job_stats(events.join(touched, on=group, how="left_semi"))
    previous = store.read("job_stats", fresh.schema, before=batch_id)
    kept = previous.join(touched, on=group, how="left_anti")
    store.write("job_stats", kept.unionByName(fresh), version=batch_id)


def stream_job_stats(
    job_events: DataFrame, store: TableStore, checkpoint: str, available_now: bool = True
):
    """Keep per run and job type statistics current as job events arrive.

    Events are stored per batch; only the (run, job type) groups present in
    a batch are recomputed, over all their events so far, because the
    pairing of starts and completions depends on the full order.
    """
    writer = job_events.writeStream.foreachBatch(
        lambda df, batch_id: _fold_job_events(df, batch_id, store)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
