"""Advert cards extracted continuously from search pages arriving as files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotscope.operators import extract


def stream_page_cards(
    pages: DataFrame,
    out_path: str,
    checkpoint: str,
    site_root: str = extract.DEFAULT_SITE_ROOT,
    available_now: bool = True,
):
    """Append the cards of every arriving search page to a Parquet table.

    ``pages`` is a streaming DataFrame of raw pages.  The file sink and the
    checkpoint together record which pages were processed, so each page's
    cards are written exactly once across stops and restarts.  Returns the
    started query.
    """
    cards = extract.extract_cards(extract.search_pages(pages), site_root)
    writer = (
        cards.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
