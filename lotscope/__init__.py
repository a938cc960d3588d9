"""lotscope: Spark jobs that follow new-vehicle marketplace adverts.

The package turns fetched search and detail pages into listing records,
keeps the current inventory and a daily price history, classifies titles
into year, make, model and trim, imputes missing list prices, and reports on
discounts, price drops, arrivals, removals and price trends.  Every step is a
DataFrame transformation, so the same code runs on a laptop and on a cluster.

Layout:

* ``lotscope.sources``   -- typed table reads, versioned writes, line files.
* ``lotscope.functions`` -- column expressions (parsing, titles, text).
* ``lotscope.operators`` -- DataFrame -> DataFrame operators.
* ``lotscope.plans``     -- whole jobs over a table folder: ingest runs,
                            verification runs, reports.
* ``lotscope.streaming`` -- Structured Streaming versions of the ingest and
                            crawl-log jobs.
"""

__all__ = ["schemas"]
