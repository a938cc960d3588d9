"""Whole jobs over a folder of tables.

Each public function here takes a ``SparkSession`` and the folder that holds
the base tables (``listings.parquet``, ``price_history.parquet``, ...) and
returns a DataFrame.  Jobs that publish tables write them under the session's
shared folder (``spark.checkpoint.dir``), each run in a new sub-folder.
"""

# The report day of the current crawl: "today" for arrivals, sales and alerts.
REPORT_DAY = "2025-06-30"

# Home ZIP code and local radius of the crawl that was run.
CRAWL_ZIP = "73301"
CRAWL_RADIUS = 250
