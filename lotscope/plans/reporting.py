"""Report queries over a table folder: cleaned listings, view, alerts, trends.

Every query reads ``listings`` (and ``price_history`` where needed) with its
explicit schema and derives the cleaned table and the default report view
(no model, scope or year filter) on the fly.  ``daily_report_run`` is the
scheduled job: it materializes the cleaned table once and publishes every
report table from it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotscope import schemas
from lotscope.operators import backfill, clean, reports
from lotscope.operators import fair_price as pricing
from lotscope.plans import REPORT_DAY
from lotscope.plans.ingest_runs import stored_listings
from lotscope.sources.tables import TableStore, read_table, run_folder, shared_folder

# Filters of the filtered price-trend report: four models, local scope, one year.
TREND_MODELS = ["Rav4", "CRV", "Tucson", "Sportage"]
TREND_SCOPE = "local"
TREND_YEARS = ["2025"]


def _listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listings")


def _history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_history")


def _cleaned(spark: SparkSession, root: str) -> DataFrame:
    return clean.cleaned_listings(_listings(spark, root))


def _view(spark: SparkSession, root: str) -> DataFrame:
    return reports.filter_listings(_cleaned(spark, root))


# -- cleaning ---------------------------------------------------------------


def title_year(spark: SparkSession, root: str) -> DataFrame:
    """Model year read from each listing title."""
    from lotscope.functions.titles import title_year as year_of

    return _listings(spark, root).select("vin", "title", year_of(F.col("title")).alias("year"))


def title_classification(spark: SparkSession, root: str) -> DataFrame:
    """Make, model and trim of each listing title by the default rules."""
    classified = clean.classify_titles(_listings(spark, root))
    return classified.select("vin", "title", "make", "model", "trim")


def days_on_market(spark: SparkSession, root: str) -> DataFrame:
    """Implied and calculated days on market of each listing."""
    return clean.days_on_market(_listings(spark, root)).select(
        "vin", "days_on_market", "implied_days_on_market", "calculated_days_on_market"
    )


def cohort_avg_msrp(spark: SparkSession, root: str) -> DataFrame:
    """Mean MSRP and listing count per (year, model, trim) cohort."""
    return clean.cohort_avg_msrp(clean.classify_titles(_listings(spark, root)))


def listing_discounts(spark: SparkSession, root: str) -> DataFrame:
    """Imputed MSRP and price and the resulting discount of each listing."""
    return _cleaned(spark, root).select(
        "vin", "avg_msrp", "implied_msrp", "implied_price", "discount", "discount_rate"
    )


def cleaned_listings(spark: SparkSession, root: str) -> DataFrame:
    """The 29-column cleaned listings table."""
    return _cleaned(spark, root)


def filter_options(spark: SparkSession, root: str) -> DataFrame:
    """Models and years a report can be filtered on, with the default selection."""
    return reports.filter_options(_cleaned(spark, root))


def filter_listings(spark: SparkSession, root: str) -> DataFrame:
    """The report view with default filters (all listings)."""
    return _view(spark, root).select("vin", "year", "model", "trim", "search_scope")


# -- price history ----------------------------------------------------------


def latest_prices(spark: SparkSession, root: str) -> DataFrame:
    """Newest price history row of each vehicle."""
    return reports.latest_prices(_history(spark, root))


def previous_prices(spark: SparkSession, root: str) -> DataFrame:
    """Second-newest price history row of each vehicle."""
    return reports.previous_prices(_history(spark, root))


def price_drops(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles whose latest price is below the previous one."""
    return reports.price_drops(_history(spark, root))


def enrich_price_drops(spark: SparkSession, root: str) -> DataFrame:
    """Price drops with vehicle attributes and discounts."""
    return reports.enrich_price_drops(
        reports.price_drops(_history(spark, root)), _cleaned(spark, root)
    )


def price_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Every change of recorded price in each vehicle's series."""
    return reports.price_change_log(_history(spark, root))


# -- alerts -----------------------------------------------------------------


def reference_discounts(spark: SparkSession, root: str) -> DataFrame:
    """Mean discount per cohort of the default view."""
    return reports.reference_discounts(_view(spark, root))


def _alerts(spark: SparkSession, root: str, as_of: str, factor: float):
    # The cleaned table feeds the view, both cohort yardsticks and the drop
    # enrichment; checkpointing its needed columns (to the shared folder) computes
    # the classification and the cohort means once instead of once per branch.
    shared_folder(spark)
    needed = [c for c in reports.ALERT_COLUMNS if c not in ("avg_discount", "alert_type")]
    cleaned = _cleaned(spark, root).select(*needed, "first_seen").checkpoint()
    view = reports.filter_listings(cleaned)
    fresh = reports.new_listing_alerts(view, as_of, factor)
    enriched = reports.enrich_price_drops(reports.price_drops(_history(spark, root)), cleaned)
    dropped = reports.price_drop_alerts(enriched, view, factor)
    return fresh, dropped


def new_listing_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles first seen on the report day whose discount beats their cohort."""
    return _alerts(spark, root, REPORT_DAY, reports.ALERT_FACTOR)[0]


def price_drop_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Price-dropped vehicles whose discount beats their cohort."""
    return _alerts(spark, root, REPORT_DAY, reports.ALERT_FACTOR)[1]


def combined_alerts(spark: SparkSession, root: str) -> DataFrame:
    """New-listing and price-drop alerts, one row per vehicle."""
    return reports.combined_alerts(*_alerts(spark, root, REPORT_DAY, reports.ALERT_FACTOR))


def deal_alerts(spark: SparkSession, root: str, as_of: str = REPORT_DAY) -> DataFrame:
    """The published deal alert table."""
    return reports.deal_alerts(
        reports.combined_alerts(*_alerts(spark, root, as_of, reports.ALERT_FACTOR))
    )


def deal_alert_backfill(
    spark: SparkSession,
    root: str,
    factor: float = reports.ALERT_FACTOR,
    models: list[str] | None = None,
    scope: str = "all",
    years: list[str] | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Write the deal alerts of every past day as they stood then, from the observation log.

    They go to a new version of the table ``deal_alerts_by_day`` in ``folder``.
    """
    shared_folder(spark)
    store = TableStore(spark, folder or run_folder(spark, "alert-backfill"))
    alerts = backfill.past_deal_alerts(read_table(spark, root, "observations"), factor, models, scope, years)
    return spark.read.schema(alerts.schema).parquet(store.write("deal_alerts_by_day", alerts))


# -- arrivals, sales, summaries ----------------------------------------------


def vin_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Latest sighting of each vehicle and days since."""
    return reports.vin_last_seen(_view(spark, root), REPORT_DAY)


def sold_yesterday(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles last seen the day before the report day, by model and trim."""
    return reports.sold_yesterday(_view(spark, root), REPORT_DAY)


def added_today(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles first seen on the report day, by model and trim."""
    return reports.added_today(_view(spark, root), REPORT_DAY)


def daily_arrivals_removals(spark: SparkSession, root: str) -> DataFrame:
    """Day-by-day vehicles added and sold per model and trim."""
    return reports.daily_arrivals_removals(_view(spark, root), REPORT_DAY)


def model_year_summary(spark: SparkSession, root: str) -> DataFrame:
    """Means by model and trim for model year 2025."""
    return reports.model_year_summary(_view(spark, root), "2025")


def model_trim_summary(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles seen and means per year, make, model and trim."""
    return reports.model_trim_summary(_view(spark, root))


def format_report(spark: SparkSession, root: str) -> DataFrame:
    """The model and trim summary rendered for export."""
    return reports.format_report(reports.model_trim_summary(_view(spark, root)))


def vin_presence(spark: SparkSession, root: str) -> DataFrame:
    """Active or removed per vehicle relative to the view's latest sighting."""
    return reports.vin_presence(_view(spark, root), REPORT_DAY)


def removal_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort active, removed and added counts with turnover ratios."""
    return reports.removal_ratio(reports.vin_presence(_view(spark, root), REPORT_DAY))


def time_to_sale(spark: SparkSession, root: str) -> DataFrame:
    """How long vehicles of each cohort stay listed before they sell."""
    return reports.time_to_sale(_view(spark, root))


def price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean recorded price per day, model and trim over the default view."""
    return reports.price_trend(_history(spark, root), _view(spark, root))


def cohort_price_trend_filtered(spark: SparkSession, root: str) -> DataFrame:
    """Mean recorded price per day, model and trim over a filtered view."""
    view = reports.filter_listings(
        _cleaned(spark, root), models=TREND_MODELS, scope=TREND_SCOPE, years=TREND_YEARS
    )
    return reports.price_trend(_history(spark, root), view)


def fair_price(spark: SparkSession, root: str) -> DataFrame:
    """What each vehicle should cost by the prices of all others, and how far below that it is offered."""
    return pricing.fair_price(_listings(spark, root))


def approx_model_trim_counts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct vehicles per year, make, model and trim."""
    return reports.approx_model_trim_counts(
        _listings(spark, root), read_table(spark, root, "observations")
    )


def dealer_deal_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per dealer: vehicles, mean discount, and how many of them are deal alerts."""
    alerts = reports.deal_alerts(
        reports.combined_alerts(*_alerts(spark, root, REPORT_DAY, reports.ALERT_FACTOR))
    )
    return reports.dealer_deal_summary(_view(spark, root), alerts)


def dealer_price_cuts(spark: SparkSession, root: str) -> DataFrame:
    """Per dealer and week: how many prices were cut and by how much."""
    changes = reports.price_change_log(_history(spark, root))
    return reports.dealer_price_cuts(changes, _listings(spark, root))


def shipping_adjusted_discounts(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's price and discount after the estimated shipping cost."""
    return reports.shipping_adjusted_discounts(_cleaned(spark, root))


# -- scheduled jobs ---------------------------------------------------------


def refresh_cleaned(listings: DataFrame, store: TableStore) -> DataFrame:
    """Write a new version of the cleaned table and return it as stored."""
    store.write("cleaned_listings", clean.cleaned_listings(listings))
    return store.read("cleaned_listings", schemas.CLEANED_LISTINGS)


def refresh_cleaned_table(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Rebuild the cleaned table from the current listings; it replaces the one stored in ``folder``.

    The current listings are those stored in ``folder``, or else the base table.
    """
    store = TableStore(spark, folder or run_folder(spark, "cleaned"))
    stored = refresh_cleaned(stored_listings(store, _listings(spark, root)), store)
    return stored.select("vin", "year", "make", "model", "trim", "implied_price", "discount")


def report_tables(
    cleaned: DataFrame,
    history: DataFrame,
    as_of=REPORT_DAY,
    factor: float = reports.ALERT_FACTOR,
    models: list[str] | None = None,
    scope: str = "all",
    years: list[str] | None = None,
    drops: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """The report tables of one day over the chosen models, scope and years.

    Price drops come from all vehicles; the filters then set the cohort means that
    they are held against.
    """
    view = reports.filter_listings(cleaned, models, scope, years)
    fresh = reports.new_listing_alerts(view, as_of, factor)
    enriched = reports.enrich_price_drops(drops or reports.price_drops(history), cleaned)
    dropped = reports.price_drop_alerts(enriched, view, factor)
    return {
        "deal_alerts": reports.deal_alerts(reports.combined_alerts(fresh, dropped)),
        "sold_yesterday": reports.sold_yesterday(view, as_of),
        "added_today": reports.added_today(view, as_of),
        "model_year_summary": reports.model_year_summary(view, "2025"),
        "model_trim_summary": reports.model_trim_summary(view),
        "removal_ratio": reports.removal_ratio(reports.vin_presence(view, as_of)),
        "price_trend": reports.price_trend(history, view),
    }


def publish_daily_reports(
    listings: DataFrame, history: DataFrame, store: TableStore, as_of=REPORT_DAY, **filters
) -> DataFrame:
    """Rebuild the cleaned table, publish the day's reports, return the deal alerts.

    The cleaned table is written once and every report reads that copy, so
    classification and imputation run a single time per job.  ``filters`` are the
    others of ``report_tables``.
    """
    cleaned = refresh_cleaned(listings, store)
    paths = store.write_all(report_tables(cleaned, history, as_of, **filters))
    return listings.sparkSession.read.parquet(paths["deal_alerts"])


def daily_report_run(
    spark: SparkSession,
    root: str,
    as_of: str = REPORT_DAY,
    models: list[str] | None = None,
    scope: str = "all",
    years: list[str] | None = None,
) -> DataFrame:
    """The scheduled reporting job on a table folder; returns the deal alerts."""
    store = TableStore(spark, run_folder(spark, "daily-report"))
    return publish_daily_reports(
        _listings(spark, root), _history(spark, root), store, as_of, models=models, scope=scope, years=years
    )


def report_export(
    spark: SparkSession,
    root: str,
    as_of: str = REPORT_DAY,
    models: list[str] | None = None,
    scope: str = "all",
    years: list[str] | None = None,
) -> DataFrame:
    """Write the day's reports as display text; returns their formatted fields row by row."""
    store = TableStore(spark, run_folder(spark, "report-export"))
    cleaned = refresh_cleaned(_listings(spark, root), store)
    tables = report_tables(cleaned, _history(spark, root), as_of, models=models, scope=scope, years=years)
    del tables["price_trend"]
    paths = store.write_all({name: reports.display_text(table) for name, table in tables.items()})
    fields = [reports.display_fields(name, spark.read.parquet(path)) for name, path in paths.items()]
    return reduce(DataFrame.unionByName, fields)
