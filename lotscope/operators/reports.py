"""Report tables over the cleaned listings and the price history.

``view`` is the cleaned table after ``filter_listings``.  Groupings drop rows
whose group key is NULL, means skip NULLs, and no report filters on the
stored ``status``.  Per-vehicle ordering uses ``row_number`` filters, which
Spark turns into a partial group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotscope.functions.titles import classify_title
from lotscope.operators.clean import COHORT
from lotscope.operators.ranking import rank_values

ALERT_FACTOR = 1.1
ALERT_COLUMNS = [
    "vin", "year", "make", "model", "trim", "price", "msrp", "implied_msrp", "discount",
    "discount_rate", "avg_discount", "dealer", "location", "alert_type",
]
DEAL_COLUMNS = [
    "vin", "year", "make", "model", "trim", "price", "implied_msrp", "discount",
    "discount_rate", "avg_discount", "dealer", "location", "alert_type", "has_true_values",
]


def _day(value) -> Column:
    return F.lit(value).cast("date")


def _not_null(*names: str) -> Column:
    cond = F.lit(True)
    for name in names:
        cond = cond & F.col(name).isNotNull()
    return cond


# -- view and filter options ------------------------------------------------


def view_filter(models: list[str] | None = None, scope: str = "all", years: list[str] | None = None) -> Column:
    """Whether a row's model, scope and year pass the report filters.

    An empty list or scope ``all`` switches that test off; a NULL value never
    matches a non-empty list or a scope.
    """
    cond = F.lit(True)
    if models:
        cond = cond & F.col("model").isin(list(models))
    if scope != "all":
        cond = cond & (F.col("search_scope") == scope)
    if years:
        cond = cond & F.col("year").isin(list(years))
    return cond


def filter_listings(
    cleaned: DataFrame,
    models: list[str] | None = None,
    scope: str = "all",
    years: list[str] | None = None,
) -> DataFrame:
    """The report view: the rows that pass ``view_filter``."""
    return cleaned.filter(view_filter(models, scope, years))


def filter_options(cleaned: DataFrame, default_models: int = 4) -> DataFrame:
    """Distinct models and years, ranked by code point, with default flags.

    The first ``default_models`` models and every year are selected by default.
    """
    models = cleaned.select(F.lit("model").alias("option"), F.col("model").alias("value"))
    years = cleaned.select(F.lit("year").alias("option"), F.col("year").alias("value"))
    values = models.unionByName(years).filter(F.col("value").isNotNull()).distinct()
    ranked = rank_values(values, partition="option", order="value")
    return ranked.withColumn(
        "is_default",
        (F.col("option") == "year") | (F.col("rank") <= F.lit(default_models)),
    ).select("option", "value", F.col("rank").cast("int"), "is_default")


# -- price history ----------------------------------------------------------


def newest_prices(history: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` newest rows per VIN (latest date, then highest id), numbered in ``_rank``."""
    window = Window.partitionBy("vin").orderBy(F.col("date").desc(), F.col("id").desc())
    return history.withColumn("_rank", F.row_number().over(window)).filter(
        F.col("_rank") <= keep
    )


def latest_prices(history: DataFrame) -> DataFrame:
    """The newest row per VIN (latest date, then highest id)."""
    return newest_prices(history, 1).select("vin", "date", "price", "id")


def previous_prices(history: DataFrame) -> DataFrame:
    """The second-newest row per VIN; VINs with one row give nothing."""
    return (
        newest_prices(history, 2).filter(F.col("_rank") == 2).select("vin", "date", "price", "id")
    )


def price_drops(history: DataFrame) -> DataFrame:
    """VINs whose latest price is strictly below the previous one."""
    top = newest_prices(history, 2)
    rank = F.col("_rank")
    pairs = top.groupBy("vin").agg(
        F.max(F.when(rank == 1, F.col("date"))).alias("date_latest"),
        F.max(F.when(rank == 1, F.col("price"))).alias("price_latest"),
        F.max(F.when(rank == 2, F.col("date"))).alias("date_prev"),
        F.max(F.when(rank == 2, F.col("price"))).alias("price_prev"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return pairs.filter(
        (F.col("_rows") == 2) & (F.col("price_latest") < F.col("price_prev"))
    ).select("vin", "date_latest", "price_latest", "date_prev", "price_prev")


def enrich_price_drops(drops: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Price drops with the vehicle's attributes and discount from the cleaned table."""
    attrs = cleaned.select(
        "vin", "year", "make", "model", "trim", "price", "discount", "discount_rate",
        "dealer", "location", "implied_msrp", "msrp",
    )
    return drops.join(attrs, on="vin", how="left")


def price_change_log(history: DataFrame) -> DataFrame:
    """Every change of price along each VIN's series ordered by ``(date, id)``.

    Rows are numbered over the whole history, sorted by VIN first, and each row meets
    the one before it by number.  So there is no per-VIN window or join, and a vehicle
    with a very long history does not land in one task.
    """
    numbered = rank_values(
        history.select("id", "vin", "date", "price"), ["vin", "date", "id"], name="_n"
    )
    prev = numbered.select(
        F.col("vin").alias("_vin"),
        (F.col("_n") + 1).alias("_next"),
        F.col("date").alias("prev_date"),
        F.col("price").alias("prev_price"),
    )
    with_prev = numbered.join(
        prev, (F.col("vin") == F.col("_vin")) & (F.col("_n") == F.col("_next")), "inner"
    )
    return with_prev.filter(F.col("price") != F.col("prev_price")).select(
        "id", "vin", "date", "price", "prev_date", "prev_price",
        (F.col("price") - F.col("prev_price")).alias("change"),
    )


# -- deal alerts ------------------------------------------------------------


def reference_discounts(view: DataFrame) -> DataFrame:
    """Mean discount per cohort of the view: the yardstick for deal alerts."""
    return (
        view.filter(_not_null(*COHORT))
        .groupBy(*COHORT)
        .agg(F.avg("discount").alias("avg_discount"))
    )


def _beats_cohort(rows: DataFrame, yardstick: DataFrame, factor: float, label: str):
    joined = rows.join(yardstick, on=COHORT, how="inner")
    return joined.filter(F.col("discount") > F.lit(factor) * F.col("avg_discount")).select(
        *[F.lit(label).alias(c) if c == "alert_type" else F.col(c) for c in ALERT_COLUMNS]
    )


def new_listing_alerts(view: DataFrame, as_of, factor: float = ALERT_FACTOR) -> DataFrame:
    """Vehicles first seen on ``as_of`` whose discount beats factor x cohort mean."""
    fresh = view.filter(F.col("first_seen") == _day(as_of))
    return _beats_cohort(fresh, reference_discounts(view), factor, "new listing")


def price_drop_alerts(
    enriched_drops: DataFrame, view: DataFrame, factor: float = ALERT_FACTOR
) -> DataFrame:
    """Enriched price drops whose discount beats factor x the view's cohort mean."""
    rows = enriched_drops.select(*[c for c in ALERT_COLUMNS if c not in ("avg_discount", "alert_type")])
    return _beats_cohort(rows, reference_discounts(view), factor, "price drop")


def combined_alerts(new_alerts: DataFrame, drop_alerts: DataFrame) -> DataFrame:
    """One alert per VIN; a ``new listing`` alert wins over a ``price drop``."""
    drops_only = drop_alerts.join(new_alerts.select("vin"), on="vin", how="left_anti")
    return new_alerts.unionByName(drops_only)


def deal_alerts(alerts: DataFrame, only_true_values: bool = False) -> DataFrame:
    """The published alert table with ``has_true_values`` (real price and MSRP)."""
    flagged = alerts.withColumn(
        "has_true_values", F.col("price").isNotNull() & F.col("msrp").isNotNull()
    )
    if only_true_values:
        flagged = flagged.filter(F.col("has_true_values"))
    return flagged.select(*DEAL_COLUMNS)


# -- arrivals, sales and turnover --------------------------------------------


def vin_last_seen(view: DataFrame, as_of) -> DataFrame:
    """Latest sighting per VIN and whole days from it to ``as_of``.

    The stored listings hold one row per VIN, so this is a projection.
    """
    return view.select(
        "vin",
        "last_seen",
        F.datediff(_day(as_of), F.col("last_seen")).alias("days_since_seen"),
    )


def _count_by_model_trim(rows: DataFrame, count_name: str) -> DataFrame:
    return (
        rows.filter(_not_null("model", "trim"))
        .groupBy("model", "trim")
        .agg(
            F.count(F.lit(1)).alias(count_name),
            F.avg("discount").alias("avg_discount"),
            F.avg("price").alias("avg_price"),
        )
    )


def sold_yesterday(view: DataFrame, as_of) -> DataFrame:
    """VINs last seen the day before ``as_of``, by model and trim."""
    sold = view.filter(F.col("last_seen") == F.date_sub(_day(as_of), 1))
    return _count_by_model_trim(sold, "vehicles_sold")


def added_today(view: DataFrame, as_of) -> DataFrame:
    """VINs first seen on ``as_of``, by model and trim."""
    return _count_by_model_trim(
        view.filter(F.col("first_seen") == _day(as_of)), "vehicles_added"
    )


def daily_arrivals_removals(view: DataFrame, as_of) -> DataFrame:
    """Per day up to ``as_of``, model and trim: vehicles added and sold.

    Added on day d: first seen on d.  Sold on day d: last seen on d - 1.
    Both series come from one pass: each row contributes an arrival event and
    a sale event, and one aggregation counts them.
    """
    rows = view.filter(_not_null("model", "trim"))
    events = rows.select(
        "model",
        "trim",
        F.explode(
            F.array(
                F.struct(F.col("first_seen").alias("date"), F.lit(1).alias("a"), F.lit(0).alias("s")),
                F.struct(
                    F.date_add(F.col("last_seen"), 1).alias("date"),
                    F.lit(0).alias("a"),
                    F.lit(1).alias("s"),
                ),
            )
        ).alias("e"),
    )
    day = _day(as_of)
    return (
        events.filter(F.col("e.date").isNotNull() & (F.col("e.date") <= day))
        .groupBy(F.col("e.date").alias("date"), "model", "trim")
        .agg(
            F.sum("e.a").cast("bigint").alias("vehicles_added"),
            F.sum("e.s").cast("bigint").alias("vehicles_sold"),
        )
    )


def model_year_summary(view: DataFrame, year: str = "2025") -> DataFrame:
    """Mean price, discount and day counts by model and trim for one model year."""
    return (
        view.filter((F.col("year") == year) & _not_null("model", "trim"))
        .groupBy("model", "trim")
        .agg(
            F.avg("price").alias("avg_price"),
            F.avg("discount").alias("avg_discount"),
            F.avg("implied_days_on_market").alias("avg_implied_days"),
            F.avg("days_on_market").alias("avg_actual_days"),
        )
    )


def model_trim_summary(view: DataFrame) -> DataFrame:
    """Vehicles seen and mean days, price, discount, rate per year/make/model/trim."""
    return (
        view.filter(_not_null("year", "make", "model", "trim"))
        .groupBy("year", "make", "model", "trim")
        .agg(
            F.count(F.lit(1)).alias("vehicles_seen"),  # the listings hold one row per vehicle
            F.avg("calculated_days_on_market").alias("avg_days_on_lot"),
            F.avg("price").alias("avg_price"),
            F.avg("discount").alias("avg_discount"),
            F.avg("discount_rate").alias("avg_discount_rate"),
        )
    )


def vin_presence(view: DataFrame, as_of) -> DataFrame:
    """Per VIN: ``removed`` when last seen over a day before the view's latest sighting.

    The cutoff is a one-row aggregate joined to every VIN (a broadcast of a
    single row).  The stored status plays no part.
    """
    per_vin = view.select("vin", "last_seen", "year", "model", "trim", "first_seen")
    cutoff = view.agg(F.max("last_seen").alias("_cutoff"))
    gap = F.datediff(F.col("_cutoff"), F.col("last_seen"))
    return per_vin.crossJoin(F.broadcast(cutoff)).select(
        "vin",
        "last_seen",
        gap.alias("days_since_cutoff"),
        F.when(gap > 1, "removed").otherwise("active").alias("presence"),
        "year",
        "model",
        "trim",
        "first_seen",
        F.coalesce(F.col("first_seen") == _day(as_of), F.lit(False)).alias("added_today"),
    )


def removal_ratio(presence: DataFrame) -> DataFrame:
    """Per cohort: active, removed and added counts and the turnover ratios."""
    counts = (
        presence.filter(_not_null(*COHORT))
        .groupBy(*COHORT)
        .agg(
            F.count_if(F.col("presence") == "active").alias("active"),
            F.count_if(F.col("presence") == "removed").alias("removed"),
            F.count_if(F.col("added_today")).alias("added_today"),
        )
    )
    return counts.withColumns(
        {
            "removed_ratio": F.col("removed") / F.greatest(F.col("active"), F.lit(1)),
            "net_ratio": F.col("added_today") / F.greatest(F.col("removed"), F.lit(1)),
        }
    )


def time_to_sale(view: DataFrame) -> DataFrame:
    """Per cohort and age in days: the estimated share of vehicles still listed after it.

    Vehicles still listed count as long as they have been seen, so cohorts of slow
    sellers are not judged by their quick sales alone (the Kaplan-Meier estimate).  A
    vehicle is sold when ``vin_presence`` finds it removed.  ``median_days`` is the first
    age at which at most half of the cohort is left.  The windows run over one row per
    cohort and age, not over vehicles.
    """
    ages = (
        vin_presence(view, None)
        .filter(_not_null(*COHORT, "first_seen") & (F.col("last_seen") >= F.col("first_seen")))
        .groupBy(*COHORT, F.datediff("last_seen", "first_seen").alias("days"))
        .agg(F.count(F.lit(1)).alias("vehicles"), F.count_if(F.col("presence") == "removed").alias("sold"))
    )
    cohort = Window.partitionBy(*COHORT)
    older = cohort.orderBy(F.col("days").desc())
    younger = cohort.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (
        ages.withColumn("at_risk", F.sum("vehicles").over(older))
        .filter(F.col("sold") > 0)
        .withColumn("survival", F.product(1 - F.col("sold") / F.col("at_risk")).over(younger))
    )
    half = F.when(F.col("survival") <= 0.5 + 1e-9, F.col("days"))
    return rows.withColumn("median_days", F.min(half).over(cohort)).select(
        *COHORT, "days", "at_risk", "sold", "survival", "median_days"
    )


def price_trend(history: DataFrame, view: DataFrame) -> DataFrame:
    """Mean history price per day, model and trim over the view's VINs."""
    members = view.filter(_not_null("model", "trim")).select("vin", "model", "trim")
    return (
        history.join(members, on="vin", how="inner")
        .groupBy("date", "model", "trim")
        .agg(F.avg("price").alias("avg_price"), F.count(F.lit(1)).alias("n_rows"))
    )


# -- export formatting ------------------------------------------------------


def dollars(col: Column) -> Column:
    """``$`` and whole dollars with thousands separators (``$-1,234``); zero has no sign."""
    whole = F.bround(col.cast("double"), 0).cast("bigint")
    return F.concat(F.lit("$"), F.format_number(whole, 0))


def percent(col: Column) -> Column:
    """Whole percent, ties to even: 0.125 -> ``12%``."""
    return F.concat(F.bround(col * 100, 0).cast("bigint").cast("string"), F.lit("%"))


def two_decimals(col: Column) -> Column:
    """The nearest number with two decimals, ties to even: 0.125 -> ``0.12``.

    A tie is judged on the stored number.  Its upper and lower digits are scaled apart,
    as scaling the whole number would round it first.
    """
    size = F.abs(col)
    below = F.floor(size * 100)
    scaled = size * F.lit(134217729.0)
    upper = scaled - (scaled - size)
    over = (upper * 200 - (2 * below + 1)) + (size - upper) * 200
    up = (over > 0) | ((over == 0) & (below % 2 == 1))
    cents = below + up.cast("bigint")
    sign = F.when((col < 0) & (cents > 0), "-").otherwise("")
    digits = F.lpad((cents % 100).cast("string"), 2, "0")
    return F.concat(sign, F.floor(cents / 100).cast("string"), F.lit("."), digits)


#: How each report column is written for export; other columns are left as they are.
DISPLAY_FORMATS = {
    "price": dollars,
    "implied_msrp": dollars,
    "discount": dollars,
    "avg_discount": dollars,
    "avg_price": dollars,
    "discount_rate": percent,
    "avg_discount_rate": percent,
    "removed_ratio": percent,
    "net_ratio": two_decimals,
}


def display_text(report: DataFrame) -> DataFrame:
    """A report table with its money, rate and ratio columns as text; NULL stays NULL."""
    formats = {c: f(F.col(c)) for c, f in DISPLAY_FORMATS.items() if c in report.columns}
    return report.withColumns(formats)


def display_fields(name: str, displayed: DataFrame) -> DataFrame:
    """One row per row and formatted column of a displayed report, with its keys."""
    keys = [
        (F.col(c) if c in displayed.columns else F.lit(None)).cast("string").alias(c)
        for c in ("vin", "year", "model", "trim")
    ]
    fields = [
        F.struct(F.lit(c).alias("field"), F.col(c).alias("value"))
        for c in DISPLAY_FORMATS
        if c in displayed.columns
    ]
    rows = displayed.select(F.lit(name).alias("report"), *keys, F.explode(F.array(*fields)).alias("f"))
    return rows.select("report", "vin", "year", "model", "trim", "f.field", "f.value")


def format_report(summary: DataFrame) -> DataFrame:
    """The model and trim summary as display strings for export."""
    return summary.select(
        "year", "make", "model", "trim", "vehicles_seen", "avg_days_on_lot",
        dollars(F.col("avg_price")).alias("avg_price"),
        dollars(F.col("avg_discount")).alias("avg_discount"),
        percent(F.col("avg_discount_rate")).alias("avg_discount_rate"),
    )


# -- large-history estimates ------------------------------------------------


def approx_model_trim_counts(
    listings: DataFrame, observations: DataFrame, lg_size: int = 14
) -> DataFrame:
    """Estimated distinct VINs per year, make, model and trim.

    Every titled observation and every listing is classified; groups are
    exact and counts are HyperLogLog estimates, merged from per-task sketches so no VIN
    set is gathered.  A sketch grows with its group up to ``2 ** lg_size`` bytes (a
    standard error of 0.8 %), so the many groups of a few vehicles stay small.
    """
    titled = observations.filter(
        F.col("title").isNotNull() & F.col("vin").isNotNull() & (F.col("vin") != "")
    ).select("vin", "title")
    rows = titled.unionByName(listings.select("vin", "title"))
    classes = classify_title(F.col("title"))
    keys = ["year", "make", "model", "trim"]
    return (
        rows.select("vin", *[classes[k].alias(k) for k in keys])
        .filter(_not_null(*keys))
        .groupBy(*keys)
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("vin", F.lit(lg_size))).alias("approx_vehicles"))
    )


# -- dealer and delivered-price views ------------------------------------------


def dealer_deal_summary(view: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per dealer: vehicles, mean discount and rate, deal alerts and their share.

    ``alerts`` is the deal alert table; an alert counts for the dealer named
    on it.  Dealers with a NULL name are left out.
    """
    dealers = (
        view.filter(F.col("dealer").isNotNull())
        .groupBy("dealer")
        .agg(
            F.count_distinct("vin").alias("vehicles"),
            F.avg("discount").alias("avg_discount"),
            F.avg("discount_rate").alias("avg_discount_rate"),
        )
    )
    alert_counts = (
        alerts.filter(F.col("dealer").isNotNull())
        .groupBy("dealer")
        .agg(F.count_distinct("vin").alias("deal_alerts"))
    )
    return (
        dealers.join(alert_counts, on="dealer", how="left")
        .withColumn("deal_alerts", F.coalesce(F.col("deal_alerts"), F.lit(0)).cast("bigint"))
        .withColumn("alert_share", F.col("deal_alerts") / F.col("vehicles"))
        .select("dealer", "vehicles", "avg_discount", "avg_discount_rate", "deal_alerts",
                "alert_share")
    )


def shipping_adjusted_discounts(cleaned: DataFrame) -> DataFrame:
    """Each listing's price and discount once the estimated shipping is paid.

    ``landed_price`` adds the shipping cost to the implied price and
    ``landed_discount`` subtracts it from the discount, so a far-away deal
    can be compared with a local one.  A distance of 0 ships for free; an
    unknown distance leaves the landed figures NULL.
    """
    shipping = F.when(F.col("distance") == 0, F.lit(0.0)).otherwise(F.col("shipping_cost"))
    return cleaned.select(
        "vin", "year", "make", "model", "trim", "dealer", "search_scope", "distance",
        "implied_msrp", "implied_price", "discount",
        shipping.alias("shipping_cost"),
    ).withColumns(
        {
            "landed_price": F.col("implied_price") + F.col("shipping_cost"),
            "landed_discount": F.col("discount") - F.col("shipping_cost"),
        }
    ).withColumn(
        "landed_discount_rate",
        F.when(F.col("implied_msrp") != 0, F.col("landed_discount") / F.col("implied_msrp")),
    )


def dealer_price_cuts(changes: DataFrame, listings: DataFrame) -> DataFrame:
    """Per dealer and week: price cuts, vehicles cut and the mean cut in dollars.

    ``changes`` are ``price_change_log`` rows; a cut is a negative change.
    The week starts on Monday (``date_trunc('week')``).  Vehicles without a
    stored dealer are left out.
    """
    cuts = changes.filter(F.col("change") < 0).select(
        "vin", F.to_date(F.date_trunc("week", F.col("date"))).alias("week"), "change"
    )
    dealers = listings.filter(F.col("dealer").isNotNull()).select("vin", "dealer")
    return (
        cuts.join(dealers, on="vin", how="inner")
        .groupBy("dealer", "week")
        .agg(
            F.count(F.lit(1)).alias("price_cuts"),
            F.count_distinct("vin").alias("vehicles_cut"),
            (-F.avg("change")).alias("avg_cut"),
        )
    )
