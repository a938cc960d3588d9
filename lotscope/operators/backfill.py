"""Deal alerts of every past day, from the observation log alone.

The tables of a past day are never rebuilt.  A vehicle's record is that of its first
observation, so only its price, and whether that has dropped, change over time: one row
for each day on which it was observed holds until the next one.  What these rows change in
their cohort, summed up by day, gives the cohort's means on every day.  A day's rows depend
on no later day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotscope.functions.titles import TitleFamily
from lotscope.operators.clean import COHORT, classify_titles
from lotscope.operators.ingest import summarize_observations
from lotscope.operators.reports import ALERT_FACTOR, DEAL_COLUMNS, view_filter


def vehicle_days(observations: DataFrame) -> DataFrame:
    """Per vehicle and day with an observation: its state from then on.

    ``price`` is the last observed one, which may be NULL, and ``price_before`` the one of
    the row before.  ``dropped`` tells whether the newest recorded daily price is below the
    one before it.  ``until`` is the day of the vehicle's next row, or NULL.
    """
    priced = F.col("price").isNotNull()
    days = (
        observations.filter(F.col("vin").isNotNull() & (F.col("vin") != ""))
        .groupBy("vin", F.col("observed_on").alias("day"))
        .agg(
            F.max(F.struct("seq", "price"))["price"].alias("price"),
            F.min(F.when(priced, F.struct("seq", "price")))["price"].alias("recorded"),
        )
    )
    # One row per day at most, whatever the number of a vehicle's observations.
    order = Window.partitionBy("vin").orderBy("day")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    cut = F.when(F.col("recorded").isNotNull(), F.coalesce(F.col("recorded") < F.last("recorded", True).over(before), F.lit(False)))
    return days.withColumn("_cut", cut).select(
        "vin",
        "day",
        "price",
        F.lag("price").over(order).alias("price_before"),
        F.coalesce(F.last("_cut", True).over(order), F.lit(False)).alias("dropped"),
        F.lead("day").over(order).alias("until"),
    )


def cohort_days(rows: DataFrame, all_days: DataFrame) -> DataFrame:
    """Per cohort and day: the mean MSRP and the mean discount of the vehicles in the view.

    Every row adds its vehicle's figures and takes off those it replaces, so running sums
    over the days give each day's totals.  A vehicle without an MSRP has the cohort's mean
    for one, whatever that is on the day.
    """
    is_new = F.col("day") == F.col("first_day")
    known, seen = F.col("msrp").isNotNull(), F.col("in_view")

    def change(value) -> Column:
        """Sum over rows of what ``value`` is with the new price less what it was with the old one."""
        now, before = (F.when(seen & F.col(p).isNotNull(), value(F.col(p))).otherwise(0) for p in ("price", "price_before"))
        return F.sum(now - before)

    changes = {
        "msrps": F.sum(F.when(is_new, F.col("msrp"))),
        "with_msrp": F.count_if(is_new & known),
        "vehicles": F.count_if(is_new & seen),
        "discounts": change(lambda price: F.when(known, F.col("msrp") - price).otherwise(-price)),
        "imputed": change(lambda price: F.when(known, 0).otherwise(1)),
    }
    order = Window.partitionBy(*COHORT).orderBy("day")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = rows.groupBy(*COHORT, "day").agg(*[total.alias(name) for name, total in changes.items()])
    sums = sums.select(
        *COHORT, "day", F.lead("day").over(order).alias("until"), *[F.sum(name).over(so_far).alias(name) for name in changes]
    )
    avg_msrp = F.when(F.col("with_msrp") > 0, F.col("msrps") / F.col("with_msrp"))
    imputed = F.when(F.col("imputed") > 0, F.col("imputed") * F.col("avg_msrp")).otherwise(0)
    avg_discount = F.when(F.col("avg_msrp").isNotNull(), (F.col("discounts") + imputed) / F.nullif(F.col("vehicles"), F.lit(0)))
    return (
        on_each_day(sums, all_days)
        .withColumn("avg_msrp", avg_msrp)
        .select(*COHORT, "as_of", "avg_msrp", avg_discount.alias("avg_discount"))
    )


def on_each_day(rows: DataFrame, all_days: DataFrame) -> DataFrame:
    """``rows`` once for each day ``as_of`` on which they hold: from ``day`` up to before ``until``.

    ``all_days`` has one row with the sorted list of days, which the calendar bounds.
    """
    holds = lambda d: (d >= F.col("day")) & (F.col("until").isNull() | (d < F.col("until")))
    listed = rows.crossJoin(F.broadcast(all_days)).withColumn("as_of", F.explode(F.filter("days", holds)))
    return listed.drop("days")


def past_deal_alerts(
    observations: DataFrame,
    factor: float = ALERT_FACTOR,
    models: list[str] | None = None,
    scope: str = "all",
    years: list[str] | None = None,
    rules: list[TitleFamily] | None = None,
) -> DataFrame:
    """The deal alert table of every observed day as it stood then, with the day in ``as_of``.

    An observation counts on its ``observed_on``, however late it arrived.  The filters
    are those of ``filter_listings``.
    """
    record = ["title", "msrp", "dealer", "location", "search_scope"]
    first = summarize_observations(observations).select("vin", "first_day", *[f"first_obs.{c}" for c in record])
    # Without a full cohort a vehicle has no mean to beat.
    vehicles = classify_titles(first, rules).dropna(subset=COHORT)
    vehicles = vehicles.withColumn("in_view", F.coalesce(view_filter(models, scope, years), F.lit(False)))
    states = vehicle_days(observations).join(vehicles.drop("title", "search_scope"), "vin").checkpoint()

    all_days = observations.filter(F.col("vin") != "").agg(F.sort_array(F.collect_set("observed_on")).alias("days"))
    fresh = states.filter(F.col("in_view") & (F.col("day") == F.col("first_day"))).withColumn("as_of", F.col("day"))
    fresh = fresh.withColumn("alert_type", F.lit("new listing"))
    # On its first day a vehicle has one recorded price and can't have dropped.
    dropped = on_each_day(states.filter("dropped"), all_days).withColumn("alert_type", F.lit("price drop"))
    implied_msrp = F.coalesce(F.col("msrp").cast("double"), F.col("avg_msrp"))
    discount = F.col("implied_msrp") - F.coalesce(F.col("price").cast("double"), F.col("implied_msrp"))
    return (
        fresh.unionByName(dropped)
        .join(cohort_days(states, all_days), [*COHORT, "as_of"])
        .withColumn("implied_msrp", implied_msrp)
        .withColumn("discount", discount)
        .filter(F.col("discount") > F.lit(factor) * F.col("avg_discount"))
        .withColumn("discount_rate", F.when(F.col("implied_msrp") != 0, F.col("discount") / F.col("implied_msrp")))
        .withColumn("has_true_values", F.col("price").isNotNull() & F.col("msrp").isNotNull())
        .select("as_of", *DEAL_COLUMNS)
    )
