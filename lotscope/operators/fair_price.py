"""What each vehicle should cost, learned from how others are priced against their list price.

A vehicle's list price is its MSRP, or else the mean MSRP of vehicles with the same title,
of its cohort, or of all.  Prices are learned as shares of it: the mean share of all
vehicles, moved towards that of the vehicle's dealer as far as the dealer has offers.

Both means come from sums from which the vehicle's own share is taken off again.  Shares
are whole numbers of millionths, so nothing of the own price is left in them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotscope.functions.text import strip_space
from lotscope.operators.clean import COHORT, classify_titles

#: Offers that a dealer must have for its own mean share to count as much as that of all.
DEALER_OFFERS = 5
_MILLION = 1_000_000


def list_prices(listings: DataFrame) -> DataFrame:
    """``listings`` with ``list_price``; 1 where no vehicle has an MSRP."""
    spaces = F.regexp_replace(strip_space(F.lower("title")), r"[\s\x{A0}]+", " ")
    rows = classify_titles(listings).withColumn("_title", spaces)
    msrp = F.when(F.col("msrp") > 0, F.col("msrp"))
    known = rows.filter(msrp.isNotNull())
    by_title = known.groupBy("_title").agg(F.avg("msrp").alias("_title_msrp"))
    by_cohort = known.dropna(subset=COHORT).groupBy(*COHORT).agg(F.avg("msrp").alias("_cohort_msrp"))
    overall = known.agg(F.avg("msrp").alias("_any_msrp"))
    # Only vehicles without an MSRP look for one.
    lacking = rows.filter(msrp.isNull()).join(by_title, "_title", "left").join(by_cohort, COHORT, "left")
    found = lacking.crossJoin(F.broadcast(overall)).withColumn(
        "list_price", F.coalesce("_title_msrp", "_cohort_msrp", "_any_msrp", F.lit(1.0))
    )
    own = known.withColumn("list_price", F.col("msrp").cast("double"))
    return own.select(*listings.columns, "list_price").unionByName(found.select(*listings.columns, "list_price"))


def fair_price(listings: DataFrame) -> DataFrame:
    """Per vehicle: ``price``, ``expected_price`` and ``saving``, the expected less the asked price.

    A vehicle's own price has no influence on what is expected of it.  ``expected_price``
    is NULL only if no other vehicle has a price, ``saving`` also without a price.
    """
    share = F.round(F.col("price") / F.col("list_price") * _MILLION).cast("long")
    rows = list_prices(listings.select("vin", "title", "price", "msrp", "dealer")).withColumn("_share", share)
    sums = [F.sum("_share"), F.count("_share")]
    overall = rows.agg(*[s.alias(name) for s, name in zip(sums, ("_all", "_n"))])
    dealers = rows.dropna(subset=["dealer", "_share"]).groupBy("dealer")
    dealers = dealers.agg(*[s.alias(name) for s, name in zip(sums, ("_dealer_all", "_dealer_n"))])

    own, one = F.coalesce("_share", F.lit(0)), F.col("_share").isNotNull().cast("int")

    def others(total: str, number: str) -> tuple[Column, Column]:
        """Sum and number of the shares of other vehicles."""
        has = F.col(number).isNotNull()
        return F.when(has, F.col(total) - own).otherwise(0), F.when(has, F.col(number) - one).otherwise(0)

    (total, n), (dealer_total, dealer_n) = others("_all", "_n"), others("_dealer_all", "_dealer_n")
    mean = F.when(n > 0, total / n)
    expected = F.col("list_price") / _MILLION * (dealer_total + DEALER_OFFERS * mean) / (dealer_n + DEALER_OFFERS)
    return (
        rows.join(dealers, "dealer", "left")
        .crossJoin(F.broadcast(overall))
        .select("vin", "price", F.round(expected, 2).alias("expected_price"))
        .withColumn("saving", F.col("expected_price") - F.col("price"))
    )
