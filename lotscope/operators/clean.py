"""The cleaned listings table: classification, day counts, imputation, discounts.

A *cohort* is ``(year, model, trim)``.  Missing MSRPs are imputed from the
cohort's mean MSRP, missing prices from the implied MSRP, and the discount is
the gap between them.  The cohort mean is an aggregate joined back on the
cohort key.  Few cohorts of known families hold most vehicles, so each is dealt
over several join keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotscope import schemas
from lotscope.functions.titles import TitleFamily, classify_title, in_known_family

COHORT = ["year", "model", "trim"]
#: Join keys over which the vehicles of one cohort are dealt.
SHARES = 32


def classify_titles(listings: DataFrame, rules: list[TitleFamily] | None = None) -> DataFrame:
    """Add ``year``, ``make``, ``model`` and ``trim`` from the title."""
    return listings.withColumns(classify_title(F.col("title"), rules))


def days_on_market(listings: DataFrame) -> DataFrame:
    """Add ``implied_days_on_market`` and ``calculated_days_on_market``.

    Implied days are ``last_seen - first_seen`` and exist only when the site
    reported no day count; calculated days are the reported count, or else
    that difference.
    """
    gap = F.datediff("last_seen", "first_seen").cast("bigint")
    return listings.withColumns(
        {
            "implied_days_on_market": F.when(F.col("days_on_market").isNull(), gap),
            "calculated_days_on_market": F.coalesce(F.col("days_on_market"), gap),
        }
    )


def cohort_avg_msrp(classified: DataFrame) -> DataFrame:
    """Mean non-NULL MSRP and row count per cohort; NULL keys form their own groups."""
    return classified.groupBy(*COHORT).agg(
        F.avg("msrp").alias("avg_msrp"), F.count(F.lit(1)).alias("n_listings")
    )


def deal_shares(classified: DataFrame, rules: list[TitleFamily] | None = None) -> DataFrame:
    """Add ``_share``, which deals the vehicles of a large cohort over several join keys.

    Only cohorts of known families are dealt out: as the rules bound their number, so is
    that of the copies their means need.  Vehicles without a full cohort match nothing and
    are dealt out too, lest they all meet in one task.
    """
    full = F.col("year").isNotNull() & F.col("model").isNotNull() & F.col("trim").isNotNull()
    alone = full & ~in_known_family(rules)
    share = F.pmod(F.xxhash64("vin"), F.lit(SHARES)).cast("int")
    return classified.withColumn("_share", F.when(alone, 0).otherwise(share))


def impute_prices(classified: DataFrame, rules: list[TitleFamily] | None = None) -> DataFrame:
    """Add ``avg_msrp``, ``implied_msrp``, ``implied_price``, ``discount``, ``discount_rate``.

    A row with any NULL cohort key gets no cohort mean (the join is a plain
    equi-join).  A row with no price but an implied MSRP has discount 0.
    """
    shares = F.when(in_known_family(rules), F.sequence(F.lit(0), F.lit(SHARES - 1))).otherwise(F.array(F.lit(0)))
    means = (
        classified.filter(
            F.col("msrp").isNotNull()
            & F.col("year").isNotNull()
            & F.col("model").isNotNull()
            & F.col("trim").isNotNull()
        )
        .groupBy(*COHORT)
        .agg(F.avg("msrp").alias("avg_msrp"))
        .withColumn("_share", F.explode(shares))
    )
    joined = deal_shares(classified, rules).join(means, on=[*COHORT, "_share"], how="left").drop("_share")
    implied_msrp = F.coalesce(F.col("msrp").cast("double"), F.col("avg_msrp"))
    implied_price = F.coalesce(F.col("price").cast("double"), F.col("implied_msrp"))
    discount = F.col("implied_msrp") - F.col("implied_price")
    return (
        joined.withColumn("implied_msrp", implied_msrp)
        .withColumn("implied_price", implied_price)
        .withColumn("discount", discount)
        .withColumn(
            "discount_rate",
            F.when(F.col("implied_msrp") != 0, F.col("discount") / F.col("implied_msrp")),
        )
    )


def cleaned_listings(listings: DataFrame, rules: list[TitleFamily] | None = None) -> DataFrame:
    """The 29-column cleaned table: one row per listing, every status kept."""
    base = listings.select(*schemas.LISTING_COLUMNS)
    enriched = impute_prices(days_on_market(classify_titles(base, rules)), rules)
    return enriched.select(*schemas.CLEANED_COLUMNS)
