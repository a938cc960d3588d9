"""Connected groups: of any linked ids, and of vehicles that share advert ids.

Components are found by alternating *large-star* and *small-star* steps, which
re-link every node's neighbours to the smallest of them until each component is one
star around its smallest id.  The number of steps grows with the logarithm of the
graph's size, not with the length of its longest chain, and they run until nothing
changes.  The links are checkpointed in every round, so lineage stays short and a
lost executor only costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotscope.sources.tables import shared_folder


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node of its group) for all linked nodes.

    ``links`` has two columns of one type, the ends of each link in any order;
    repeated links, links to itself and links with a NULL end change nothing.  A node
    without a link to another node has no row.
    """
    shared_folder(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    stars = (
        links.filter(a != b)
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        # Large star: neighbours above a node are linked to the smallest neighbour.
        both = stars.unionByName(stars.select(F.col("to").alias("node"), F.col("node").alias("to")))
        smallest = both.groupBy("node").agg(F.min("to").alias("m"))
        large = (
            both.join(smallest, "node")
            .filter(F.col("to") > F.col("node"))
            .select(F.col("to").alias("node"), F.least("m", "node").alias("to"))
            .distinct()
        )
        # Small star: a node and its smaller neighbours are linked to the smallest.
        smallest = large.groupBy("node").agg(F.min("to").alias("m"))
        stars = (
            large.join(smallest, "node")
            .select(
                F.explode(F.array(F.struct("node", F.col("m").alias("to")), F.struct(F.col("to").alias("node"), F.col("m").alias("to")))).alias("link")
            )
            .select("link.*")
            .filter(F.col("node") != F.col("to"))
            .distinct()
            .checkpoint()
        )
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(20,0)"))).first()
        if now == before:
            centres = stars.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
            return stars.withColumnRenamed("to", "component").unionByName(centres)
        before = now


def link_edges(*frames: DataFrame) -> DataFrame:
    """Distinct ``(vin, listing_id)`` pairs with both ends non-NULL and non-empty."""
    edges = None
    for frame in frames:
        part = frame.select("vin", "listing_id").filter(
            F.col("vin").isNotNull()
            & (F.col("vin") != "")
            & F.col("listing_id").isNotNull()
            & (F.col("listing_id") != "")
        )
        edges = part if edges is None else edges.unionByName(part)
    return edges.distinct()


def vin_components(edges: DataFrame, vins: DataFrame) -> DataFrame:
    """Per VIN: ``component`` (smallest VIN in it), ``n_vins``, ``n_listing_ids``.

    ``vins`` lists every VIN node (isolated ones form their own component).  Most
    adverts belong to one vehicle; only those shared by several link any, each by a
    star around the smallest of its VINs.
    """
    first = edges.groupBy("listing_id").agg(F.min("vin").alias("first_vin"), F.max("vin").alias("last_vin"))
    shared = first.filter(F.col("first_vin") != F.col("last_vin"))
    links = edges.join(shared, "listing_id").select("vin", "first_vin")
    groups = connected_components(links).withColumnRenamed("node", "vin")
    labels = (
        vins.select("vin")
        .distinct()
        .join(groups, "vin", "left")
        .select("vin", F.coalesce("component", "vin").alias("component"))
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("n_vins"))
    adverts = (
        first.select(F.col("first_vin").alias("vin"))
        .join(labels, "vin")
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("n_listing_ids"))
    )
    return (
        labels.join(sizes, "component")
        .join(adverts, "component", "left")
        .select("vin", "component", "n_vins", F.coalesce("n_listing_ids", F.lit(0)).cast("bigint").alias("n_listing_ids"))
    )
